-- uses: scored_transactions
SELECT *, vp / nullif(max(vp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr
FROM (
    SELECT
        dense_rank() OVER downwards AS punto,
        probabilidad_sospechosa AS umbral,
        count(*) FILTER (es_sospechosa = 1) OVER downwards AS vp,
        count(*) FILTER (es_sospechosa = 0) OVER downwards AS fp
    FROM scored_transactions
    WINDOW downwards AS (ORDER BY probabilidad_sospechosa DESC)
    UNION
    SELECT 0, NULL, 0, 0
)
