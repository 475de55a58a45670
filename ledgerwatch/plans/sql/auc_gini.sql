-- uses: scored_transactions
SELECT
    count(*) FILTER (es_sospechosa = 1) AS positivos,
    count(*) FILTER (es_sospechosa = 0) AS negativos,
    (sum(es_sospechosa * mid_rank) - positivos * (positivos + 1) / 2)
        / nullif(positivos * negativos, 0) AS auc,
    2 * auc - 1 AS gini
FROM (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank
    FROM scored_transactions
    WINDOW upwards AS (ORDER BY probabilidad_sospechosa)
)
