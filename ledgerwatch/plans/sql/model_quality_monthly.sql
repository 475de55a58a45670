-- uses: scored_transactions
SELECT
    periodo,
    count(*) AS evaluadas,
    count(*) FILTER (es_sospechosa = 1) AS positivos,
    coalesce(avg(es_sospechosa) FILTER (prediccion_binaria = 1), 0) AS precision_positiva,
    coalesce(avg(prediccion_binaria) FILTER (es_sospechosa = 1), 0) AS sensibilidad,
    (sum(es_sospechosa * mid_rank) - positivos * (positivos + 1) / 2)
        / nullif(positivos * (evaluadas - positivos), 0) AS auc
FROM (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank
    FROM scored_transactions
    WINDOW upwards AS (PARTITION BY periodo ORDER BY probabilidad_sospechosa)
)
GROUP BY periodo
