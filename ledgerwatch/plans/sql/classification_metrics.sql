-- uses: scored_transactions
SELECT
    count(*) FILTER (es_sospechosa = 1 AND prediccion_binaria = 1) AS vp,
    count(*) FILTER (es_sospechosa = 0 AND prediccion_binaria = 1) AS fp,
    count(*) FILTER (es_sospechosa = 1 AND prediccion_binaria = 0) AS fn,
    count(*) FILTER (es_sospechosa = 0 AND prediccion_binaria = 0) AS vn,
    coalesce(avg(CAST(es_sospechosa = prediccion_binaria AS INT)), 0) AS exactitud,
    coalesce(avg(es_sospechosa) FILTER (prediccion_binaria = 1), 0) AS precision_positiva,
    coalesce(avg(prediccion_binaria) FILTER (es_sospechosa = 1), 0) AS sensibilidad,
    2 * vp / greatest(2 * vp + fp + fn, 1) AS f1
FROM scored_transactions
