-- uses: scored_transactions
SELECT
    CAST(least(floor(probabilidad_sospechosa * 10), 9) AS INT) AS tramo,
    count(*) AS evaluadas,
    count(*) FILTER (es_sospechosa = 1) AS positivos,
    avg(probabilidad_sospechosa) AS prob_promedio,
    avg(es_sospechosa) AS tasa_observada,
    avg(pow(probabilidad_sospechosa - es_sospechosa, 2)) AS brier
FROM scored_transactions
GROUP BY tramo
