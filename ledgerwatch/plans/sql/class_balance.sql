-- uses: classified_transactions
SELECT
    CAST(row_number() OVER (ORDER BY count(*) DESC, estado) AS INT) AS posicion,
    estado,
    count(*) AS filas,
    es_sospechosa,
    CAST(sum(count(*)) OVER (PARTITION BY es_sospechosa) AS BIGINT) AS filas_clase,
    sum(count(*)) OVER () / (filas_clase * count(DISTINCT es_sospechosa) OVER ()) AS peso_clase
FROM classified_transactions
GROUP BY estado, es_sospechosa
