-- uses: banded_predictions
SELECT
    CAST(rank() OVER (ORDER BY max(probabilidad_sospechosa) DESC) AS INT) AS posicion,
    rango_riesgo,
    count(*) AS cantidad,
    floor(sum(1000 * CAST(CAST(probabilidad_sospechosa AS VARCHAR) AS DECIMAL(24, 17))) / count(*) + 0.5)
        / 10 AS prob_promedio_pct
FROM banded_predictions
WHERE prediccion_binaria = 1
GROUP BY rango_riesgo
