-- uses: banded_predictions
SELECT
    CAST(timestamp_prediccion AS DATE) AS fecha,
    rango_riesgo,
    count(*) AS total,
    count(*) FILTER (prediccion_binaria = 1) AS sospechosas,
    count(*) FILTER (prediccion_binaria = 0 AND probabilidad_sospechosa > 0.3) AS casi_alertas,
    sum(prediccion_binaria * probabilidad_sospechosa) AS suma_prob_sospechosas,
    min(timestamp_prediccion) AS primera_prediccion,
    max(timestamp_prediccion) AS ultima_prediccion
FROM banded_predictions
GROUP BY ALL
