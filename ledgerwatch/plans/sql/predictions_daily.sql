SELECT
    CAST(timestamp_prediccion AS DATE) AS fecha,
    count(*) FILTER (prediccion_binaria = 1) AS sospechosas,
    count(*) FILTER (prediccion_binaria = 0) AS legitimas,
    count(*) AS total,
    rank() OVER (ORDER BY fecha DESC) <= 30 AS en_panel
FROM predicciones_modelo
GROUP BY fecha
