SELECT
    CAST(rank() OVER (ORDER BY max(timestamp_prediccion) DESC) AS INT) AS posicion,
    strftime(timestamp_prediccion, '%Y-%m') AS mes,
    count(*) AS total_evaluadas,
    count(*) FILTER (prediccion_binaria = 1) AS alertas,
    floor(10000 * alertas / count(*) + 0.5) / 100 AS tasa_alerta_pct
FROM predicciones_modelo
GROUP BY mes
