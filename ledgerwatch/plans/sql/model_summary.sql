SELECT
    count(*) AS total_evaluadas,
    CAST(sum(prediccion_binaria) AS BIGINT) AS total_alertas,
    floor(10000 * total_alertas / count(*) + 0.5) / 100 AS tasa_alerta_pct,
    floor(10000 * sum(CAST(prediccion_binaria = 0 AND probabilidad_sospechosa > 0.3 AS INT))
          / count(*) + 0.5) / 100 AS tasa_falso_positivo_pct,
    min(timestamp_prediccion) AS primera_prediccion,
    max(timestamp_prediccion) AS ultima_prediccion
FROM predicciones_modelo
