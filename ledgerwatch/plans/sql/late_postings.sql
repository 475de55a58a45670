SELECT
    reporte_id, periodo, fecha_generacion,
    count(event_id) AS tardias,
    CAST(coalesce(sum(monto), 0) AS DECIMAL(28, 2)) AS monto_tardio,
    count(*) FILTER (monto >= 10000000) AS tardias_sobre_umbral
FROM reportes_regulatorios
LEFT JOIN transacciones_procesadas ON strftime(ts, '%Y-%m') = periodo AND procesado_en > fecha_generacion
GROUP BY ALL
