WITH opened AS (
    SELECT *, contenido_json -> 'estadisticas' AS stats, list_transform(
        ['total_transacciones', 'aprobadas', 'rechazadas', 'revertidas', 'en_usd', 'sobre_umbral_cmf'],
        lambda field: CASE WHEN json_type(stats, field) IN ('BIGINT', 'UBIGINT')
                           THEN try_cast(stats ->> field AS BIGINT) END) AS counts
    FROM reportes_regulatorios
)
SELECT
    reporte_id, periodo, fecha_generacion,
    CASE WHEN json_type(contenido_json, 'generado_por') = 'VARCHAR'
         THEN contenido_json ->> 'generado_por' END AS generado_por,
    counts[1] AS total_transacciones,
    try_cast(concat(stats -> 'total_monto_clp') AS DECIMAL(20, 2)) AS total_monto_clp,
    try_cast(concat(stats -> 'monto_promedio') AS DOUBLE) AS monto_promedio,
    counts[2] AS aprobadas, counts[3] AS rechazadas, counts[4] AS revertidas,
    counts[5] AS en_usd, counts[6] AS sobre_umbral_cmf,
    CASE WHEN json_type(contenido_json, 'alertas_regulatorias') = 'ARRAY'
         THEN CAST(json_array_length(contenido_json, 'alertas_regulatorias') AS BIGINT)
    END AS alertas_listadas
FROM opened
