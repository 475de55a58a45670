WITH listed AS (
    SELECT reporte_id, generate_subscripts(entries, 1) AS place, unnest(entries) AS entry
    FROM (SELECT *, contenido_json -> '$.alertas_regulatorias[*]' AS entries FROM reportes_regulatorios)
)
SELECT
    reporte_id,
    CAST(place AS INT) AS posicion,
    entry ->> 'event_id' AS event_id,
    entry ->> 'tipo_alerta' AS tipo_alerta,
    try_cast(concat(entry -> 'monto') AS DECIMAL(18, 2)) AS monto_reportado,
    monto AS monto_actual,
    CASE
        WHEN monto IS NULL THEN 'AUSENTE'
        WHEN (entry ->> 'cliente_id') IS NOT DISTINCT FROM cliente_id AND monto_reportado = monto
             AND (entry ->> 'moneda') = moneda AND (entry ->> 'estado') = estado
             AND try_cast(entry ->> 'timestamp' AS TIMESTAMP) = ts THEN 'IGUAL'
        ELSE 'DISTINTA'
    END AS resultado
FROM listed LEFT JOIN transacciones_procesadas AS kept ON kept.event_id = (entry ->> 'event_id')
