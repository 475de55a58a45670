SELECT
    kafka_partition, kafka_offset, kafka_timestamp, kafka_value,
    doc ->> 'event_id' AS event_id,
    doc ->> 'cliente_id' AS cliente_id,
    doc ->> 'cuenta_id' AS cuenta_id,
    CASE WHEN json_type(doc, 'monto') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              AND isfinite(try_cast(doc ->> 'monto' AS DOUBLE))
         THEN CAST(doc ->> 'monto' AS DOUBLE) END AS monto,
    doc ->> 'moneda' AS moneda,
    doc ->> 'estado' AS estado,
    doc ->> 'timestamp' AS ts_texto,
    doc ->> 'hash_evento' AS hash_evento
FROM (
    SELECT *, CASE WHEN json_valid(kafka_value) AND regexp_matches(kafka_value, '^\s*\{')
                   THEN CAST(kafka_value AS JSON) END AS doc
    FROM mensajes
)
