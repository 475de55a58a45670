-- uses: decoded_messages
WITH stored AS (
    SELECT 'ledger' AS origin, * EXCLUDE (hash_evento, procesado_en) FROM transacciones_procesadas
    UNION ALL BY NAME
    SELECT 'source' AS origin, * FROM eventos_origen
), all_events AS (
    SELECT * REPLACE (CAST(monto AS DOUBLE) AS monto),
           replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS ts_texto
    FROM stored
    UNION ALL BY NAME
    SELECT 'topic' AS origin, * FROM decoded_messages
), quoted AS (
    SELECT *, list_transform(
        [cliente_id, cuenta_id, estado, event_id, moneda, ts_texto],
        lambda field: coalesce('"' || array_to_string(list_transform(
            string_split(field, ''),
            lambda c: CASE WHEN c IN ('"', '\') OR c < ' '
                           THEN lower(CAST(to_json(c) AS VARCHAR))[2:-2] ELSE c END), '') || '"', 'null')
    ) AS q
    FROM all_events
)
SELECT origin, kafka_partition, kafka_offset, event_id, sha256(printf(
    '{"cliente_id": %s, "cuenta_id": %s, "estado": %s, "event_id": %s, '
        || '"moneda": %s, "monto": %s, "timestamp": %s}',
    q[1], q[2], q[3], q[4], q[5], coalesce(CAST(monto AS VARCHAR), 'null'), q[6])) AS recomputed
FROM quoted
