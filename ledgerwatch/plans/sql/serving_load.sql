-- uses: loadable_events
SELECT * EXCLUDE (procesado_en), false AS nueva FROM transacciones_procesadas
UNION ALL
SELECT event_id, cliente_id, cuenta_id, rounded, moneda, estado, ts, hash_evento, true
FROM loadable_events
