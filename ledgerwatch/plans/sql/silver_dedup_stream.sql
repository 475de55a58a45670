-- uses: typed_messages
SELECT event_id, cliente_id, cuenta_id, monto, moneda, estado, ts, kafka_partition, kafka_offset
FROM typed_messages
WHERE is_valid AND kafka_timestamp <= ts + INTERVAL 168 HOURS
QUALIFY arrival = min(arrival) OVER (PARTITION BY event_id)
