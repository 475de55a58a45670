-- uses: typed_messages
SELECT kafka_partition, kafka_offset, kafka_timestamp, event_id, cliente_id, cuenta_id,
       monto, moneda, estado, ts, hash_evento, 'SILVER' AS capa
FROM typed_messages
WHERE is_valid
