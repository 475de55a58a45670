-- uses: typed_messages, canonical_hashes
SELECT event_id, cliente_id, cuenta_id, monto, upper(trim(moneda, ' ')) AS moneda, estado, ts,
       hash_evento, kafka_partition, kafka_offset
FROM typed_messages JOIN canonical_hashes USING (kafka_partition, kafka_offset, event_id)
WHERE monto > 0 AND ts IS NOT NULL AND hash_evento = recomputed
  AND upper(trim(moneda, ' ')) IN ('CLP', 'USD', 'EUR', 'GBP', 'BRL')
  AND estado IN ('PENDING', 'APPROVED', 'REJECTED', 'REVERSED')
QUALIFY arrival = min(arrival) OVER (PARTITION BY event_id)
