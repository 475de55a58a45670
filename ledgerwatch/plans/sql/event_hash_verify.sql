-- uses: typed_messages, canonical_hashes
SELECT
    kafka_partition, kafka_offset, typed_messages.event_id,
    CASE WHEN is_blank THEN 'VACIO' WHEN hash_evento IS NULL THEN 'SIN_HASH'
         WHEN hash_evento = recomputed THEN 'VALIDO' ELSE 'ALTERADO' END AS resultado,
    CASE WHEN hash_evento <> recomputed THEN recomputed END AS hash_calculado
FROM typed_messages JOIN canonical_hashes USING (kafka_partition, kafka_offset)
