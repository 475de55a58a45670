-- uses: typed_messages
SELECT
    kafka_partition, kafka_offset, event_id,
    CASE WHEN is_blank THEN 'VACIO' ELSE concat_ws(',',
        CASE WHEN event_id IS NULL THEN 'SIN_EVENT_ID' END,
        CASE WHEN monto IS NULL THEN 'SIN_MONTO' WHEN monto <= 0 THEN 'MONTO_NO_POSITIVO' END,
        CASE WHEN moneda IN ('CLP', 'USD', 'EUR', 'GBP', 'BRL') THEN NULL
             ELSE 'MONEDA_INVALIDA' END,
        CASE WHEN estado IN ('PENDING', 'APPROVED', 'REJECTED', 'REVERSED') THEN NULL
             ELSE 'ESTADO_INVALIDO' END,
        CASE WHEN ts_texto IS NULL THEN 'SIN_TIMESTAMP' END) END AS motivos,
    kafka_value
FROM typed_messages
WHERE NOT is_valid
