-- uses: decoded_messages
SELECT
    * EXCLUDE (part),
    try_cast(part.day || ' ' || coalesce(nullif(left(part.clock, 15), ''), '00:00:00') AS TIMESTAMP)
        - to_minutes(coalesce(try_cast(part.sign || '1' AS INT)
            * (60 * try_cast(part.hours AS INT) + try_cast(part.minutes AS INT)), 0)) AS ts,
    coalesce(event_id IS NOT NULL AND ts_texto IS NOT NULL AND monto > 0
             AND moneda IN ('CLP', 'USD', 'EUR', 'GBP', 'BRL')
             AND estado IN ('PENDING', 'APPROVED', 'REJECTED', 'REVERSED'), false) AS is_valid,
    coalesce(event_id, cliente_id, cuenta_id, CAST(monto AS VARCHAR), moneda, estado,
             ts_texto, hash_evento) IS NULL AS is_blank,
    row_number() OVER (ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS arrival
FROM (
    SELECT *, regexp_extract(
        ts_texto,
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
        ['day', 'clock', 'sign', 'hours', 'minutes']) AS part
    FROM decoded_messages
)
