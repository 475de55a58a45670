-- uses: decoded_messages
SELECT
    event_id,
    count(*) AS copias,
    count(DISTINCT (cliente_id, cuenta_id, monto, moneda, estado, ts_texto)) AS versiones,
    versiones > 1 AS en_conflicto,
    min(kafka_timestamp) AS primera_llegada,
    max(kafka_timestamp) AS ultima_llegada
FROM decoded_messages
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING copias > 1
