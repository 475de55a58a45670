-- uses: canonical_hashes
SELECT
    event_id,
    count(*) AS en_bronze,
    count(*) AS con_hash_valido,
    count(*) FILTER (is_valid) AS en_silver,
    min(smallest) AS hash_menor,
    min(ts) FILTER (is_valid) AS ts_silver
FROM (
    SELECT *, monto > 0 AND moneda IN ('CLP', 'USD', 'EUR', 'GBP', 'BRL')
              AND estado IN ('PENDING', 'APPROVED', 'REJECTED', 'REVERSED') AS is_valid
    FROM eventos_origen
)
JOIN (
    SELECT event_id, min(recomputed) AS smallest
    FROM canonical_hashes WHERE origin = 'source' GROUP BY event_id
) USING (event_id)
GROUP BY event_id
