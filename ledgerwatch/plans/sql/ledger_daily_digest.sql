-- uses: canonical_hashes
SELECT
    CAST(ts AS DATE) AS fecha,
    count(*) AS total_transacciones,
    CAST(sum(monto) AS DECIMAL(28, 2)) AS total_monto,
    sha256(string_agg(recomputed, '' ORDER BY recomputed)) AS sello
FROM transacciones_procesadas JOIN canonical_hashes USING (event_id)
WHERE origin = 'ledger'
GROUP BY fecha
