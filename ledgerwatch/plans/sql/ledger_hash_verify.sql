-- uses: canonical_hashes
SELECT event_id, strftime(ts, '%Y-%m') AS periodo, hash_evento, recomputed AS hash_calculado,
       CASE WHEN hash_evento = md5(event_id) THEN 'MD5_ANTIGUO' ELSE 'ALTERADA' END AS motivo
FROM transacciones_procesadas JOIN canonical_hashes USING (event_id)
WHERE origin = 'ledger' AND hash_evento <> recomputed
