-- uses: classified_transactions
SELECT
    event_id, monto, moneda, estado, ts, kyc_status,
    coalesce(tipo_cuenta, (
        SELECT tipo_cuenta FROM classified_transactions
        GROUP BY tipo_cuenta ORDER BY count(tipo_cuenta) DESC, tipo_cuenta LIMIT 1)) AS tipo_cuenta,
    classified_transactions.tipo_cuenta IS NULL AS imputado,
    es_sospechosa
FROM classified_transactions
