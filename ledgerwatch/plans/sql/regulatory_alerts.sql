-- uses: classified_transactions
SELECT periodo, row_number() OVER (PARTITION BY periodo ORDER BY monto DESC, event_id) AS posicion,
       event_id, cliente_id, monto, moneda, estado, ts, kyc_status, tipo_alerta
FROM classified_transactions
WHERE tipo_alerta IS NOT NULL
