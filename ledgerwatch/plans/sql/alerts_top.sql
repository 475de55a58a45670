-- uses: classified_transactions
SELECT CAST(row_number() OVER (ORDER BY monto DESC, event_id) AS INT) AS posicion,
       event_id, cliente_id, cuenta_id, monto, moneda, estado, ts, kyc_status, tipo_alerta
FROM classified_transactions
WHERE tipo_alerta IS NOT NULL
QUALIFY posicion <= 50
