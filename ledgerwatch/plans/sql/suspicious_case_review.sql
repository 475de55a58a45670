-- uses: scored_transactions
SELECT event_id, cliente_id, cuenta_id, monto, moneda, estado, ts, kyc_status, tipo_cuenta,
       probabilidad_sospechosa, timestamp_prediccion, evaluaciones, rango_riesgo
FROM scored_transactions
WHERE prediccion_binaria = 1
