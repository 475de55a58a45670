-- uses: typed_messages
SELECT
    event_id, cliente_id, cuenta_id, monto, moneda, estado, ts, kyc_status,
    CASE WHEN monto >= 10000000 THEN 'UMBRAL_CMF'
         WHEN kyc_status = 'BLOCKED' THEN 'CLIENTE_BLOQUEADO'
         WHEN estado = 'REJECTED' AND monto >= 1000000 THEN 'RECHAZO_ALTO_MONTO' END AS tipo_alerta
FROM typed_messages LEFT JOIN clientes USING (cliente_id)
WHERE is_valid
QUALIFY arrival = min(arrival) OVER (PARTITION BY event_id) AND tipo_alerta IS NOT NULL
