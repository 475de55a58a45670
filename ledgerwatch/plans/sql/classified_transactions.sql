-- uses: transaction_details
SELECT
    *,
    strftime(ts, '%Y-%m') AS periodo,
    CAST(estado IN ('REJECTED', 'REVERSED') AS INT) AS es_sospechosa,
    CASE WHEN monto >= 10000000 THEN 'UMBRAL_CMF'
         WHEN kyc_status = 'BLOCKED' THEN 'CLIENTE_BLOQUEADO'
         WHEN estado = 'REJECTED' AND monto >= 1000000 THEN 'RECHAZO_ALTO_MONTO' END AS tipo_alerta
FROM transaction_details
