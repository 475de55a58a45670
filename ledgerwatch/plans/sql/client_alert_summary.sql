-- uses: classified_transactions
SELECT
    cliente_id,
    kyc_status,
    count(*) AS total_transacciones,
    count(*) FILTER (tipo_alerta = 'UMBRAL_CMF') AS umbral_cmf,
    count(*) FILTER (tipo_alerta = 'CLIENTE_BLOQUEADO') AS cliente_bloqueado,
    count(*) FILTER (tipo_alerta = 'RECHAZO_ALTO_MONTO') AS rechazo_alto_monto,
    CAST(sum(monto) FILTER (tipo_alerta IS NOT NULL) AS DECIMAL(28, 2)) AS monto_alertado,
    count(DISTINCT periodo) FILTER (tipo_alerta IS NOT NULL) AS periodos_con_alerta,
    max(ts) FILTER (tipo_alerta IS NOT NULL) AS ultima_alerta
FROM classified_transactions
WHERE cliente_id IS NOT NULL
GROUP BY cliente_id, kyc_status
HAVING count(tipo_alerta) > 0
