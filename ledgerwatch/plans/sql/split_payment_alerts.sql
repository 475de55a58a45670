SELECT
    cliente_id, CAST(ts AS DATE) AS fecha, moneda,
    count(*) AS transacciones,
    CAST(sum(monto) AS DECIMAL(28, 2)) AS monto_total,
    min(ts) AS primera_transaccion,
    max(ts) AS ultima_transaccion
FROM transacciones_procesadas
WHERE cliente_id IS NOT NULL AND monto < 10000000 AND estado IN ('PENDING', 'APPROVED')
GROUP BY ALL
HAVING sum(monto) >= 10000000
