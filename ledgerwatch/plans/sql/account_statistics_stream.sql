SELECT
    cuenta_id,
    count(*) AS total_transacciones,
    CAST(sum(monto) AS DECIMAL(28, 2)) AS monto_total,
    avg(monto) AS monto_promedio,
    max(monto) AS monto_maximo,
    count(*) FILTER (estado = 'APPROVED') AS aprobadas,
    count(*) FILTER (estado = 'REJECTED') AS rechazadas,
    count(*) FILTER (estado = 'REVERSED') AS revertidas,
    min(ts) AS primera_transaccion,
    max(ts) AS ultima_transaccion
FROM transacciones_procesadas
WHERE cuenta_id IS NOT NULL
GROUP BY cuenta_id
