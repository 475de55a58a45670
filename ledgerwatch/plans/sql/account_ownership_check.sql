SELECT
    cuenta_id, paid.cliente_id,
    count(*) AS transacciones,
    CAST(sum(monto) AS DECIMAL(28, 2)) AS monto_total,
    min(ts) AS primera_transaccion,
    max(ts) AS ultima_transaccion,
    cuentas.cliente_id AS titular_id
FROM transacciones_procesadas AS paid JOIN cuentas USING (cuenta_id)
WHERE paid.cliente_id <> cuentas.cliente_id
GROUP BY ALL
