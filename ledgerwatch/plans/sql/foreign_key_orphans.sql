SELECT relacion, valor, count(*) AS filas
FROM (
    SELECT 'cuentas.cliente_id' AS relacion, cliente_id AS valor
    FROM cuentas ANTI JOIN clientes USING (cliente_id)
    UNION ALL
    SELECT 'transacciones_procesadas.cliente_id', cliente_id
    FROM transacciones_procesadas ANTI JOIN clientes USING (cliente_id)
    UNION ALL
    SELECT 'transacciones_procesadas.cuenta_id', cuenta_id
    FROM transacciones_procesadas ANTI JOIN cuentas USING (cuenta_id)
    UNION ALL
    SELECT 'predicciones_modelo.transaction_id', transaction_id
    FROM predicciones_modelo ANTI JOIN transacciones_procesadas ON event_id = transaction_id
)
WHERE valor IS NOT NULL
GROUP BY ALL
