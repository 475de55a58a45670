-- uses: account_statistics_stream
SELECT
    cuenta_id, tipo_cuenta, saldo, nombre, kyc_status,
    coalesce(COLUMNS('^(total_transacciones|monto_.*|aprobadas|rechazadas|revertidas)$'), 0),
    primera_transaccion, ultima_transaccion
FROM cuentas
LEFT JOIN clientes USING (cliente_id)
LEFT JOIN account_statistics_stream USING (cuenta_id)
