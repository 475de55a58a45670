SELECT transacciones_procesadas.*, nombre, kyc_status, tipo_cuenta, saldo
FROM transacciones_procesadas
LEFT JOIN clientes USING (cliente_id)
LEFT JOIN cuentas USING (cuenta_id)
