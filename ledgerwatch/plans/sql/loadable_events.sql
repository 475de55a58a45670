-- uses: typed_messages
SELECT *, try_cast(CAST(monto AS VARCHAR) AS DECIMAL(18, 2)) AS rounded
FROM typed_messages
WHERE is_valid AND ts IS NOT NULL AND hash_evento IS NOT NULL AND rounded > 0
  AND (cliente_id IS NULL OR cliente_id IN (SELECT cliente_id FROM clientes))
  AND (cuenta_id IS NULL OR cuenta_id IN (SELECT cuenta_id FROM cuentas))
  AND event_id NOT IN (SELECT event_id FROM transacciones_procesadas)
QUALIFY arrival = min(arrival) OVER (PARTITION BY event_id)
