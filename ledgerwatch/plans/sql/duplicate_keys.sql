SELECT clave, valor, count(*) - count(solicitud_id) AS almacenadas,
       count(DISTINCT solicitud_id) AS solicitadas, min(solicitud_id) AS primera_solicitud
FROM (
    SELECT 'cliente_id' AS clave, cliente.cliente_id AS valor, solicitud_id FROM solicitudes
    UNION ALL SELECT 'rut', cliente.rut, solicitud_id FROM solicitudes
    UNION ALL SELECT 'cuenta_id', cuenta.cuenta_id, solicitud_id FROM solicitudes
    UNION ALL SELECT 'cliente_id', cliente_id, NULL FROM clientes
    UNION ALL SELECT 'rut', rut, NULL FROM clientes
    UNION ALL SELECT 'cuenta_id', cuenta_id, NULL FROM cuentas
)
WHERE valor IS NOT NULL
GROUP BY clave, valor
HAVING almacenadas + solicitadas > 1
