SELECT
    cliente_id,
    if(asked IS NULL, nombre, 'ANONIMIZADO') AS nombre,
    if(asked IS NULL, rut, NULL) AS rut,
    if(asked IS NULL, email, NULL) AS email,
    kyc_status,
    asked IS NOT NULL AS anonimizado,
    asked AS solicitado_en,
    kept AS transacciones_conservadas
FROM (
    SELECT
        *,
        (SELECT min(recibido_en) FROM solicitudes WHERE anonimizar = person.cliente_id) AS asked,
        (SELECT count(*) FROM transacciones_procesadas WHERE cliente_id = person.cliente_id) AS kept
    FROM clientes AS person
)
