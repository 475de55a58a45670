SELECT
    cliente_id,
    regexp_replace(regexp_replace(regexp_replace(COLUMNS('^(nombre|rut|email)$'),
        '[\p{Ll}\p{Lt}\p{Lm}\p{Lo}]', 'x', 'g'), '\p{Lu}', 'X', 'g'), '\p{Nd}', 'n', 'g'),
    kyc_status,
    fecha_registro
FROM clientes
