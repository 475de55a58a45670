-- The list holds the words that mark a column name as sensitive, in order of precedence.
SELECT table_schema, table_name, column_name, data_type, list_filter(
    ['nombre', 'rut', 'email', 'correo', 'telefono', 'direccion', 'cuenta', 'cuenta_id', 'cliente_id',
     'monto', 'saldo', 'password', 'contrasena', 'token', 'kyc', 'dni', 'pasaporte'],
    lambda word: contains(lower(column_name), word))[1] AS razon
FROM catalogo_columnas
WHERE razon IS NOT NULL AND table_schema NOT IN ('pg_catalog', 'information_schema')
