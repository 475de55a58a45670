SELECT table_schema, column_name, data_type, ordinal_position,
       regexp_matches(lower(column_name), 'nombre|rut|email|telefono|direccion') AS dato_personal,
       bool_or(dato_personal) OVER (PARTITION BY table_schema) AS tabla_expuesta
FROM catalogo_columnas
WHERE table_name = 'predicciones_modelo'
