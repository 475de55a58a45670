-- uses: sensitive_column_scan
SELECT
    grantee,
    count(DISTINCT (table_schema, table_name))
        FILTER (razon IS NOT NULL AND privilege_type = 'SELECT') AS tablas_legibles,
    count(DISTINCT (table_schema, table_name, column_name))
        FILTER (razon IS NOT NULL AND privilege_type = 'SELECT') AS columnas_legibles,
    count(DISTINCT (table_schema, table_name))
        FILTER (razon IS NOT NULL AND privilege_type IN ('INSERT', 'UPDATE', 'DELETE', 'TRUNCATE'))
        AS tablas_modificables
FROM permisos_roles LEFT JOIN sensitive_column_scan USING (table_schema, table_name)
GROUP BY grantee
