-- uses: sensitive_column_scan, prediction_personal_data_check, forbidden_grants
SELECT *, if(alertas_permisos = 0, 'SIN ALERTAS CRÍTICAS', 'REVISAR ALERTAS ANTERIORES') AS estado_general
FROM (
    SELECT
        (SELECT count(*) FROM sensitive_column_scan) AS columnas_sensibles,
        (SELECT count(*) FROM prediction_personal_data_check WHERE dato_personal) AS columnas_personales,
        (SELECT count(*) FROM politica_roles) AS roles_verificados,
        (SELECT count(DISTINCT (grantee, privilege_type)) FROM forbidden_grants) AS alertas_permisos
)
