SELECT DISTINCT permisos_roles.*
FROM permisos_roles JOIN politica_roles ON rol = grantee
WHERE list_contains(no_debe_tener, privilege_type)
