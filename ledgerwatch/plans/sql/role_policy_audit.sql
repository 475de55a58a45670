SELECT
    rol,
    existe,
    array_to_string(list_sort(held), ',') AS permisos,
    array_to_string(list_sort(list_intersect(held, no_debe_tener)), ',') AS prohibidos,
    array_to_string(list_sort(list_distinct(list_filter(
        debe_tener, lambda needed: len(held) > 0 AND NOT list_contains(held, needed)))), ',') AS faltantes,
    len(list_intersect(held, no_debe_tener)) AS alertas
FROM (
    SELECT rol, debe_tener, no_debe_tener, count(grantee) > 0 AS existe,
           list_distinct(list(privilege_type)) AS held
    FROM politica_roles LEFT JOIN permisos_roles ON grantee = rol
    GROUP BY ALL
)
