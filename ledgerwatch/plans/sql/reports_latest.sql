SELECT
    CAST(row_number() OVER (ORDER BY fecha_generacion DESC, reporte_id) AS INT) AS posicion,
    * EXCLUDE (contenido_json) REPLACE (rtrim(hash_integridad, ' ') AS hash_integridad),
    if(length(rtrim(hash_integridad, ' ')) = 64, 'ÍNTEGRO', 'COMPROMETIDO') AS estado_integridad
FROM reportes_regulatorios
QUALIFY posicion <= 12
