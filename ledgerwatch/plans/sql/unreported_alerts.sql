-- uses: classified_transactions
WITH filed AS (
    SELECT DISTINCT ON (periodo)
        periodo, reporte_id, fecha_generacion,
        contenido_json ->> '$.alertas_regulatorias[*].event_id' AS listed
    FROM reportes_regulatorios
    WHERE json_type(contenido_json) = 'OBJECT'
    ORDER BY fecha_generacion DESC, reporte_id
)
SELECT
    periodo, reporte_id, event_id, monto, tipo_alerta,
    CASE WHEN reporte_id IS NULL THEN 'SIN_REPORTE'
         WHEN procesado_en > fecha_generacion THEN 'CARGA_TARDIA'
         ELSE 'OMITIDA' END AS motivo
FROM classified_transactions LEFT JOIN filed USING (periodo)
WHERE tipo_alerta IS NOT NULL AND list_contains(listed, event_id) IS NOT TRUE
