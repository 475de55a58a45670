WITH compared AS (
    SELECT
        reporte_id,
        CASE WHEN today.reporte_id IS NULL THEN 'ELIMINADA'
             WHEN backup.reporte_id IS NOT NULL THEN 'MODIFICADA'
             WHEN today.fecha_generacion < TIMESTAMP '2025-01-01' THEN 'RETROACTIVA'
             ELSE 'AGREGADA' END AS cambio,
        concat_ws(',',
            CASE WHEN today.contenido_json IS DISTINCT FROM backup.contenido_json THEN 'contenido_json' END,
            CASE WHEN today.fecha_generacion != backup.fecha_generacion THEN 'fecha_generacion' END,
            CASE WHEN today.hash_integridad != backup.hash_integridad THEN 'hash_integridad' END,
            CASE WHEN today.periodo != backup.periodo THEN 'periodo' END,
            CASE WHEN today.total_alertas != backup.total_alertas THEN 'total_alertas' END,
            CASE WHEN today.total_monto_clp != backup.total_monto_clp THEN 'total_monto_clp' END,
            CASE WHEN today.total_transacciones != backup.total_transacciones THEN 'total_transacciones' END
        ) AS differing
    FROM (SELECT DISTINCT * FROM reportes_respaldo) backup FULL JOIN reportes_regulatorios today USING (reporte_id)
)
SELECT reporte_id, cambio, CASE cambio WHEN 'MODIFICADA' THEN differing END AS campos, cambio != 'AGREGADA' AS infraccion
FROM compared
WHERE cambio != 'MODIFICADA' OR differing != ''
