-- uses: reports_latest
SELECT reporte_id, periodo, fecha_generacion, hash_integridad,
       if(length(hash_integridad) = 64, 'OK ✓', 'ALERTA ✗') AS estado_integridad
FROM reports_latest
