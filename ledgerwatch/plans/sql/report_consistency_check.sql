SELECT reporte_id, verdict.key AS campo, periodo
FROM (
    SELECT reporte_id, periodo, unnest(map_entries(MAP {
        'reporte_id': (contenido_json -> 'reporte_id') = to_json(reporte_id),
        'periodo': (contenido_json -> 'periodo') = to_json(periodo),
        'hash_integridad': (contenido_json -> 'hash_integridad') = to_json(rtrim(hash_integridad, ' ')),
        'total_transacciones': total_transacciones = try_cast(
            concat(contenido_json -> '$.estadisticas.total_transacciones') AS DECIMAL(28, 2)),
        'total_monto_clp': total_monto_clp = try_cast(
            concat(contenido_json -> '$.estadisticas.total_monto_clp') AS DECIMAL(28, 2)),
        'total_alertas': total_alertas = try_cast(
            concat(contenido_json -> 'total_alertas_regulatorias') AS DECIMAL(28, 2))})) AS verdict
    FROM reportes_regulatorios
    WHERE contenido_json IS NOT NULL
)
WHERE verdict.value IS NOT TRUE
