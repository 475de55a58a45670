SELECT event_id, cambio, CASE WHEN cambio = 'MODIFICADA' THEN differing END AS campos,
       cambio <> 'AGREGADA' AS infraccion
FROM (
    SELECT DISTINCT event_id, CASE
        WHEN now.ts IS NULL THEN 'ELIMINADA'
        WHEN was.ts IS NOT NULL THEN 'MODIFICADA'
        WHEN now.procesado_en < TIMESTAMP '2024-07-01' THEN 'RETROACTIVA'
        ELSE 'AGREGADA'
    END AS cambio, concat_ws(',',
        CASE WHEN was.cliente_id IS DISTINCT FROM now.cliente_id THEN 'cliente_id' END,
        CASE WHEN was.cuenta_id IS DISTINCT FROM now.cuenta_id THEN 'cuenta_id' END,
        CASE WHEN was.estado IS DISTINCT FROM now.estado THEN 'estado' END,
        CASE WHEN was.hash_evento IS DISTINCT FROM now.hash_evento THEN 'hash_evento' END,
        CASE WHEN was.moneda IS DISTINCT FROM now.moneda THEN 'moneda' END,
        CASE WHEN was.monto IS DISTINCT FROM now.monto THEN 'monto' END,
        CASE WHEN was.procesado_en IS DISTINCT FROM now.procesado_en THEN 'procesado_en' END,
        CASE WHEN was.ts IS DISTINCT FROM now.ts THEN 'ts' END
    ) AS differing
    FROM transacciones_respaldo AS was FULL JOIN transacciones_procesadas AS now USING (event_id)
)
WHERE differing <> ''
