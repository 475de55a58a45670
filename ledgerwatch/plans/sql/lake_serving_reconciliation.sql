-- uses: typed_messages
SELECT
    event_id,
    copias,
    CASE
        WHEN kept.procesado_en IS NULL THEN 'NO_CARGADO'
        WHEN sent.cliente_id IS NOT DISTINCT FROM kept.cliente_id
             AND sent.cuenta_id IS NOT DISTINCT FROM kept.cuenta_id
             AND try_cast(CAST(sent.monto AS VARCHAR) AS DECIMAL(18, 2)) = kept.monto
             AND sent.moneda = kept.moneda AND sent.estado = kept.estado
             AND sent.ts = kept.ts AND sent.hash_evento = kept.hash_evento THEN 'IGUAL'
        ELSE 'DISTINTO'
    END AS resultado,
    procesado_en
FROM (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS copias
    FROM typed_messages
    WHERE is_valid
    QUALIFY arrival = min(arrival) OVER (PARTITION BY event_id)
) AS sent
LEFT JOIN transacciones_procesadas AS kept USING (event_id)
