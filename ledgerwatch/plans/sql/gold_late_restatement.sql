-- uses: typed_messages
SELECT
    strftime(ts, '%Y-%m') AS periodo, estado, moneda,
    count(*) AS total_transacciones,
    sum(monto) AS total_monto,
    avg(monto) AS monto_promedio,
    max(monto) AS monto_maximo,
    min(monto) AS monto_minimo,
    count(*) FILTER (is_new) AS agregadas,
    CASE WHEN NOT bool_or(is_new) THEN 'SIN_CAMBIO' WHEN bool_and(is_new) THEN 'NUEVO'
         ELSE 'CORREGIDO' END AS cambio
FROM (
    SELECT ts, estado, moneda, CAST(monto AS DOUBLE) AS monto, false AS is_new
    FROM transacciones_procesadas
    UNION ALL
    SELECT ts, estado, moneda, monto, true
    FROM typed_messages ANTI JOIN transacciones_procesadas USING (event_id)
    WHERE is_valid AND ts IS NOT NULL
    QUALIFY arrival = min(arrival) OVER (PARTITION BY event_id)
)
GROUP BY 1, 2, 3
