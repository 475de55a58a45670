-- uses: typed_messages, loadable_events
SELECT
    strftime(ts, '%Y-%m') AS periodo, estado, moneda,
    count(*) AS total_transacciones,
    sum(monto) AS total_monto,
    avg(monto) AS monto_promedio,
    max(monto) AS monto_maximo,
    min(monto) AS monto_minimo,
    count(*) FILTER (arrival IN (SELECT arrival FROM loadable_events)) AS cargadas
FROM typed_messages
WHERE is_valid
GROUP BY 1, 2, 3
