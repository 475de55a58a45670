-- uses: classified_transactions
SELECT
    periodo,
    count(event_id) AS total_transacciones,
    CAST(coalesce(sum(monto), 0) AS DECIMAL(28, 2)) AS total_monto,
    coalesce(avg(monto), 0) AS monto_promedio,
    count(*) FILTER (estado = 'APPROVED') AS aprobadas,
    count(*) FILTER (estado = 'REJECTED') AS rechazadas,
    count(*) FILTER (estado = 'REVERSED') AS revertidas,
    count(*) FILTER (moneda = 'USD') AS en_usd,
    count(*) FILTER (monto >= 10000000) AS sobre_umbral_cmf
FROM classified_transactions
FULL JOIN (
    SELECT strftime(first_day, '%Y-%m') AS periodo
    FROM generate_series(DATE '2023-12-01', DATE '2025-07-01', INTERVAL 1 MONTH) AS months (first_day)
) USING (periodo)
GROUP BY 1
