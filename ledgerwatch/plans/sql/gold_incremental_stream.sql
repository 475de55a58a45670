-- uses: silver_verified
SELECT
    strftime(ts, '%Y-%m') AS periodo, estado, moneda,
    count(*) AS total_transacciones,
    sum(monto) AS total_monto,
    avg(monto) AS monto_promedio,
    max(monto) AS monto_maximo,
    min(monto) AS monto_minimo
FROM silver_verified
GROUP BY ALL
