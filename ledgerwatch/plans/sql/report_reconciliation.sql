-- uses: classified_transactions
WITH today AS (
    SELECT periodo, count(*) AS transactions, sum(monto) AS amount, count(tipo_alerta) AS alerts
    FROM classified_transactions
    GROUP BY periodo
), reported AS (
    SELECT DISTINCT ON (periodo) * FROM reportes_regulatorios ORDER BY fecha_generacion DESC, reporte_id
)
SELECT
    periodo,
    reporte_id,
    coalesce(transactions, 0) - total_transacciones AS dif_transacciones,
    CAST(coalesce(amount, 0) - total_monto_clp AS DECIMAL(28, 2)) AS dif_monto,
    coalesce(alerts, 0) - total_alertas AS dif_alertas,
    CASE WHEN reporte_id IS NULL THEN 'SIN_REPORTE'
         WHEN dif_transacciones <> 0 OR dif_monto <> 0 OR dif_alertas <> 0 THEN 'DIFIERE'
         ELSE 'CUADRA' END AS resultado
FROM today FULL JOIN reported USING (periodo)
