-- uses: classified_transactions, latest_predictions
SELECT
    coalesce(tipo_alerta, 'NINGUNA') AS tipo_alerta,
    coalesce(['LEGITIMA', 'SOSPECHOSA'][prediccion_binaria + 1], 'SIN_PREDICCION') AS veredicto,
    count(*) AS transacciones,
    count(*) FILTER (es_sospechosa = 1) AS rechazadas_o_revertidas,
    CAST(sum(monto) AS DECIMAL(28, 2)) AS monto_total
FROM classified_transactions LEFT JOIN latest_predictions USING (event_id)
GROUP BY 1, 2
