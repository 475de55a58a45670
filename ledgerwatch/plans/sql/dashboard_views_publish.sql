-- uses: model_summary, predictions_daily, alerts_by_risk_band, alert_trend_monthly, reports_latest
SELECT 'vista_resumen_modelo' AS vista, 'TOTAL' AS clave, total_evaluadas AS total,
       total_alertas AS alertas, tasa_alerta_pct AS porcentaje
FROM model_summary
UNION ALL
SELECT 'vista_distribucion_diaria', CAST(fecha AS VARCHAR), total, sospechosas, NULL
FROM predictions_daily
UNION ALL
SELECT 'vista_alertas_por_rango', rango_riesgo, cantidad, cantidad, prob_promedio_pct
FROM alerts_by_risk_band
UNION ALL
SELECT 'vista_tendencia_mensual', mes, total_evaluadas, alertas, tasa_alerta_pct
FROM alert_trend_monthly
UNION ALL
SELECT 'vista_integridad_reportes', reporte_id, 1, CAST(length(hash_integridad) <> 64 AS INT), NULL
FROM reports_latest
