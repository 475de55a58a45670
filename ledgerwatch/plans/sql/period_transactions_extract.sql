SELECT row_number() OVER (ORDER BY ts, event_id) AS posicion, * EXCLUDE (procesado_en)
FROM transacciones_procesadas
WHERE strftime(ts, '%Y-%m') = '2025-03'
