SELECT row_number() OVER (ORDER BY ts DESC, event_id) AS posicion, * EXCLUDE (procesado_en)
FROM transacciones_procesadas
WHERE cuenta_id = 'CTA-000000001' AND estado = 'APPROVED'
  AND CAST(ts AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2025-03-31'
QUALIFY posicion BETWEEN 11 AND 60
