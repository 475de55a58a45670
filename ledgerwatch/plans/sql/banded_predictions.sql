SELECT predicciones_modelo.*, rango_riesgo
FROM predicciones_modelo
ASOF JOIN (
    VALUES (0.9e0, '90-100% (Crítico)'), (0.7e0, '70-90%  (Alto)'),
           (0.5e0, '50-70%  (Medio)'), (0e0, '0-50%   (Bajo)')
) AS bands (lowest, rango_riesgo) ON probabilidad_sospechosa >= lowest
