SELECT
    solo_sospechosas,
    CAST(row_number() OVER (
        PARTITION BY solo_sospechosas ORDER BY probabilidad_sospechosa DESC, id) AS INT) AS posicion,
    * EXCLUDE (solo_sospechosas)
FROM (
    SELECT false AS solo_sospechosas, * FROM predicciones_modelo
    UNION ALL
    SELECT true, * FROM predicciones_modelo WHERE prediccion_binaria = 1
)
QUALIFY posicion <= 50
