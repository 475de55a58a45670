WITH shares AS (
    SELECT
        strftime(timestamp_prediccion, '%Y-%m') AS mes, band, count(*) AS total_evaluadas,
        (count(*) FILTER (least(floor(probabilidad_sospechosa * 10), 9) = band) + 0.5e0)
            / (count(*) + 5) AS share
    FROM (SELECT *, unnest(range(10)) AS band FROM predicciones_modelo)
    GROUP BY mes, band
), compared AS (
    SELECT *, lag(mes) OVER in_time AS mes_anterior, lag(share) OVER in_time AS before
    FROM shares
    WINDOW in_time AS (PARTITION BY band ORDER BY mes)
)
SELECT
    mes, mes_anterior, total_evaluadas,
    sum((share - before) * ln(share / before) ORDER BY band) AS psi,
    CASE WHEN psi < 0.1 THEN 'ESTABLE' WHEN psi < 0.25 THEN 'VIGILAR'
         WHEN psi >= 0.25 THEN 'CAMBIO' END AS estado
FROM compared
GROUP BY mes, mes_anterior, total_evaluadas
