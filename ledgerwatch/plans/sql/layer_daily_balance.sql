-- uses: typed_messages
SELECT
    CAST(kafka_timestamp AS DATE) AS fecha,
    count(*) AS recibidos,
    count(*) FILTER (fate = 'rejected') AS rechazados,
    count(*) FILTER (fate = 'repeated') AS repetidos,
    count(*) FILTER (fate = 'loaded') AS ya_cargados,
    count(*) FILTER (fate = 'new') AS nuevos
FROM (
    SELECT kafka_timestamp, CASE
        WHEN NOT is_valid THEN 'rejected'
        WHEN arrival > min(arrival) OVER (PARTITION BY event_id, is_valid) THEN 'repeated'
        WHEN event_id IN (SELECT event_id FROM transacciones_procesadas) THEN 'loaded'
        ELSE 'new' END AS fate
    FROM typed_messages
)
GROUP BY fecha
