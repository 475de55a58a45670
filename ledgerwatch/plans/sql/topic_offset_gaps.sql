SELECT
    kafka_partition,
    lag(kafka_offset) OVER in_order + 1 AS desde,
    kafka_offset - 1 AS hasta,
    hasta - desde + 1 AS perdidos,
    lag(kafka_timestamp) OVER in_order AS llegada_anterior,
    kafka_timestamp AS llegada_siguiente
FROM mensajes
WINDOW in_order AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
QUALIFY perdidos > 0
