-- uses: client_load
WITH wanted AS (
    SELECT DISTINCT solicitud_id, cuenta.cuenta_id, cuenta.cliente_id,
           coalesce(cuenta.tipo_cuenta, 'corriente') AS tipo_cuenta,
           CAST(coalesce(cuenta.saldo, 0) AS DECIMAL(18, 2)) AS saldo
    FROM solicitudes
    WHERE cuenta IS NOT NULL
), checked AS (
    SELECT *, CASE
        WHEN cuenta_id IS NULL OR cliente_id IS NULL
             OR tipo_cuenta NOT IN ('corriente', 'vista', 'ahorro') THEN 'INVALIDA'
        WHEN cliente_id NOT IN (
            SELECT cliente_id FROM clientes
            UNION SELECT cliente_id FROM client_load WHERE resultado = 'INSERTADA') THEN 'SIN_CLIENTE'
        WHEN cuenta_id IN (SELECT cuenta_id FROM cuentas) THEN 'ID_EXISTENTE' END AS refusal
    FROM wanted
)
SELECT * EXCLUDE (refusal), coalesce(refusal, CASE
    WHEN solicitud_id = min(solicitud_id) OVER (PARTITION BY cuenta_id, refusal) THEN 'INSERTADA'
    ELSE 'ID_EXISTENTE' END) AS resultado
FROM checked
