WITH RECURSIVE wanted AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY solicitud_id) AS turn, solicitud_id, cliente.cliente_id,
           cliente.nombre, cliente.rut, coalesce(cliente.kyc_status, 'PENDING') AS kyc_status
    FROM (SELECT DISTINCT solicitud_id, cliente FROM solicitudes WHERE cliente IS NOT NULL)
), in_turn (turn, ids, ruts, resultado) AS (
    SELECT CAST(0 AS BIGINT), coalesce(list(cliente_id), []), coalesce(list(rut), []), '' FROM clientes
    UNION ALL
    SELECT
        turn,
        CASE WHEN outcome = 'INSERTADA' THEN list_append(ids, cliente_id) ELSE ids END,
        CASE WHEN outcome = 'INSERTADA' THEN list_append(ruts, rut) ELSE ruts END,
        outcome
    FROM (
        SELECT wanted.*, ids, ruts, CASE
            WHEN cliente_id IS NULL OR nombre IS NULL
                 OR kyc_status NOT IN ('VERIFIED', 'PENDING', 'BLOCKED') THEN 'INVALIDA'
            WHEN list_contains(ids, cliente_id) THEN 'ID_EXISTENTE'
            WHEN list_contains(ruts, rut) THEN 'RUT_EXISTENTE'
            ELSE 'INSERTADA' END AS outcome
        FROM in_turn JOIN wanted ON wanted.turn = in_turn.turn + 1
    )
)
SELECT solicitud_id, cliente_id, rut, kyc_status, resultado FROM wanted JOIN in_turn USING (turn)
