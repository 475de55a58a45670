-- uses: decoded_messages
WITH requests AS (SELECT DISTINCT * FROM solicitudes), counted AS (
    SELECT 'evento' AS origen, count(*) AS evaluadas, MAP {
        'event_id NO_NULO': count_if(event_id IS NULL),
        'monto NO_NULO': count_if(monto IS NULL),
        'estado NO_NULO': count_if(estado IS NULL),
        'hash_evento NO_NULO': count_if(hash_evento IS NULL),
        'monto DOMINIO': count_if(monto < 5e-3 OR monto >= 1e16),
        'moneda DOMINIO': count_if(length(rtrim(moneda, ' ')) > 3),
        'estado DOMINIO': count_if(estado NOT IN ('PENDING', 'APPROVED', 'REJECTED', 'REVERSED'))
    } AS rules
    FROM decoded_messages
    UNION ALL
    SELECT 'cliente', count(*), MAP {
        'cliente_id NO_NULO': count_if(cliente.cliente_id IS NULL),
        'nombre NO_NULO': count_if(cliente.nombre IS NULL),
        'kyc_status DOMINIO': count_if(cliente.kyc_status NOT IN ('VERIFIED', 'PENDING', 'BLOCKED'))
    }
    FROM requests WHERE cliente IS NOT NULL
    UNION ALL
    SELECT 'cuenta', count(*), MAP {
        'cuenta_id NO_NULO': count_if(cuenta.cuenta_id IS NULL),
        'cliente_id NO_NULO': count_if(cuenta.cliente_id IS NULL),
        'tipo_cuenta DOMINIO': count_if(cuenta.tipo_cuenta NOT IN ('corriente', 'vista', 'ahorro'))
    }
    FROM requests WHERE cuenta IS NOT NULL
)
SELECT origen, split_part(rule.key, ' ', 1) AS campo, split_part(rule.key, ' ', 2) AS regla,
       evaluadas, CAST(coalesce(rule.value, 0) AS BIGINT) AS infracciones
FROM (SELECT *, unnest(map_entries(rules)) AS rule FROM counted)
