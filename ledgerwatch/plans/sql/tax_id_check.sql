WITH parsed AS (
    SELECT *, upper(rut[-1]) AS mark,
           CASE WHEN regexp_full_match(rut, '(\d{1,9}|\d{1,3}(\.\d{3}){1,2})-[\dkK]')
                THEN CAST(replace(rut[:-3], '.', '') AS BIGINT) END AS number
    FROM clientes
), checked AS (
    SELECT
        *,
        11 - list_sum(list_transform(
            string_split(reverse(CAST(number AS VARCHAR)), ''),
            lambda digit, place: CAST(digit AS INT) * ((place - 1) % 6 + 2))) % 11 AS due,
        CASE WHEN count(number) OVER alike > 1 THEN min(cliente_id) OVER alike END AS primer_cliente_id
    FROM parsed
    WINDOW alike AS (PARTITION BY number, mark)
)
SELECT
    cliente_id,
    concat_ws(
        ',',
        CASE WHEN rut IS NULL THEN 'SIN_RUT' WHEN number IS NULL THEN 'FORMATO_INVALIDO' END,
        CASE WHEN mark <> CASE due WHEN 11 THEN '0' WHEN 10 THEN 'K' ELSE CAST(due AS VARCHAR) END
             THEN 'DIGITO_INCORRECTO' END,
        CASE WHEN primer_cliente_id IS NOT NULL THEN 'COMPARTIDO' END
    ) AS motivos,
    primer_cliente_id
FROM checked
WHERE motivos <> ''
