-- uses: transaction_details
SELECT columna, filas, filas - filled AS nulos
FROM (
    SELECT count(*) AS filas,
           count(COLUMNS('^(event_id|monto|moneda|estado|ts|kyc_status|tipo_cuenta)$'))
    FROM transaction_details
) UNPIVOT (filled FOR columna IN (COLUMNS(* EXCLUDE (filas))))
