-- uses: training_set
SELECT
    event_id,
    es_sospechosa,
    coalesce((monto - avg(monto) OVER ()) / nullif(stddev_pop(monto) OVER (), 0), 0) AS monto_norm,
    CAST(hour(ts) AS INT) AS hora_del_dia,
    CAST(isodow(ts) - 1 AS INT) AS dia_semana,
    if(isodow(ts) > 5, 1, 0) AS es_fin_semana,
    if(moneda = 'BRL', 1, 0) AS moneda_brl,
    if(moneda = 'CLP', 1, 0) AS moneda_clp,
    if(moneda = 'EUR', 1, 0) AS moneda_eur,
    if(moneda = 'GBP', 1, 0) AS moneda_gbp,
    if(moneda = 'USD', 1, 0) AS moneda_usd,
    if(kyc_status = 'BLOCKED', 1, 0) AS kyc_status_blocked,
    if(kyc_status = 'PENDING', 1, 0) AS kyc_status_pending,
    if(kyc_status = 'VERIFIED', 1, 0) AS kyc_status_verified,
    if(tipo_cuenta = 'ahorro', 1, 0) AS tipo_cuenta_ahorro,
    if(tipo_cuenta = 'corriente', 1, 0) AS tipo_cuenta_corriente,
    if(tipo_cuenta = 'vista', 1, 0) AS tipo_cuenta_vista
FROM training_set
