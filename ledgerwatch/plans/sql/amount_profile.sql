SELECT count(*) AS filas, avg(amount) AS media, stddev_samp(amount) AS desviacion,
       quantile_cont(amount, 0.25) AS p25, median(amount) AS mediana, quantile_cont(amount, 0.75) AS p75
FROM (SELECT CAST(monto AS DOUBLE) AS amount FROM transacciones_procesadas)
