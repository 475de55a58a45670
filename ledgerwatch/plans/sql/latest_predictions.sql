-- uses: banded_predictions
SELECT * RENAME (transaction_id AS event_id),
       count(*) OVER (PARTITION BY transaction_id) AS evaluaciones
FROM banded_predictions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY timestamp_prediccion DESC, id DESC) = 1
