-- uses: classified_transactions, latest_predictions
SELECT * FROM classified_transactions JOIN latest_predictions USING (event_id)
