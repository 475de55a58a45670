-- uses: classification_metrics
WITH classes AS (
    SELECT clase, hits / greatest(predicted, 1) AS precision_clase,
           hits / greatest(soporte, 1) AS sensibilidad,
           2 * hits / greatest(predicted + soporte, 1) AS f1, soporte
    FROM (
        SELECT 'Legítima' AS clase, vn AS hits, vn + fn AS predicted, vn + fp AS soporte
        FROM classification_metrics
        UNION ALL
        SELECT 'Sospechosa', vp, vp + fp, vp + fn FROM classification_metrics
    )
)
SELECT * FROM classes
UNION ALL
SELECT 'macro avg', avg(COLUMNS('precision|sensibilidad|f1')), CAST(sum(soporte) AS BIGINT) FROM classes
UNION ALL
SELECT 'weighted avg', sum(soporte * COLUMNS('precision|sensibilidad|f1')) / greatest(sum(soporte), 1),
       CAST(sum(soporte) AS BIGINT)
FROM classes
