"""Evaluation metrics for the fraud classifier.

Metrics are computed on *scored* rows, which have the true label es_sospechosa, the score
probabilidad_sospechosa and the predicted label prediccion_binaria.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.fraud.features import LABEL, with_label
from ledgerwatch.functions.rules import (
    alert_type,
    amount_alert,
    is_suspicious,
    safe_divide,
)
from ledgerwatch.functions.times import month_of
from ledgerwatch.operators.alerts import blocked
from ledgerwatch.operators.dedup import get_latest_predictions
from ledgerwatch.operators.ordering import with_running_totals
from ledgerwatch.sources.workspace import small_frame

# Confusion matrix cells, as (true label, predicted label).
_CONFUSION_CELLS = {"vp": (1, 1), "fp": (0, 1), "fn": (1, 0), "vn": (0, 0)}
# Each bucket spans a 0.1% change in odds, so buckets are narrowest near 0 and 1, where scores
# are concentrated. This yields tens of thousands of buckets.
_SCORE_BUCKET_SQL = (
    "floor(1000 * (ln(greatest(umbral, 1e-30D)) - ln(greatest(1 - umbral, 1e-30D))))"
)


def join_latest_predictions(
    predictions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Join each labelled transaction to its latest prediction, dropping unscored transactions."""
    return with_label(transactions).join(
        get_latest_predictions(predictions), "event_id"
    )


def confusion_matrix(
    scored: DataFrame, *group_cols: str, weight: str | None = None
) -> DataFrame:
    """Compute the confusion matrix, overall or per group, optionally weighting rows by the ``weight`` column."""
    count_template = (
        f"zeroifnull(sum({weight}) FILTER (WHERE {{}}))" if weight else "count_if({})"
    )
    count_exprs = [
        F.expr(
            count_template.format(
                f"{LABEL} = {actual} AND prediccion_binaria = {predicted}"
            )
        ).alias(cell)
        for cell, (actual, predicted) in _CONFUSION_CELLS.items()
    ]
    return scored.groupBy(*group_cols).agg(*count_exprs)


def _precision_recall_f1(tp_col: str, fp_col: str, fn_col: str) -> list[Column]:
    """Return precision, recall and F1 for one class, each defaulting to 0 when undefined."""
    tp = F.col(tp_col)
    fp = F.col(fp_col)
    fn = F.col(fn_col)
    return [
        safe_divide(tp, tp + fp),
        safe_divide(tp, tp + fn),
        safe_divide(2 * tp, 2 * tp + fp + fn),
    ]


def with_metrics(matrix: DataFrame) -> DataFrame:
    """Add accuracy and the suspicious class's precision, recall and F1 to a confusion matrix."""
    accuracy = safe_divide(F.expr("vp + vn"), F.expr("vp + fp + fn + vn"))
    metric_names = ("exactitud", "precision_positiva", "sensibilidad", "f1")
    return matrix.withColumns(
        dict(zip(metric_names, [accuracy, *_precision_recall_f1("vp", "fp", "fn")]))
    )


def per_class_report(matrix: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support per class, with macro and weighted averages."""
    legitimate_metrics = _precision_recall_f1("vn", "fn", "fp")
    suspicious_metrics = _precision_recall_f1("vp", "fp", "fn")
    negatives = F.expr("vn + fp")
    positives = F.expr("vp + fn")
    total = negatives + positives
    metric_pairs = list(zip(legitimate_metrics, suspicious_metrics))
    report_rows = {
        "Legítima": [*legitimate_metrics, negatives],
        "Sospechosa": [*suspicious_metrics, positives],
        "macro avg": [*((a + b) / 2 for a, b in metric_pairs), total],
        "weighted avg": [
            *(
                safe_divide(a * negatives + b * positives, total)
                for a, b in metric_pairs
            ),
            total,
        ],
    }
    output_cols = ("clase", "precision_clase", "sensibilidad", "f1", "soporte")
    structs = [
        F.struct(
            *(
                value.alias(name)
                for name, value in zip(output_cols, [F.lit(row_label), *values])
            )
        )
        for row_label, values in report_rows.items()
    ]
    return matrix.select(F.inline(F.array(*structs)))


def _count_by_score(
    scored: DataFrame, *group_cols: str, **count_conditions: Column
) -> DataFrame:
    """Count positives and negatives per distinct score, collapsing tied scores into one row."""
    return scored.groupBy(
        *group_cols, F.col("probabilidad_sospechosa").alias("umbral")
    ).agg(
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    )


def roc_curve(scored: DataFrame) -> DataFrame:
    """Compute the ROC curve without downsampling: the origin, then one point per distinct score, highest first."""
    running_total_cols = {"punto": "one", "vp": "positives", "fp": "negatives"}
    thresholds = with_running_totals(
        _count_by_score(scored).withColumn("one", F.lit(1)),
        [F.desc("umbral")],
        running_total_cols,
    )
    positives, negatives = thresholds.agg(
        F.sum("positives"), F.sum("negatives")
    ).first()
    points = thresholds.select("punto", "umbral", "vp", "fp")
    origin = small_frame(scored.sparkSession, [(0, None, 0, 0)], points.schema)
    return origin.union(points).withColumns(
        {
            "tpr": F.try_divide("vp", F.lit(positives)),
            "fpr": F.try_divide("fp", F.lit(negatives)),
        }
    )


def area_under_roc(
    scored: DataFrame, *group_cols: str, **count_conditions: Column
) -> DataFrame:
    """Compute the exact AUC and Gini coefficient, overall or for a few groups; null if a class is empty.

    Each negative is outranked by the positives with a higher score and by half of those tied
    with it, so concordant pairs are counted without a cross join: first within score buckets,
    then across buckets. Rows matching each condition in ``count_conditions`` are
    counted in the same pass.
    """

    def count_positives_above(order_col: str, *partition_cols: str) -> Column:
        return F.sum("positives").over(
            Window.partitionBy(*partition_cols).orderBy(F.desc(order_col))
        ) - F.col("positives")

    negatives = F.col("negatives").cast("decimal(18)")
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("positives", "negatives", "twice_won", *count_conditions)
    ]
    score_counts = _count_by_score(scored, *group_cols, **count_conditions).withColumn(
        "slice", F.expr(_SCORE_BUCKET_SQL)
    )
    bucket_concordance = negatives * (
        2 * count_positives_above("umbral", *group_cols, "slice") + F.col("positives")
    )
    buckets = (
        score_counts.withColumn("twice_won", bucket_concordance)
        .groupBy(*group_cols, "slice")
        .agg(*sum_exprs)
    )
    total_concordance = F.col("twice_won") + negatives * 2 * count_positives_above(
        "slice", *group_cols
    )
    totals = (
        buckets.withColumn("twice_won", total_concordance)
        .groupBy(*group_cols)
        .agg(*sum_exprs)
    )
    auc_df = totals.selectExpr(
        *group_cols,
        "zeroifnull(positives) AS positivos",
        "zeroifnull(negatives) AS negativos",
        "try_divide(double(twice_won), 2D * positives * negatives) AS auc",
        *count_conditions,
    )
    return auc_df.withColumn("gini", 2 * F.col("auc") - 1)


def compute_monthly_metrics(scored: DataFrame) -> DataFrame:
    """Compute precision, recall and AUC per transaction month."""
    scored_with_month = scored.withColumn("periodo", month_of("ts"))
    is_flagged = F.col("prediccion_binaria") == 1
    is_true_positive = is_flagged & (F.col(LABEL) == 1)
    return area_under_roc(
        scored_with_month, "periodo", flagged=is_flagged, caught=is_true_positive
    ).select(
        "periodo",
        F.expr("positivos + negativos AS evaluadas"),
        "positivos",
        safe_divide("caught", "flagged").alias("precision_positiva"),
        safe_divide("caught", "positivos").alias("sensibilidad"),
        "auc",
    )


def compare_rules_to_model(
    transactions: DataFrame, clients: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Aggregate all transactions by rule-based alert type and the model's latest prediction."""
    latest_predictions = get_latest_predictions(
        predictions.drop("probabilidad_sospechosa")
    )
    predicted_label = F.expr("""
        CASE prediccion_binaria WHEN 1 THEN 'SOSPECHOSA' WHEN 0 THEN 'LEGITIMA'
                                ELSE 'SIN_PREDICCION' END
    """)
    # Pre-aggregate per client so that high-volume clients do not skew the second join.
    per_client = (
        transactions.join(latest_predictions, "event_id", "left")
        .groupBy(
            "cliente_id",
            amount_alert().alias("by_amount"),
            predicted_label.alias("veredicto"),
        )
        .agg(
            F.count("*").alias("filas"),
            F.sum(is_suspicious()).alias(LABEL),
            F.sum("monto").alias("monto"),
        )
    )
    alert = F.coalesce(alert_type(F.col("by_amount")), F.lit("NINGUNA"))
    return (
        per_client.join(blocked(clients), "cliente_id", "left")
        .groupBy(alert.alias("tipo_alerta"), "veredicto")
        .agg(
            F.sum("filas").alias("transacciones"),
            F.sum(LABEL).alias("rechazadas_o_revertidas"),
            F.sum("monto").cast(schemas.TOTAL_MONEY).alias("monto_total"),
        )
    )
