"""Calibration and drift monitoring for stored fraud scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.fraud.features import LABEL
from ledgerwatch.functions.times import month_of

_SCORE_COLUMN = "probabilidad_sospechosa"
_NUM_SCORE_BINS = 10

# Conventional population stability index (PSI) thresholds.
_WATCH_FROM, _SHIFTED_FROM = 0.1, 0.25


def compute_calibration(scored_df: DataFrame) -> DataFrame:
    """Compute the mean score, observed positive rate and Brier score for each score bin."""
    return scored_df.groupBy(_score_bin().alias("tramo")).agg(
        F.count("*").alias("evaluadas"),
        F.sum(LABEL).alias("positivos"),
        F.avg(_SCORE_COLUMN).alias("prob_promedio"),
        F.avg(LABEL).alias("tasa_observada"),
        F.avg((F.col(_SCORE_COLUMN) - F.col(LABEL)) ** 2).alias("brier"),
    )


def compute_monthly_drift(predictions_df: DataFrame) -> DataFrame:
    """Compute the PSI of each month's scores against the most recent earlier month with data.

    Each bin count is smoothed by adding 0.5, so the PSI stays finite when a bin is empty.
    """
    bin_proportions = [
        (F.count_if(_score_bin() == bin_index) + 0.5)
        / (F.count("*") + _NUM_SCORE_BINS / 2)
        for bin_index in range(_NUM_SCORE_BINS)
    ]
    monthly_df = predictions_df.groupBy(
        month_of("timestamp_prediccion").alias("mes")
    ).agg(
        F.count("*").alias("total_evaluadas"), F.array(*bin_proportions).alias("shares")
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    month_window = Window.orderBy("mes")
    psi_terms = F.zip_with(
        "shares",
        "before",
        lambda current, previous: (current - previous) * F.ln(current / previous),
    )
    psi = F.col("psi")
    drift_status = F.when(psi >= _SHIFTED_FROM, "CAMBIO").when(
        psi >= _WATCH_FROM, "VIGILAR"
    )
    return (
        monthly_df.withColumn("before", F.lag("shares").over(month_window))
        .select(
            "mes",
            F.lag("mes").over(month_window).alias("mes_anterior"),
            "total_evaluadas",
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term).alias(
                "psi"
            ),
        )
        .withColumn("estado", drift_status.when(psi < _WATCH_FROM, "ESTABLE"))
    )


def _score_bin() -> Column:
    """Return the score's zero-based index among ten equal-width bins over [0, 1]."""
    return F.least(
        (F.col(_SCORE_COLUMN) * _NUM_SCORE_BINS).cast("int"), F.lit(_NUM_SCORE_BINS - 1)
    )
