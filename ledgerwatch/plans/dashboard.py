"""Jobs that compute individual dashboard panels or publish them as views."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import dashboard
from ledgerwatch.sources.dataset import DataDir, Dataset


def model_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize all predictions: total count, alert and near-miss rates, and time range.

    A near miss is an unflagged prediction with a score above 0.3. The dashboard displays this rate
    as the false-positive rate, although it does not use ground-truth labels.
    """
    return dashboard.SUMMARY.of(_build_rollup(spark, data_dir))


def predictions_daily(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count suspicious and legitimate predictions per day; the panel shows the latest thirty days."""
    return dashboard.DAILY.of(_build_rollup(spark, data_dir))


def alerts_by_risk_band(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the model's alerts per risk band, with their mean score."""
    return dashboard.RISK_BANDS.of(_build_rollup(spark, data_dir))


def alert_trend_monthly(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the model's monthly alert rate."""
    return dashboard.MONTHLY.of(_build_rollup(spark, data_dir))


def report_integrity_panel(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the twelve latest reports, flagging any whose integrity hash has the wrong length."""
    return dashboard.INTEGRITY.of(Dataset(spark, data_dir).reports)


def dashboard_panel(
    spark: SparkSession, data_dir: DataDir, name: str = dashboard.SUMMARY.name
) -> DataFrame:
    """Return one panel with the column display names used in the dashboard."""
    panels = {panel.name: panel for panel in dashboard.PANELS}
    if name not in panels:
        raise ValueError(f"name must be one of {', '.join(panels)}")
    panel = panels[name]
    source_df = (
        Dataset(spark, data_dir).reports
        if panel is dashboard.INTEGRITY
        else _build_rollup(spark, data_dir)
    )
    return panel.titled(panel.of(source_df))


def dashboard_views_publish(
    spark: SparkSession, data_dir: DataDir, database: str | None = None
) -> DataFrame:
    """Publish the five panels as views, then query each view by name for its key metrics.

    Each ``vista_...`` view has a corresponding ``panel_...`` view with column display names.
    """
    dataset = Dataset(spark, data_dir)
    published_views = dashboard.publish_views(
        spark,
        dataset.sql_name("predicciones_modelo"),
        dataset.sql_name("reportes_regulatorios"),
        database,
    )
    if not published_views:
        raise RuntimeError("none of the dashboard's views could be published")
    metric_dfs = [
        panel.main_figures(spark.table(name)) for name, panel in published_views.items()
    ]
    return reduce(DataFrame.union, metric_dfs)


def _build_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return dashboard.aggregate_predictions(Dataset(spark, data_dir).predictions)
