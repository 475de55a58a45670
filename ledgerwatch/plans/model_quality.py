"""Model evaluation and monitoring. Label-based metrics use only each transaction's latest prediction."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.fraud import evaluation, monitoring
from ledgerwatch.sources.dataset import DataDir, Dataset


def classification_metrics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the confusion matrix of the predictions, with accuracy, precision, recall and F1."""
    return evaluation.with_metrics(
        evaluation.confusion_matrix(_load_scored_transactions(spark, data_dir))
    )


def classification_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute precision, recall, F1 and support per class, with macro and weighted averages."""
    return evaluation.per_class_report(
        evaluation.confusion_matrix(_load_scored_transactions(spark, data_dir))
    )


def roc_curve_points(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute every point of the ROC curve, for choosing an alert threshold."""
    return evaluation.roc_curve(_load_scored_transactions(spark, data_dir))


def auc_gini(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the exact ROC AUC and Gini coefficient of the fraud scores."""
    return evaluation.area_under_roc(_load_scored_transactions(spark, data_dir))


def model_quality_monthly(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute precision, recall and AUC per month to detect model degradation."""
    return evaluation.compute_monthly_metrics(
        _load_scored_transactions(spark, data_dir)
    )


def score_calibration(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare scores with observed outcomes, since a model trained on balanced classes overstates risk."""
    return monitoring.compute_calibration(_load_scored_transactions(spark, data_dir))


def score_drift_monthly(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure month-over-month drift in the distribution of all scores. No labels are required.

    ``psi`` is the population stability index. ``estado`` is ESTABLE, VIGILAR (>= 0.1) or CAMBIO (>= 0.25).
    """
    return monitoring.compute_monthly_drift(Dataset(spark, data_dir).predictions)


def model_vs_rules(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cross-tabulate rule-based alerts against model predictions, including unscored transactions."""
    data = Dataset(spark, data_dir)
    return evaluation.compare_rules_to_model(
        data.transactions, data.clients, data.predictions
    )


def _load_scored_transactions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    data = Dataset(spark, data_dir)
    return evaluation.join_latest_predictions(data.predictions, data.transactions)
