"""Fraud model training pipeline: split, encode, balance, fit and evaluate."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.concurrency import run_concurrently
from ledgerwatch.fraud import evaluation
from ledgerwatch.fraud.features import (
    INPUT_COLUMNS,
    LABEL,
    FeatureEncoding,
    build_model_inputs,
    with_label,
)
from ledgerwatch.fraud.model import (
    SCORE_COLUMNS,
    ForestSettings,
    FraudModel,
    fit_forest,
    build_training_examples,
)
from ledgerwatch.fraud.oversampling import (
    Minority,
    build_balanced_dataset,
    generate_synthetic_examples,
)
from ledgerwatch.fraud.sampling import SEED, TEST_FRACTION, split_train_test
from ledgerwatch.functions.times import time_literal, utc_now
from ledgerwatch.operators import profiling
from ledgerwatch.operators.ordering import with_serial
from ledgerwatch.sources.tables import AppendOnlyTable, Lake
from ledgerwatch.sources.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingData:
    """Train/test inputs, plus the encoding and balanced dataset derived from the training set only."""

    inputs: DataFrame
    encoding: FeatureEncoding
    balanced: DataFrame

    @classmethod
    def prepare(
        cls,
        transactions_df: DataFrame,
        clients_df: DataFrame,
        accounts_df: DataFrame,
        test_share: float = TEST_FRACTION,
        seed: int = SEED,
        keep: Sequence[str] = (),
    ) -> "TrainingData":
        """Split, encode and balance the data, holding out the test set first to prevent leakage.

        Columns in ``keep`` are passed through to ``inputs`` but are not used as features.
        """
        split_df = split_train_test(with_label(transactions_df), test_share, seed)
        inputs_df = materialize(
            build_model_inputs(split_df, clients_df, accounts_df).select(
                *INPUT_COLUMNS, LABEL, "conjunto", *keep
            )
        )
        train_df = inputs_df.filter("conjunto = 'train'")
        encoding, minority = run_concurrently(
            transactions_df.sparkSession,
            [
                lambda: FeatureEncoding.of_inputs(train_df),
                lambda: Minority.of(train_df),
            ],
        )
        if not minority.size + minority.shortfall:
            raise ValueError("there are no transactions to train on")
        features_df = encoding.encode(train_df)
        balanced_df = build_balanced_dataset(
            features_df, generate_synthetic_examples(features_df, minority, seed)
        )
        return cls(inputs_df, encoding, balanced_df)

    def fit(self, settings: ForestSettings) -> FraudModel:
        """Fit the random forest on the balanced training set."""
        examples_df = build_training_examples(self.balanced, settings)
        class_counts = dict(examples_df.groupBy(LABEL).count().collect())
        return FraudModel.assemble(
            self.encoding, fit_forest(examples_df, class_counts, settings)
        )

    def score_held_out(self, model: FraudModel) -> DataFrame:
        """Score the test set and materialize the result to avoid recomputation."""
        scored_df = model.score(self.inputs.filter("conjunto = 'test'"))
        return materialize(
            scored_df.select("event_id", LABEL, "conjunto", *SCORE_COLUMNS)
        )


def run_training(
    data: TrainingData,
    settings: ForestSettings,
    run_folder: Lake,
    predictions_table: AppendOnlyTable,
) -> tuple[DataFrame, DataFrame]:
    """Fit a model, save it and its reports under ``run_folder``, and append test scores to ``predictions_table``.

    Returns the scored test rows and the appended predictions.
    """
    model = data.fit(settings)

    def evaluate_and_save() -> tuple[DataFrame, DataFrame]:
        scored_test_df, _ = run_concurrently(
            run_folder.spark,
            [lambda: data.score_held_out(model), lambda: save_model(model, run_folder)],
        )
        write_tasks = [
            lambda: append_predictions(scored_test_df, predictions_table, utc_now()),
            lambda: write_test_report(scored_test_df, run_folder),
        ]
        return scored_test_df, run_concurrently(run_folder.spark, write_tasks)[0]

    return run_concurrently(
        run_folder.spark,
        [evaluate_and_save, lambda: write_training_report(data, model, run_folder)],
    )[0]


def get_run_folder(lake: Lake, version: str | None = None) -> Lake:
    """Return the location of a run's model and reports. ``version`` defaults to the current UTC timestamp."""
    version = version or f"{utc_now():%Y%m%dT%H%M%S%f}"
    return Lake(lake.spark, lake.path(f"entrenamientos/{version}"), lake.format)


def save_model(model: FraudModel, run_folder: Lake) -> str:
    """Save the model under ``run_folder`` and return its path."""
    model_path = run_folder.path("modelo")
    model.save(model_path)
    log.info("saved the fraud model in %s", model_path)
    return model_path


def compute_test_metrics(scored_test_df: DataFrame) -> DataFrame:
    """Return one row with the confusion matrix, accuracy, precision, recall, F1, AUC and Gini."""
    auc, gini = evaluation.area_under_roc(scored_test_df).select("auc", "gini").first()
    metrics_df = evaluation.with_metrics(evaluation.confusion_matrix(scored_test_df))
    return metrics_df.withColumns(
        {"auc": F.lit(auc).cast("double"), "gini": F.lit(gini).cast("double")}
    )


def write_training_report(data: TrainingData, model: FraudModel, lake: Lake) -> None:
    """Write input data quality and feature importance tables under ``lake``."""
    table_builders = {
        "importancias": lambda: model.importances(lake.spark),
        "nulos": lambda: profiling.count_nulls(data.inputs, INPUT_COLUMNS),
        "montos": lambda: profiling.amount_profile(data.inputs),
        "estados": lambda: profiling.class_balance(data.inputs),
    }
    _publish_concurrently(table_builders, lake)


def write_test_report(scored_test_df: DataFrame, lake: Lake) -> None:
    """Write the test set evaluation tables under ``lake``."""
    table_builders = {
        "metricas": lambda: compute_test_metrics(scored_test_df),
        "clases": lambda: evaluation.per_class_report(
            evaluation.confusion_matrix(scored_test_df)
        ),
        "curva_roc": lambda: evaluation.roc_curve(scored_test_df),
    }
    published_tables = _publish_concurrently(table_builders, lake)
    log.info(
        "results on the test rows: %s", published_tables["metricas"].first().asDict()
    )


def _publish_concurrently(
    table_builders: Mapping[str, Callable[[], DataFrame]], lake: Lake
) -> dict[str, DataFrame]:
    write_tasks = [
        lambda name=name: lake.publish(name, table_builders[name]())
        for name in table_builders
    ]
    return dict(zip(table_builders, run_concurrently(lake.spark, write_tasks)))


def append_predictions(
    scored_df: DataFrame, table: AppendOnlyTable, run_time: datetime
) -> DataFrame:
    """Append one prediction per scored row, with IDs above the current maximum, and return the new rows.

    Only the ID of each transaction is stored, so the table contains no personal data.
    """
    max_id = table.read().agg(F.max("id")).first()[0] or 0
    scores_df = scored_df.selectExpr("event_id AS transaction_id", *SCORE_COLUMNS)
    predictions_df = with_serial(scores_df, "id").withColumns(
        {"id": F.col("id") + max_id, "timestamp_prediccion": time_literal(run_time)}
    )
    table.append(predictions_df.select(*schemas.PREDICTIONS.names))
    return table.read().filter(F.col("id") > max_id)
