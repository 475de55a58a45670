"""Cross-validated F1 at increasing training set sizes, to see whether more data would help."""

from collections import Counter
from collections.abc import Sequence
from functools import partial
from statistics import fmean, pstdev

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.concurrency import run_concurrently
from ledgerwatch.fraud.bins import Bins
from ledgerwatch.fraud.evaluation import confusion_matrix, with_metrics
from ledgerwatch.fraud.features import FEATURES, LABEL
from ledgerwatch.fraud.model import (
    ForestSettings,
    fit_forest,
    build_training_examples,
    with_scores,
)
from ledgerwatch.fraud.sampling import deterministic_random, stratified_split_index
from ledgerwatch.fraud.training import TrainingData
from ledgerwatch.sources.workspace import cached, small_frame

_MIN_TRAIN_FRACTION = 0.1
_MAX_CONCURRENT_FITS = 8
_CURVE_SCHEMA = schemas.struct(
    paso=schemas.INT,
    fraccion=schemas.DOUBLE,
    filas_entrenamiento=schemas.LONG,
    f1_entrenamiento_media=schemas.DOUBLE,
    f1_entrenamiento_desv=schemas.DOUBLE,
    f1_validacion_media=schemas.DOUBLE,
    f1_validacion_desv=schemas.DOUBLE,
)


def compute_learning_curve(
    data: TrainingData, settings: ForestSettings, steps: int = 8, num_folds: int = 3
) -> DataFrame:
    """Fit one forest per training size and fold on the balanced training set, and return one row per size.

    Each example is randomly assigned a fold and the first step that includes it. The examples are cached
    and counted once. Several fits run concurrently, each with bins fitted on its own training rows.
    """
    if steps < 2 or num_folds < 2:
        raise ValueError("a learning curve needs at least two steps and two folds")
    spark = data.balanced.sparkSession
    fractions = np.linspace(_MIN_TRAIN_FRACTION, 1, steps).tolist()
    examples = build_training_examples(data.balanced, settings)
    boundaries = {
        "fold": [n / num_folds for n in range(1, num_folds)],
        "step": fractions[:-1],
    }
    assigned_examples = examples.withColumns(
        {
            name: stratified_split_index(
                examples,
                deterministic_random("ticket", settings.seed, name),
                boundaries[name],
            )
            for name in boundaries
        }
    )
    # Schedule the largest fits first so that the small ones use idle capacity at the end.
    trials = [
        (step, fold) for step in reversed(range(steps)) for fold in range(num_folds)
    ]
    with cached(assigned_examples):
        counts = assigned_examples.groupBy("fold", "step", LABEL).count().collect()
        fit_actions = [
            partial(_evaluate_fold, assigned_examples, counts, settings, *trial)
            for trial in trials
        ]
        results_by_trial = dict(
            zip(trials, run_concurrently(spark, fit_actions, _MAX_CONCURRENT_FITS))
        )

    curve = []
    for step, fraction in enumerate(fractions):
        train_sizes, *f1_scores = zip(
            *(results_by_trial[step, fold] for fold in range(num_folds))
        )
        f1_stats = [stat_fn(f1) for f1 in f1_scores for stat_fn in (fmean, pstdev)]
        curve.append((step + 1, fraction, round(fmean(train_sizes)), *f1_stats))
    return small_frame(spark, curve, _CURVE_SCHEMA)


def _evaluate_fold(
    dealt: DataFrame,
    counts: Sequence[Row],
    settings: ForestSettings,
    step: int,
    fold: int,
) -> tuple[int, float, float]:
    """Fit a forest and return the training row count, the training F1 and the F1 on the held-out fold."""
    class_counts = Counter()
    for count_row in counts:
        if count_row.fold != fold and count_row.step <= step:
            class_counts[count_row[LABEL]] += count_row["count"]
    if not class_counts:
        return 0, 0.0, 0.0
    examples = dealt.filter(f"fold = {fold} OR step <= {step}").withColumn(
        "learned", F.col("fold") != fold
    )
    bins = Bins.fit(examples.filter("learned"), class_counts.total(), settings.seed)
    forest = fit_forest(examples.filter("learned"), class_counts, settings, bins)
    # All rows in a cell get the same score, so score only one representative point per cell.
    cells = bins.cells(examples, "learned").agg(
        F.count("*").alias("copies"), *(F.min(n).alias(n) for n in FEATURES)
    )
    matrices = confusion_matrix(with_scores(forest, cells), "learned", weight="copies")
    metrics = {row.learned: row for row in with_metrics(matrices).collect()}
    return (
        class_counts.total(),
        metrics[True].f1,
        metrics[False].f1 if False in metrics else 0.0,
    )
