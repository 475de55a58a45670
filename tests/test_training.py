"""Tests for fraud model training, persistence and scoring."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from ledgerwatch import schemas
from ledgerwatch.fraud.features import (
    FEATURES,
    LABEL,
    FeatureEncoding,
    build_model_inputs,
)
from ledgerwatch.fraud.model import ForestSettings, FraudModel, build_training_examples
from ledgerwatch.fraud.training import TrainingData
from ledgerwatch.plans import model_training
from ledgerwatch.session import with_settings
from ledgerwatch.sources.dataset import Dataset
from ledgerwatch.sources.tables import Lake
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    delete_last_commit,
    collect_by_key,
    collect_rows,
    run_reference_sql,
    read_stored_rows,
    transaction,
    write_dataset,
)

SCORE_COLUMN = "probabilidad_sospechosa"

# Small forest for testing pipeline logic. Model quality is tested with the full-size forest.
SMALL_FOREST_SETTINGS = ForestSettings(trees=10)


def _compute_auc(labels, scores):
    labels = np.array(labels, dtype=bool)
    scores = np.array(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def _assert_classes_follow_scores(rows):
    assert all(
        0 <= row[SCORE_COLUMN] <= 1
        and row["prediccion_binaria"] == (row[SCORE_COLUMN] > 0.5)
        for row in rows
    )


@pytest.fixture(scope="module")
def trained_lake(spark, tmp_path_factory):
    return Lake(spark, str(tmp_path_factory.mktemp("trained")))


@pytest.fixture(scope="module")
def outcome(spark, data_dir, trained_lake):
    return collect_rows(
        model_training.fraud_model_training(
            spark, data_dir, trained_lake.root, version="v1"
        )
    )


@pytest.fixture(scope="module")
def held_out(outcome):
    return [row for row in outcome if row["conjunto"] == "test"]


@pytest.fixture(scope="module")
def model_dir(outcome, trained_lake):
    return trained_lake.path("entrenamientos/v1/modelo")


@pytest.fixture(scope="module")
def reported(spark, outcome, trained_lake):
    return lambda table_name: collect_rows(
        spark.read.parquet(trained_lake.path(f"entrenamientos/v1/{table_name}"))
    )


def test_holdout_auc_meets_threshold(data_dir, outcome, held_out):
    assert (
        collect_by_key(outcome, "event_id").keys()
        == collect_by_key(
            run_reference_sql(data_dir, "training_set"), "event_id"
        ).keys()
    )
    assert abs(len(held_out) - len(outcome) / 5) < 2
    assert all(
        row[SCORE_COLUMN] is None for row in outcome if row["conjunto"] == "train"
    )
    _assert_classes_follow_scores(held_out)
    assert (
        _compute_auc(
            [row[LABEL] for row in held_out], [row[SCORE_COLUMN] for row in held_out]
        )
        >= 0.8
    )


def test_report_contains_input_profile_and_holdout_metrics(
    data_dir, held_out, reported
):
    reference_queries = {
        "nulos": "training_null_counts",
        "montos": "amount_profile",
        "estados": "class_balance",
    }
    for table_name, query_name in reference_queries.items():
        assert_same_rows(reported(table_name), run_reference_sql(data_dir, query_name))
    (metrics,) = reported("metricas")
    labels = [row[LABEL] for row in held_out]
    scores = [row[SCORE_COLUMN] for row in held_out]
    assert metrics["auc"] == pytest.approx(_compute_auc(labels, scores))
    assert metrics["gini"] == pytest.approx(2 * metrics["auc"] - 1)
    assert metrics["vp"] == sum(
        row[LABEL] * row["prediccion_binaria"] for row in held_out
    )
    assert metrics["exactitud"] == pytest.approx(
        np.mean(np.equal(labels, np.greater(scores, 0.5)))
    )
    assert len(reported("curva_roc")) == len(set(scores)) + 1


def test_top_features_include_amount_hour_and_kyc_status(reported):
    ranked_features = sorted(reported("importancias"), key=lambda row: row["posicion"])
    names, importances = (
        [row[column] for row in ranked_features]
        for column in ("variable", "importancia")
    )
    assert sorted(names) == sorted(FEATURES)
    assert importances == sorted(importances, reverse=True)
    assert sum(importances) == pytest.approx(1)
    assert {"monto_norm", "hora_del_dia"} <= set(names[:6])
    assert any(name.startswith("kyc_status") for name in names[:6])
    assert importances[names.index("moneda_gbp")] < 0.03


def test_holdout_predictions_are_stored_with_unique_ids(trained_lake, held_out):
    stored_rows = collect_by_key(
        trained_lake.table("predicciones_modelo", schemas.PREDICTIONS).read(), "id"
    ).values()
    assert {row["transaction_id"]: row[SCORE_COLUMN] for row in stored_rows} == {
        row["event_id"]: row[SCORE_COLUMN] for row in held_out
    }


def test_saved_pipeline_reproduces_holdout_scores(spark, data_dir, model_dir, held_out):
    dataset = Dataset(spark, data_dir)
    inputs_df = build_model_inputs(
        dataset.transactions, dataset.clients, dataset.accounts
    )
    model = FraudModel.load(model_dir)
    assert model.forest.getNumTrees == 200
    scored_df = model.pipeline.transform(inputs_df)
    scores = dict(
        scored_df.select(
            "event_id", vector_to_array(scored_df.probability)[1]
        ).collect()
    )
    assert all(scores[row["event_id"]] == row[SCORE_COLUMN] for row in held_out)


def test_batch_scores_are_appended_with_ids_above_existing_max(
    spark, odd_dir, model_dir, lake
):
    start_date = date(2025, 1, 1)
    run_time = datetime(2025, 8, 1)
    stored_rows = read_stored_rows(odd_dir, "predicciones_modelo")
    expected = [
        row
        for row in read_stored_rows(odd_dir, "transacciones_procesadas")
        if row["ts"].date() >= start_date
    ]
    for _ in range(2):
        appended_rows = collect_rows(
            model_training.score_new_transactions(
                spark, odd_dir, start_date, lake.root, model_dir, run_time
            )
        )
        assert (
            collect_by_key(appended_rows, "transaction_id").keys()
            == collect_by_key(expected, "event_id").keys()
        )
        assert min(collect_by_key(appended_rows, "id")) > max(
            collect_by_key(stored_rows, "id")
        )
        assert {row["timestamp_prediccion"] for row in appended_rows} == {run_time}
        _assert_classes_follow_scores(appended_rows)
        stored_rows += appended_rows
    assert_same_rows(
        Dataset(spark, odd_dir).copy_in(lake, "predicciones_modelo").read(), stored_rows
    )


def test_out_of_time_auc_meets_threshold(spark, data_dir):
    labels = collect_by_key(run_reference_sql(data_dir, "training_set"), "event_id")
    scored_rows = collect_rows(
        model_training.score_new_transactions(spark, data_dir, date(2025, 1, 1))
    )
    assert (
        _compute_auc(
            [labels[row["transaction_id"]][LABEL] for row in scored_rows],
            [row[SCORE_COLUMN] for row in scored_rows],
        )
        >= 0.8
    )


@pytest.mark.parametrize("dataset", ["data_dir", "odd_dir"])
def test_stream_scores_each_timestamped_event_exactly_once(
    request, spark, dataset, model_dir, lake
):
    input_dir = request.getfixturevalue(dataset)
    scored_rows = collect_rows(
        model_training.fraud_scoring_stream(spark, input_dir, lake.root, model_dir)
    )
    expected = [
        row
        for row in run_reference_sql(input_dir, "silver_rows")
        if row["ts"] is not None
    ]
    assert sorted(
        (row["kafka_partition"], row["kafka_offset"]) for row in scored_rows
    ) == sorted((row["kafka_partition"], row["kafka_offset"]) for row in expected)
    _assert_classes_follow_scores(scored_rows)
    if dataset == "data_dir":
        assert (
            _compute_auc(
                [row[LABEL] for row in scored_rows],
                [row[SCORE_COLUMN] for row in scored_rows],
            )
            >= 0.8
        )
    delete_last_commit(lake, "puntajes")
    assert_same_rows(
        model_training.fraud_scoring_stream(spark, input_dir, lake.root, model_dir),
        scored_rows,
    )


def test_holdout_rows_do_not_leak_into_training(spark, small_dir):
    dataset = Dataset(spark, small_dir)
    training_data = TrainingData.prepare(
        dataset.transactions, dataset.clients, dataset.accounts
    )
    train_rows_by_id = collect_by_key(
        training_data.inputs.filter("conjunto = 'train'"), "event_id"
    )
    amounts = [float(row["monto"]) for row in train_rows_by_id.values()]
    assert training_data.encoding.mean == pytest.approx(np.mean(amounts))
    assert training_data.encoding.deviation == pytest.approx(np.std(amounts))
    balanced_rows = collect_rows(training_data.balanced)
    source_ids = {
        row[column]
        for row in balanced_rows
        for column in ("event_id", "origen_id", "vecino_id")
    }
    assert source_ids - {None} == train_rows_by_id.keys()
    assert 2 * sum(row[LABEL] for row in balanced_rows) == len(balanced_rows)


def test_detects_fraud_with_duplicate_feature_vectors(spark, tmp_path):
    # Only four distinct feature vectors, with classes perfectly separable by amount or hour.
    samples = [("100", 12, "APPROVED")] * 10 + [("200", 13, "APPROVED")] * 8
    samples += [("9000", 3, "REJECTED"), ("8000", 4, "REVERSED")]
    rows = [
        transaction(f"e{i}", amount, ts=datetime(2025, 3, 10, hour), estado=state)
        for i, (amount, hour, state) in enumerate(samples * 50)
    ]
    scored_df = model_training.fraud_model_training(
        spark, write_dataset(tmp_path, transacciones_procesadas=rows)
    )
    confusion_matrix_df = (
        scored_df.filter("conjunto = 'test'")
        .groupBy(LABEL, "prediccion_binaria")
        .count()
    )
    assert sorted(confusion_matrix_df.collect()) == [(0, 0, 180), (1, 1, 20)]


def test_training_examples_are_unrounded_and_capped_at_max_rows(spark, small_dir):
    dataset = Dataset(spark, small_dir)
    balanced_df = TrainingData.prepare(
        dataset.transactions, dataset.clients, dataset.accounts
    ).balanced
    examples = collect_rows(
        build_training_examples(balanced_df, ForestSettings(max_rows=200))
    )
    assert sorted(row[LABEL] for row in examples) == [0] * 100 + [1] * 100
    assert any(row["hora_del_dia"] % 1 for row in examples)


def test_full_forest_learning_curve_meets_f1_threshold(spark, data_dir):
    last_point = collect_rows(model_training.learning_curve(spark, data_dir, steps=2))[
        -1
    ]
    assert (
        min(last_point["f1_entrenamiento_media"], last_point["f1_validacion_media"])
        >= 0.8
    )


def test_feature_importances_are_independent_of_partitioning(spark, small_dir):
    baseline_df = model_training.feature_importance_top15(
        spark, small_dir, SMALL_FOREST_SETTINGS
    )
    with with_settings(
        spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "3"}
    ):
        assert_same_rows(
            model_training.feature_importance_top15(
                spark, small_dir, SMALL_FOREST_SETTINGS
            ),
            baseline_df,
        )


def test_learning_curve_train_sizes_are_evenly_spaced_up_to_two_folds(
    spark, data_dir, outcome
):
    curve = collect_rows(
        model_training.learning_curve(spark, data_dir, forest=SMALL_FOREST_SETTINGS)
    )
    balanced_row_count = 2 * sum(
        row["conjunto"] == "train" and row[LABEL] == 0 for row in outcome
    )
    assert [row["fraccion"] for row in curve] == pytest.approx(np.linspace(0.1, 1, 8))
    for row in curve:
        assert row["filas_entrenamiento"] == pytest.approx(
            row["fraccion"] * balanced_row_count * 2 / 3, rel=0.01
        )
    assert (
        min(curve[-1]["f1_entrenamiento_media"], curve[-1]["f1_validacion_media"])
        >= 0.8
    )


@pytest.mark.parametrize("state", ["APPROVED", "REJECTED"])
def test_single_class_training_produces_constant_score(spark, tmp_path, state):
    rows = [transaction(f"e{i}", estado=state) for i in range(10)]
    input_dir = write_dataset(tmp_path, transacciones_procesadas=rows)
    scored_df = model_training.fraud_model_training(
        spark, input_dir, forest=SMALL_FOREST_SETTINGS
    ).filter("conjunto = 'test'")
    assert [row[SCORE_COLUMN] for row in scored_df.collect()] == [
        float(state == "REJECTED")
    ] * 2


def test_training_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="no transactions"):
        model_training.fraud_model_training(spark, empty_dir)


def test_saved_encoding_reproduces_features(spark, odd_dir, lake):
    dataset = Dataset(spark, odd_dir)
    features_df = model_training.feature_matrix(spark, odd_dir, lake.root)
    encoding = FeatureEncoding.from_frame(spark.read.parquet(lake.path("codificacion")))
    assert_same_rows(
        encoding.encode(
            build_model_inputs(dataset.transactions, dataset.clients, dataset.accounts)
        ),
        features_df,
    )
