"""The jobs around the fraud model never take rows through the trees one by one, yet score as the pipeline does."""

from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array

from ledgerwatch.fraud import learning_curve, model
from ledgerwatch.fraud.evaluation import confusion_matrix, with_metrics
from ledgerwatch.fraud.features import FEATURES, LABEL, build_model_inputs
from ledgerwatch.fraud.model import ForestSettings, fit_forest, with_scores
from ledgerwatch.fraud.training import TrainingData, get_run_folder, save_model
from ledgerwatch.operators import joins
from ledgerwatch.operators.events import decode_messages
from ledgerwatch.operators.silver import filter_valid_events
from ledgerwatch.plans import end_to_end, examples, model_training
from ledgerwatch.session import with_settings
from ledgerwatch.sources import workspace
from ledgerwatch.sources.dataset import Dataset, Stores
from ledgerwatch.sources.workspace import list_paths, get_checkpoint_dir
from ledgerwatch.streaming.runtime import await_termination
from ledgerwatch.streaming.scoring import start_scoring, streaming_scores_table
from tests.support import (
    account,
    client,
    event,
    messages,
    get_query_plan,
    transaction,
    write_dataset,
)

SCORE_COLUMN = "probabilidad_sospechosa"
SMALL_FOREST_SETTINGS = ForestSettings(trees=6)
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    transactions = [
        transaction(
            f"e{n}",
            str(100 + 50 * (n % 10)),
            ts=datetime(2024 + n // 150, 3, 10, n % 10),
            estado="REJECTED" if n % 10 > 7 or n % 13 == 0 else "APPROVED",
        )
        for n in range(200)
    ]
    events = [
        event(f"m{n}", monto=100.0 + 50 * n, timestamp=f"2025-03-10T0{n}:00:00")
        for n in range(10)
    ]
    tables = {
        "clientes": [client()],
        "cuentas": [account()],
        "mensajes": messages(*events),
    }
    return write_dataset(
        tmp_path_factory.mktemp("jobs"), transacciones_procesadas=transactions, **tables
    )


@contextmanager
def _forbid_mllib_fit_and_transform():
    error = AssertionError("rows go through the trees one by one")
    with (
        patch.object(RandomForestClassifier, "fit", side_effect=error),
        patch.object(RandomForestClassificationModel, "transform", side_effect=error),
    ):
        yield


def _compute_pipeline_scores(lake, data, df):
    (model_path,) = Path(lake.root).glob("entrenamientos/*/modelo")
    scored_df = PipelineModel.load(str(model_path)).transform(
        build_model_inputs(df, data.clients, data.accounts)
    )
    scores = dict(
        scored_df.select(
            "event_id", vector_to_array(scored_df.probability)[1]
        ).collect()
    )
    assert len(set(scores.values())) > 1
    return scores


def test_stream_uses_vectorized_scoring(spark, folder, lake):
    with _forbid_mllib_fit_and_transform():
        scored_df = model_training.fraud_scoring_stream(
            spark, folder, lake.root, forest=SMALL_FOREST_SETTINGS
        )
    data = Dataset(spark, folder)
    expected = _compute_pipeline_scores(
        lake, data, filter_valid_events(decode_messages(data.messages))
    )
    assert dict(scored_df.select("event_id", SCORE_COLUMN).collect()) == expected


def test_stream_reads_each_message_once_and_cleans_up_staging_files(
    spark, like_a_cluster, folder, lake
):
    data = Dataset(spark, folder)
    fitted_model = TrainingData.prepare(
        data.transactions, data.clients, data.accounts
    ).fit(SMALL_FOREST_SETTINGS)
    model_dir = save_model(fitted_model, get_run_folder(lake))
    paths_before = set(list_paths(spark, f"{get_checkpoint_dir(spark)}/*"))
    decoded_df = decode_messages(data.topic.read_stream())
    query = start_scoring(
        decoded_df,
        model_dir,
        lambda: data.clients,
        lambda: data.accounts,
        lake,
        interval=None,
    )
    await_termination(query)
    assert sum(progress.numInputRows for progress in query.recentProgress) == 10
    assert set(list_paths(spark, f"{get_checkpoint_dir(spark)}/*")) == paths_before
    expected = _compute_pipeline_scores(
        lake, data, filter_valid_events(decode_messages(data.messages))
    )
    assert sorted(
        streaming_scores_table(lake).read().select("event_id", SCORE_COLUMN).collect()
    ) == sorted(expected.items())


def test_stream_stages_events_once_when_joins_do_not_shuffle(spark, folder, lake):
    data = Dataset(spark, folder)
    fitted_model = TrainingData.prepare(
        data.transactions, data.clients, data.accounts
    ).fit(SMALL_FOREST_SETTINGS)
    model_dir = save_model(fitted_model, get_run_folder(lake))
    with (
        with_settings(spark, LOW_BROADCAST_THRESHOLD_CONF),
        patch.object(
            workspace, "_staged_in", wraps=workspace._staged_in
        ) as staging_spy,
    ):
        scored_df = model_training.fraud_scoring_stream(
            spark, folder, lake.root, model_dir
        )
    assert (
        sum("event_id" in call.args[1].columns for call in staging_spy.call_args_list)
        == 1
    )
    expected = _compute_pipeline_scores(
        lake, data, filter_valid_events(decode_messages(data.messages))
    )
    assert sorted(scored_df.select("event_id", SCORE_COLUMN).collect()) == sorted(
        expected.items()
    )


def test_learning_curve_scores_each_feature_bin_once_and_matches_row_level_f1(spark):
    folds_df = spark.range(6000).selectExpr(
        "id AS ticket",
        "int(id % 3) AS fold",
        "0 AS step",
        f"int(id % 100 > 60 OR id % 7 = 0) AS {LABEL}",
        *(f"double(id % 100) AS {name}" for name in FEATURES),
    )
    counts = folds_df.groupBy("fold", "step", LABEL).count().collect()
    with (
        _forbid_mllib_fit_and_transform(),
        patch.object(learning_curve, "with_scores", wraps=with_scores) as scoring_spy,
    ):
        actual = learning_curve._evaluate_fold(
            folds_df, counts, SMALL_FOREST_SETTINGS, 0, 0
        )
    assert scoring_spy.call_args.args[1].count() <= 32 * 2 * 2

    train_df = folds_df.filter("fold != 0")
    forest = fit_forest(
        train_df, dict(train_df.groupBy(LABEL).count().collect()), SMALL_FOREST_SETTINGS
    )
    matrices = [
        confusion_matrix(with_scores(forest, df))
        for df in (train_df, folds_df.filter("fold = 0"))
    ]
    assert actual == (4000, *(with_metrics(matrix).first().f1 for matrix in matrices))


def test_batch_job_uses_vectorized_scoring_for_new_transactions(spark, folder, lake):
    with _forbid_mllib_fit_and_transform():
        predictions_df = examples.fraud_batch_scoring(spark, Stores(folder, lake.root))
    data = Dataset(spark, folder)
    expected = _compute_pipeline_scores(
        lake, data, data.transactions.filter("year(ts) = 2025")
    )
    assert (
        dict(predictions_df.select("transaction_id", SCORE_COLUMN).collect())
        == expected
    )


def test_transactions_in_same_feature_bins_are_scored_once(
    spark, like_a_cluster, tmp_path, lake
):
    transactions = [
        transaction(
            f"e{n}",
            str(100 + n),
            ts=datetime(2024 + n % 2, 3, 10, n % 3),
            estado="REJECTED" if n > 1000 or n % 13 == 0 else "APPROVED",
        )
        for n in range(1200)
    ]
    data = Dataset(
        spark, write_dataset(tmp_path, transacciones_procesadas=transactions)
    )
    with patch.object(model, "with_scores", wraps=with_scores) as scoring_spy:
        predictions_df = examples.fraud_batch_scoring(
            spark, Stores(data.folder, lake.root)
        )
    assert scoring_spy.call_args.args[1].count() <= 32 * 3
    expected = _compute_pipeline_scores(
        lake, data, data.transactions.filter("year(ts) = 2025")
    )
    assert sorted(
        predictions_df.select("transaction_id", SCORE_COLUMN).collect()
    ) == sorted(expected.items())


def test_client_and_account_joins_do_not_sort(spark, like_a_cluster, folder):
    data = Dataset(spark, folder)
    assert "Sort" not in get_query_plan(
        build_model_inputs(data.transactions, data.clients, data.accounts)
    )


def test_client_and_account_joins_shuffle_only_above_broadcast_row_limit(spark, folder):
    data = Dataset(spark, folder)
    with with_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        broadcast_join_df = build_model_inputs(
            data.transactions, data.clients, data.accounts
        )
        with patch.object(joins, "_MAX_BROADCAST_NARROW_ROWS", 0):
            shuffle_join_df = build_model_inputs(
                data.transactions, data.clients, data.accounts
            )
        assert "hashpartitioning" not in get_query_plan(broadcast_join_df)
        assert "hashpartitioning" in get_query_plan(shuffle_join_df)
        assert sorted(broadcast_join_df.collect()) == sorted(shuffle_join_df.collect())


def test_save_load_and_score_do_not_instantiate_mllib_forest(spark, folder, lake):
    error = AssertionError("the trees are built node by node")
    with patch.object(RandomForestClassificationModel, "__init__", side_effect=error):
        predictions_df = model_training.score_new_transactions(
            spark, folder, date(2025, 1, 1), lake.root, forest=SMALL_FOREST_SETTINGS
        )
    data = Dataset(spark, folder)
    expected = _compute_pipeline_scores(
        lake, data, data.transactions.filter("year(ts) = 2025")
    )
    assert (
        dict(predictions_df.select("transaction_id", SCORE_COLUMN).collect())
        == expected
    )


def test_retraining_uses_vectorized_scoring(spark, folder, lake):
    with _forbid_mllib_fit_and_transform():
        result_df = end_to_end.model_retrain_end_to_end(
            spark, folder, lake.root, forest=SMALL_FOREST_SETTINGS
        )
    data = Dataset(spark, Stores(folder, lake.root))
    test_scores = dict(
        result_df.filter("conjunto = 'test'").select("event_id", SCORE_COLUMN).collect()
    )
    assert len(test_scores) == 42
    assert (
        test_scores.items()
        <= _compute_pipeline_scores(lake, data, data.transactions).items()
    )
