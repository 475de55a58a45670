"""Test the stratified train/test split and approximate quantiles."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from ledgerwatch.fraud.features import LABEL
from ledgerwatch.fraud.sampling import split_train_test
from ledgerwatch.plans.model_training import amount_quantiles_approx, stratified_split
from ledgerwatch.plans.topic_audit import arrival_lag_quantiles
from tests.support import (
    collect_by_key,
    collect_rows,
    run_reference_sql,
    read_stored_rows,
)

parametrize_datasets = pytest.mark.parametrize(
    "dataset", ["data_dir", "odd_dir", "empty_dir"]
)


def _get_test_split_ids(split_df):
    return {row.event_id for row in split_df.filter("conjunto = 'test'").collect()}


def _assert_near_quantile(estimate, values, quantile):
    rank_bounds = (
        math.floor((quantile - 0.001) * len(values)),
        math.ceil((quantile + 0.001) * len(values)) + 1,
    )
    low, high = (
        sorted(values)[min(max(rank, 1), len(values)) - 1] for rank in rank_bounds
    )
    assert low <= estimate <= high


@parametrize_datasets
@pytest.mark.parametrize("share", [0, 0.1, 0.2, 1])
def test_split_applies_test_share_to_each_class(request, spark, dataset, share):
    folder = request.getfixturevalue(dataset)
    rows_by_id = collect_by_key(
        stratified_split(spark, folder, test_share=share), "event_id"
    )
    labels = {
        row["event_id"]: row[LABEL] for row in run_reference_sql(folder, "training_set")
    }
    assert {event_id: row[LABEL] for event_id, row in rows_by_id.items()} == labels
    for label in (0, 1):
        assignments = [
            row["conjunto"] for row in rows_by_id.values() if row[LABEL] == label
        ]
        assert abs(assignments.count("test") - share * len(assignments)) < 1


def test_split_depends_only_on_seed(spark):
    df = spark.range(8000).selectExpr(
        "string(id) AS event_id", f"int(id % 10 = 0) AS {LABEL}"
    )
    test_ids = _get_test_split_ids(split_train_test(df))
    assert test_ids == _get_test_split_ids(split_train_test(df.repartition(5)))
    assert (
        len(test_ids & _get_test_split_ids(split_train_test(df, seed=1)))
        < len(test_ids) / 3
    )
    for quartile in range(4):
        assert (
            300 < sum(int(event_id) // 2000 == quartile for event_id in test_ids) < 500
        )


def test_split_rejects_out_of_range_test_share(spark, odd_dir):
    with pytest.raises(ValueError, match="test_share"):
        stratified_split(spark, odd_dir, test_share=1.5)


@parametrize_datasets
def test_amount_quartiles_are_within_rank_tolerance(request, spark, dataset):
    folder = request.getfixturevalue(dataset)
    amounts_by_group = defaultdict(list)
    for row in read_stored_rows(folder, "transacciones_procesadas"):
        amounts_by_group[f"{row['ts']:%Y-%m}", row["moneda"]].append(
            float(row["monto"])
        )
    for row in collect_rows(amount_quantiles_approx(spark, folder)):
        amounts = amounts_by_group.pop((row["periodo"], row["moneda"]))
        assert (row["filas"], row["media"]) == (
            len(amounts),
            pytest.approx(sum(amounts) / len(amounts)),
        )
        for name, quantile in {"p25": 0.25, "mediana": 0.5, "p75": 0.75}.items():
            _assert_near_quantile(row[name], amounts, quantile)
    assert not amounts_by_group


@parametrize_datasets
def test_lag_quantiles_are_within_rank_tolerance(request, spark, dataset):
    folder = request.getfixturevalue(dataset)
    lags_by_month = defaultdict(list)
    for row in run_reference_sql(folder, "typed_messages"):
        if row["ts"] is not None:
            lags_by_month[f"{row['kafka_timestamp']:%Y-%m}"].append(
                row["kafka_timestamp"] - row["ts"]
            )
    for row in collect_rows(arrival_lag_quantiles(spark, folder)):
        lags = lags_by_month.pop(row["mes"])
        assert (row["total"], row["tardios"]) == (
            len(lags),
            sum(lag > timedelta(days=7) for lag in lags),
        )
        for name, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            _assert_near_quantile(
                row[name], [lag.total_seconds() for lag in lags], quantile
            )
    assert not lags_by_month
