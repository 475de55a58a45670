"""Tests for join correctness and partition balance under skew, where one key holds a third of the rows."""

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import joins
from ledgerwatch.operators.joins import anti_join_stored, lookup
from ledgerwatch.plans.lakehouse import serving_load
from ledgerwatch.plans.regulatory import regulatory_alerts
from ledgerwatch.session import with_settings
from tests.support import assert_same_rows, get_query_plan, run_reference_sql

ROWS = 90_000


@pytest.fixture
def facts(spark):
    return spark.range(ROWS).selectExpr(
        "id AS event_id",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1200 END AS client",
        "IF(id % 3 = 1, 5, id % 900) AS account",
    )


def _create_dimension_df(spark, key):
    return spark.range(1000).selectExpr(f"id AS {key}", f"id * 2 AS {key}_value")


@pytest.mark.parametrize("keys", [["client"], ["client", "account"]])
def test_skewed_and_null_keys_are_balanced_across_partitions(
    spark, like_a_cluster, facts, keys
):
    joined_df = lookup(facts, {key: _create_dimension_df(spark, key) for key in keys})
    expected_df = facts
    for key in keys:
        expected_df = expected_df.join(_create_dimension_df(spark, key), key, "left")
    assert joined_df.exceptAll(expected_df.select(*joined_df.columns)).isEmpty()
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == ROWS
    assert max(partition_sizes) < ROWS / 4


def test_dimension_is_broadcast_only_within_threshold(spark, facts):
    dimensions = {"client": _create_dimension_df(spark, "client")}
    assert "BroadcastHashJoin" in get_query_plan(lookup(facts, dimensions))
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert "Broadcast" not in get_query_plan(lookup(facts, dimensions))


def test_small_load_shuffles_only_matching_stored_keys(spark):
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        new_df = anti_join_stored(
            spark.range(ROWS), spark.range(ROWS - 2, ROWS + 2), "id"
        )
        assert "BroadcastHashJoin LeftSemi" in get_query_plan(new_df)
        assert sorted(row.id for row in new_df.collect()) == [ROWS, ROWS + 1]


@pytest.mark.parametrize("job", [regulatory_alerts, serving_load])
def test_results_match_reference_above_broadcast_limit(
    spark, like_a_cluster, odd_dir, monkeypatch, job
):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_HASHES", 0)
    assert_same_rows(job(spark, odd_dir), run_reference_sql(odd_dir, job.__name__))


def test_large_load_scans_stored_keys_in_multiple_passes(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_HASHES", 7)
    new_df = anti_join_stored(spark.range(100_000), spark.range(99_990, 100_010), "id")
    assert sorted(row.id for row in new_df.collect()) == list(range(100_000, 100_010))
    assert "Range (0, 100000" not in get_query_plan(new_df)
