"""Test row numbering, running totals and order statistics against sort-based reference results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.operators.ledger import compute_daily_digests
from ledgerwatch.operators.ordering import top_rows, with_position, with_running_totals
from ledgerwatch.operators.selection import values_at_ranks
from ledgerwatch.sources.dataset import Dataset
from tests.support import assert_same_rows, create_df, run_reference_sql


@pytest.fixture
def skewed(spark):
    return spark.range(12_000).selectExpr(
        "id",
        "IF(id % 4 = 0, id % 5, 9) AS month",
        "IF(id % 3 = 0, 50, id * 7 % 101) AS amount",
    )


def test_positions_are_consecutive_across_partitions(like_a_cluster, skewed):
    sort_cols = [F.desc("amount"), "id"]
    expected_df = skewed.withColumn(
        "posicion", F.row_number().over(Window.partitionBy("month").orderBy(*sort_cols))
    )
    assert_same_rows(with_position(skewed, sort_cols, ["month"]), expected_df)


def test_running_totals_include_ties(like_a_cluster, skewed):
    expected_df = skewed.withColumn(
        "so_far", F.sum("id").over(Window.partitionBy("month").orderBy("amount"))
    )
    assert_same_rows(
        with_running_totals(skewed, ["amount"], {"so_far": "id"}, ["month"]),
        expected_df,
    )


@pytest.mark.parametrize("offset", [0, 9_997, 9_998, 11_999, 12_000])
def test_pagination_is_correct_at_any_offset(like_a_cluster, skewed, offset):
    page = (
        top_rows(skewed, [F.desc("id")], limit=3, offset=offset)
        .select("posicion", "id")
        .collect()
    )
    assert (
        page == list(enumerate(reversed(range(12_000)), start=1))[offset : offset + 3]
    )


def test_values_at_ranks_handles_ties_and_wide_ranges(spark):
    rng = random.Random(3)
    groups = {
        0: [7] * 1000
        + [rng.randrange(10 ** rng.randrange(1, 19)) for _ in range(2000)],
        1: [-(10**18)],
    }
    rows = [
        {"group": group, "value": value}
        for group, values in groups.items()
        for value in values
    ]

    def get_octile_ranks(size):
        return [(size - 1) * step // 8 for step in range(9)]

    df = create_df(spark, rows, schemas.struct(group=schemas.INT, value=schemas.LONG))
    assert values_at_ranks(
        df, get_octile_ranks, -(10**18), 10**18, groups=(0, 1, 2)
    ) == {
        group: [sorted(values)[rank] for rank in get_octile_ranks(len(values))]
        for group, values in groups.items()
    }


def test_daily_digest_is_unchanged_when_computed_in_parts(
    spark, like_a_cluster, data_dir
):
    digests_df = compute_daily_digests(
        Dataset(spark, data_dir).transactions, hashes_per_part=1
    )
    assert_same_rows(digests_df, run_reference_sql(data_dir, "ledger_daily_digest"))
