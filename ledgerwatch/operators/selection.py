"""Exact order statistics without sorting or shuffling the rows."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS = 4096


class _ValueRange(NamedTuple):
    """An inclusive range of values from ``low`` to ``high`` within one group."""

    group: int
    low: int
    high: int


def values_at_ranks(
    df: DataFrame,
    rank_fn: Callable[[int], Sequence[int]],
    low: int,
    high: int,
    groups: Iterable[int] = (0,),
) -> dict[int, list[int]]:
    """Return the values at ranks ``rank_fn(group size)`` for each non-empty group in ``groups``.

    ``df`` must have integer columns ``group`` and ``value``, with all values between
    ``low`` and ``high``. Ranks are zero-based and ascending. Intended for a small number of groups.

    Each pass computes a fixed-size histogram of the range containing a target rank and
    narrows the range to one bucket. This takes at most six scans for 64-bit values,
    regardless of skew or ties.
    """
    return _select_ranked_values(
        df,
        rank_fn,
        _compute_histograms(df, {_ValueRange(group, low, high) for group in groups}),
    )


def values_from_histogram(
    df: DataFrame, ranks: Sequence[int], buckets: Iterable[tuple[int, int, int]]
) -> list[int]:
    """Return the values at ``ranks`` using precomputed disjoint (low, high, count) buckets. All rows must be in group 0."""
    sorted_buckets = sorted(
        (_ValueRange(0, low, high), count) for low, high, count in buckets
    )
    return _select_ranked_values(
        df,
        lambda _: ranks,
        {
            _ValueRange(
                0, sorted_buckets[0][0].low, sorted_buckets[-1][0].high
            ): sorted_buckets
        },
    )[0]


def _select_ranked_values(
    df: DataFrame,
    rank_fn: Callable[[int], Sequence[int]],
    histograms: dict[_ValueRange, list[tuple[_ValueRange, int]]],
) -> dict[int, list[int]]:
    values_by_group = {value_range.group: [] for value_range in histograms}
    targets = [
        (value_range, rank)
        for value_range, buckets in histograms.items()
        for rank in rank_fn(sum(count for _, count in buckets))
    ]
    while histograms:
        targets = [
            (
                _find_rank_bucket(histograms[value_range], rank)
                if value_range in histograms
                else (value_range, rank)
            )
            for value_range, rank in targets
        ]
        histograms = _compute_histograms(
            df,
            {
                value_range
                for value_range, _ in targets
                if value_range.low < value_range.high
            },
        )
    for value_range, _ in targets:
        values_by_group[value_range.group].append(value_range.low)
    return values_by_group


def _find_rank_bucket(
    buckets: list[tuple[_ValueRange, int]], rank: int
) -> tuple[_ValueRange, int]:
    for value_range, count in sorted(buckets):
        if rank < count:
            return value_range, rank
        rank -= count
    raise IndexError("rank beyond the group's last row")


def _compute_histograms(
    df: DataFrame, pending_ranges: set[_ValueRange]
) -> dict[_ValueRange, list[tuple[_ValueRange, int]]]:
    """Return the non-empty buckets and their row counts for each range. Ranges must be disjoint."""
    if not pending_ranges:
        return {}
    ranges = list(pending_ranges)
    when_clauses = " ".join(
        f"WHEN group = {group} AND value BETWEEN {low}L AND {high}L "
        f"THEN {index * _BUCKETS} + (value - {low}L) DIV {(high - low) // _BUCKETS + 1}L"
        for index, (group, low, high) in enumerate(ranges)
    )
    bucket_stats = df.groupBy(F.expr(f"CASE {when_clauses} END")).agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    histograms = defaultdict(list)
    for bucket, low, high, count in zip(*bucket_stats.toArrow().to_pydict().values()):
        if bucket is not None:
            value_range = ranges[bucket // _BUCKETS]
            histograms[value_range].append(
                (_ValueRange(value_range.group, low, high), count)
            )
    return dict(histograms)
