"""Random forest training on row counts pre-aggregated by Spark.

A *cell* is a distinct combination of feature bins and class. Bootstrapping samples each row
Poisson(1) times, which equals sampling Poisson(n) rows from a cell of n. Impurity and minimum node
size are computed from sampled rows, never cells. The trees therefore have the same distribution as
trees trained on individual rows, while the cost scales with the number of cells.

Cells that differ only in their amount bin are contiguous and traverse a tree as one *range*. A range
is scanned only when the amount is a candidate feature, and divided only when a node splits on it.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.fraud.bins import BIN_COLUMNS, MAX_BINS
from ledgerwatch.fraud.features import AMOUNT_FEATURE, FEATURES, LABEL

_NODE_SCHEMA = "tree int, node int, negatives long, positives long, feature int, bin int, gain double, child int"
# Gains below this threshold are floating-point noise.
_MIN_GAIN = 1e-15
_AMOUNT_INDEX = FEATURES.index(AMOUNT_FEATURE)


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters shared by all trees in a forest."""

    max_depth: int
    min_child_rows: int
    class_weights: Sequence[float]
    seed: int


class _Cells(NamedTuple):
    """Sorted cells. ``codes`` stores ``2 * bin + label`` for each cell and feature.

    ``places`` holds each cell's ascending search key: ``range number * MAX_BINS + amount bin``.
    """

    codes: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    run_starts: np.ndarray

    @classmethod
    def of(cls, counts_pdf: pd.DataFrame) -> "_Cells":
        codes = 2 * counts_pdf[list(BIN_COLUMNS)].to_numpy(np.uint8) + counts_pdf[
            [LABEL]
        ].to_numpy(np.uint8)
        non_amount_codes = np.delete(codes, _AMOUNT_INDEX, axis=1)
        sort_order = np.lexsort([codes[:, _AMOUNT_INDEX], *non_amount_codes.T])
        codes = np.ascontiguousarray(codes[sort_order])
        non_amount_codes = non_amount_codes[sort_order]
        is_range_start = np.append(
            True, (non_amount_codes[1:] != non_amount_codes[:-1]).any(axis=1)
        )
        search_keys = is_range_start.cumsum() * MAX_BINS + codes[:, _AMOUNT_INDEX] // 2
        return cls(
            codes,
            counts_pdf["count"].to_numpy()[sort_order],
            search_keys,
            np.flatnonzero(is_range_start),
        )


class _CellRanges(NamedTuple):
    """Half-open cell ranges ``[start, end)`` and the node each belongs to within one tree level."""

    start: np.ndarray
    end: np.ndarray
    node: np.ndarray


def grow_trees(counts_df: DataFrame, num_trees: int, params: TreeParams) -> DataFrame:
    """Train the trees and return one row per node with its bootstrap class counts.

    Node IDs start at 0 in each tree. Rows whose ``feature`` bin is at most ``bin`` go to node
    ``child`` and the rest to ``child + 1``; ``child`` is -1 for leaves. Trees are assigned
    round-robin to one partition per core and seeded individually, so the result does not
    depend on cluster size or partitioning.
    """
    num_partitions = min(
        num_trees, counts_df.sparkSession.sparkContext.defaultParallelism
    )

    def grow_partition_trees(key: tuple, counts_pdf: pd.DataFrame) -> pd.DataFrame:
        cells = _Cells.of(counts_pdf)
        return pd.concat(
            _grow_tree(tree_id, cells, params)
            for tree_id in range(key[0], num_trees, num_partitions)
        )

    replicated_df = counts_df.withColumn(
        "grove", F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
    )
    return (
        replicated_df.repartitionById(num_partitions, "grove")
        .groupBy("grove")
        .applyInPandas(grow_partition_trees, _NODE_SCHEMA)
    )


def _grow_tree(tree_id: int, cells: _Cells, params: TreeParams) -> pd.DataFrame:
    """Grow one tree level by level."""
    rng = np.random.default_rng([params.seed % 2**64, tree_id])
    num_features = cells.codes.shape[1]
    bootstrap_counts = rng.poisson(cells.sizes).astype(float)
    prefix_sums = np.append(0, bootstrap_counts.cumsum())
    ranges = _CellRanges(
        cells.run_starts,
        np.append(cells.run_starts[1:], len(bootstrap_counts)),
        np.zeros_like(cells.run_starts),
    )
    level_width, levels = 1, []
    while level_width:
        can_split = len(levels) < params.max_depth
        candidate_features = rng.random((num_features, level_width)).argsort(axis=0)[
            : math.ceil(math.sqrt(num_features)) if can_split else 1
        ]
        level = _find_best_splits(
            _build_histograms(
                cells, bootstrap_counts, prefix_sums, ranges, candidate_features
            ),
            candidate_features,
            params,
        )
        level["splits"] = (level["gain"] > _MIN_GAIN) & can_split
        levels.append(level)
        if level_width := 2 * level["splits"].sum():
            ranges = _split_ranges(cells, ranges, level)
    nodes = {
        name: np.concatenate([level[name] for level in levels]) for name in levels[0]
    }
    return _prune_tree(nodes, params).assign(tree=tree_id)


def _build_histograms(
    cells: _Cells,
    bootstrap_counts: np.ndarray,
    prefix_sums: np.ndarray,
    ranges: _CellRanges,
    candidate_features: np.ndarray,
) -> np.ndarray:
    """Count rows per (candidate feature, node, bin, class) from per-cell counts and their exclusive prefix sums."""
    start, end, node = ranges
    shape = (candidate_features.shape[1], MAX_BINS, 2)
    node_offsets = node * (2 * MAX_BINS)
    code_offsets = start * cells.codes.shape[1]
    range_counts = prefix_sums.take(end) - prefix_sums.take(start)

    def build_histogram(flat_indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(flat_indices, weights, math.prod(shape)).reshape(shape)

    histograms = np.array(
        [
            build_histogram(
                node_offsets + cells.codes.take(code_offsets + feature.take(node)),
                range_counts,
            )
            for feature in candidate_features
        ]
    )
    amount_ranges = np.flatnonzero(
        (candidate_features == _AMOUNT_INDEX).any(axis=0).take(node)
    )
    lengths = end.take(amount_ranges) - start.take(amount_ranges)
    cell_indices = (end.take(amount_ranges) - lengths.cumsum()).repeat(
        lengths
    ) + np.arange(lengths.sum())
    amount_codes = cells.codes.take(cell_indices * cells.codes.shape[1] + _AMOUNT_INDEX)
    candidate_indices, amount_nodes = np.nonzero(candidate_features == _AMOUNT_INDEX)
    histograms[candidate_indices, amount_nodes] = build_histogram(
        node_offsets.take(amount_ranges).repeat(lengths) + amount_codes,
        bootstrap_counts.take(cell_indices),
    )[amount_nodes]
    return histograms


def _split_ranges(
    cells: _Cells, ranges: _CellRanges, level: dict[str, np.ndarray]
) -> _CellRanges:
    """Return the next level's ranges, sending cells before each split point left and the rest right."""
    start, end, node = ranges
    feature, split_bin, is_split = (
        level[name].take(node) for name in ("feature", "bin", "splits")
    )
    split_point = np.where(
        cells.codes.take(start * cells.codes.shape[1] + feature) >> 1 > split_bin,
        start,
        end,
    )
    amount_ranges = np.flatnonzero(feature == _AMOUNT_INDEX)
    split_keys = (
        cells.places.take(start[amount_ranges]) // MAX_BINS * MAX_BINS
        + split_bin[amount_ranges]
    )
    split_point[amount_ranges] = cells.places.searchsorted(split_keys, "right").clip(
        start[amount_ranges], end[amount_ranges]
    )
    left = np.flatnonzero(is_split & (split_point > start))
    right = np.flatnonzero(is_split & (split_point < end))
    left_child = (2 * level["splits"].cumsum() - 2).take(node)
    return _CellRanges(
        np.append(start[left], split_point[right]),
        np.append(split_point[left], end[right]),
        np.append(left_child[left], left_child[right] + 1),
    )


def _find_best_splits(
    histograms: np.ndarray, candidate_features: np.ndarray, params: TreeParams
) -> dict[str, np.ndarray]:
    """Find each node's split with the highest Gini gain, given counts per (candidate feature, node, bin, class)."""
    class_histograms = np.ascontiguousarray(histograms.transpose(3, 1, 0, 2))
    level_width = candidate_features.shape[1]
    cumulative_counts = class_histograms.cumsum(axis=3).reshape(2, level_width, -1)
    # Most bins are empty and can be skipped: splitting after one duplicates the previous split.
    node, split_index = np.nonzero(
        class_histograms.any(axis=0).reshape(level_width, -1)
    )
    left_counts = cumulative_counts.reshape(2, -1).take(
        node * cumulative_counts.shape[2] + split_index, axis=1
    )
    total_counts = cumulative_counts[..., -1]
    right_counts = total_counts.take(node, axis=1) - left_counts
    negative_weight, positive_weight = params.class_weights
    left_weight, right_weight = (
        negative_weight * counts[0] + positive_weight * counts[1]
        for counts in (left_counts, right_counts)
    )
    cross_difference = (
        negative_weight
        * positive_weight
        * (left_counts[0] * right_counts[1] - left_counts[1] * right_counts[0])
    )
    meets_min_rows = (
        np.minimum(left_counts.sum(axis=0), right_counts.sum(axis=0))
        >= params.min_child_rows
    )
    denominator = left_weight * right_weight * (left_weight + right_weight) ** 2
    gains = np.zeros(cumulative_counts.shape[1:])
    gains[node, split_index] = np.divide(
        2 * cross_difference**2,
        denominator,
        out=np.zeros(denominator.shape),
        where=meets_min_rows,
    )
    best_candidate, split_bin = np.divmod(gains.argmax(axis=1), MAX_BINS)
    return {
        "negatives": total_counts[0].astype(np.int64),
        "positives": total_counts[1].astype(np.int64),
        "feature": candidate_features[best_candidate, np.arange(len(best_candidate))],
        "bin": split_bin,
        "gain": gains.max(axis=1),
    }


def _prune_tree(nodes: dict[str, np.ndarray], params: TreeParams) -> pd.DataFrame:
    """Collapse subtrees whose leaves all predict the same class, as Spark ML does, and renumber the nodes."""
    is_split = nodes.pop("splits")
    parents = np.flatnonzero(is_split)
    predicts_positive = (
        params.class_weights[1] * nodes["positives"]
        > params.class_weights[0] * nodes["negatives"]
    )
    # Nodes are stored breadth-first: the root, then sibling pairs in parent order.
    for _ in range(params.max_depth):
        is_split[parents] = (
            is_split[1::2]
            | is_split[2::2]
            | (predicts_positive[1::2] != predicts_positive[2::2])
        )
    keep_mask = np.append(True, is_split[parents].repeat(2))
    id_columns = {
        "node": keep_mask.cumsum() - 1,
        "child": np.where(is_split, 2 * is_split.cumsum() - 1, -1),
    }
    return pd.DataFrame(
        {name: values[keep_mask] for name, values in (nodes | id_columns).items()}
    )
