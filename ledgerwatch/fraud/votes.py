"""Vectorized batch inference for a random forest.

Spark ML evaluates all trees for one row at a time, which has poor CPU cache locality. This module
evaluates one tree at a time over a whole batch. Votes are summed in the same order, so scores match.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def predict_probability(nodes_df: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Predict the probability of class 1, given forest nodes in Spark ML's saved model format."""
    flattened_df = nodes_df.select("treeID", "nodeData.*").selectExpr(
        "treeID",
        "id",
        "leftChild >= 0 AS splits",
        # Leaves point to themselves, so further traversal steps are no-ops.
        "IF(leftChild < 0, id, leftChild) AS low",
        "IF(leftChild < 0, id, rightChild) AS high",
        "greatest(split.featureIndex, 0) AS feature",
        "zeroifnull(get(split.leftCategoriesOrThreshold, 0)) AS threshold",
        *(
            f"zeroifnull(try_divide(impurityStats[{label}], impurityStats[0] + impurityStats[1])) AS vote_{label}"
            for label in (0, 1)
        ),
    )
    nodes_pdf = flattened_df.toArrow().to_pandas().sort_values(["treeID", "id"])
    thresholds_by_feature = {
        feature: np.unique(thresholds)
        for feature, thresholds in nodes_pdf[nodes_pdf["splits"]].groupby("feature")[
            "threshold"
        ]
    }
    trees = [_flatten_tree(tree_pdf) for _, tree_pdf in nodes_pdf.groupby("treeID")]
    broadcast_forest = nodes_df.sparkSession.sparkContext.broadcast(
        (thresholds_by_feature, trees)
    )

    @F.pandas_udf("double")
    def score(batch_pdf: pd.DataFrame) -> pd.Series:
        return pd.Series(
            _score_batch(batch_pdf.to_numpy(float), *broadcast_forest.value)
        )

    return score(F.struct(*feature_cols))


def _flatten_tree(tree_pdf: pd.DataFrame) -> tuple:
    """Return a tree's depth and its per-node arrays of features, thresholds, children and votes."""
    children = tree_pdf[["low", "high"]].to_numpy(np.intp)
    is_split = tree_pdf["splits"].to_numpy()
    depth, level_nodes = 0, np.array([0])
    while len(level_nodes := children[level_nodes[is_split[level_nodes]]].ravel()):
        depth += 1
    votes = np.ascontiguousarray(tree_pdf[["vote_0", "vote_1"]])
    return (
        depth,
        tree_pdf["feature"].to_numpy(np.intp),
        tree_pdf["threshold"].to_numpy(),
        children.ravel(),
        votes,
    )


def _score_batch(
    feature_matrix: np.ndarray,
    thresholds_by_feature: dict[int, np.ndarray],
    trees: Sequence[tuple],
) -> np.ndarray:
    """Score a batch, evaluating rows that fall on the same side of every threshold only once."""
    if np.isnan(feature_matrix).any():
        raise ValueError("a row with a missing feature cannot be scored")
    group_ids = np.zeros(len(feature_matrix), np.intp)
    for feature, feature_thresholds in thresholds_by_feature.items():
        group_ids, _ = pd.factorize(
            group_ids * (len(feature_thresholds) + 1)
            + feature_thresholds.searchsorted(feature_matrix[:, feature])
        )
    deduplicated_values = feature_matrix[
        np.unique(group_ids, return_index=True)[1]
    ].ravel()
    row_offsets = np.arange(0, len(deduplicated_values), feature_matrix.shape[1])
    vote_totals = np.zeros((len(row_offsets), 2))
    for depth, features, thresholds, children, votes in trees:
        node = np.zeros_like(row_offsets)
        for _ in range(depth):
            node = children.take(
                2 * node
                + (
                    deduplicated_values.take(row_offsets + features.take(node))
                    > thresholds.take(node)
                )
            )
        vote_totals += votes.take(node, axis=0)
    return (vote_totals[:, 1] / vote_totals.sum(axis=1))[group_ids]
