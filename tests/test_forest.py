"""Tests for tree training on binned counts and for batch scoring, checked against Spark ML and brute force."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ledgerwatch.fraud.bins import BIN_COLUMNS, Bins
from ledgerwatch.fraud.features import FEATURES, LABEL, FeatureEncoding
from ledgerwatch.fraud.model import (
    ForestSettings,
    FraudModel,
    fit_forest,
    build_training_examples,
    with_scores,
)
from ledgerwatch.fraud.trees import TreeParams, grow_trees

SCORE_COLUMN = "probabilidad_sospechosa"


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(600, len(FEATURES))).round(1), columns=FEATURES)
    pdf[LABEL] = (
        pdf[FEATURES[0]] + pdf[FEATURES[1]] + rng.normal(size=len(pdf)) > 1
    ).astype("int32")
    return spark.createDataFrame(pdf.reset_index(names="ticket"))


@pytest.fixture(scope="module")
def forest(examples):
    return fit_forest(
        examples,
        dict(examples.groupBy(LABEL).count().collect()),
        ForestSettings(trees=9, max_depth=5),
    )


def _assert_scores_match(scored_df, stages):
    pairs = (
        PipelineModel(stages)
        .transform(scored_df)
        .select(SCORE_COLUMN, vector_to_array(F.col("probability"))[1])
        .collect()
    )
    assert len({score for score, _ in pairs}) > 10
    assert all(score == expected for score, expected in pairs)


def test_trees_choose_best_split_with_counts_in_billions(spark):
    counts = np.array([[9, 1], [7, 2], [6, 1], [1, 4], [2, 5]]) * 10**9
    cells = [
        (*[bin_index] * len(FEATURES), label, int(count))
        for (bin_index, label), count in np.ndenumerate(counts)
    ]
    counts_df = spark.createDataFrame(cells, [*BIN_COLUMNS, LABEL, "count"])
    roots = (
        grow_trees(counts_df, 20, TreeParams(1, 3, [1.0, 2.0], 42))
        .where("node = 0")
        .collect()
    )

    def weighted_gini(node_counts):
        weighted = node_counts.sum(axis=0) * [1, 2]
        return (
            weighted.sum()
            * (1 - ((weighted / weighted.sum()) ** 2).sum())
            / (counts * [1, 2]).sum()
        )

    gains = [
        weighted_gini(counts) - weighted_gini(counts[:i]) - weighted_gini(counts[i:])
        for i in range(1, 5)
    ]
    assert {root.bin for root in roots} == {np.argmax(gains)}
    assert [root.gain for root in roots] == pytest.approx([max(gains)] * 20, rel=1e-3)
    z_scores = (
        np.array([root.negatives + root.positives for root in roots]) - counts.sum()
    ) / counts.sum() ** 0.5
    assert abs(z_scores.mean()) < 1 and 0.5 < z_scores.std() < 1.5


def test_node_counts_match_bootstrap_samples_routed_by_splits(spark):
    rng = np.random.default_rng(1)
    cells = pd.DataFrame(
        rng.integers(3, size=(40, len(FEATURES))).repeat(30, axis=0),
        columns=BIN_COLUMNS,
    )
    cells[BIN_COLUMNS[0]], cells[LABEL] = rng.integers(
        32, size=len(cells)
    ), rng.integers(2, size=len(cells))
    cells = cells.drop_duplicates().assign(
        count=lambda pdf: 1 + pdf[LABEL] * pdf[BIN_COLUMNS[0]]
    )
    cells = cells.sort_values([BIN_COLUMNS[-1], LABEL, *BIN_COLUMNS[-2::-1]])
    nodes = (
        grow_trees(spark.createDataFrame(cells), 3, TreeParams(6, 3, [1.0, 0.1], 42))
        .orderBy("tree", "node")
        .collect()
    )
    bootstrap_counts = (
        np.random.default_rng([42, tree]).poisson(cells["count"]) for tree in range(3)
    )
    samples_by_node = {
        (tree, 0): cells.assign(count=counts)
        for tree, counts in enumerate(bootstrap_counts)
    }
    for node in nodes:
        pdf = samples_by_node[node.tree, node.node]
        assert [node.negatives, node.positives] == [
            pdf["count"][pdf[LABEL] == label].sum() for label in (0, 1)
        ]
        if node.child >= 0:
            left_mask = pdf[BIN_COLUMNS[node.feature]] <= node.bin
            samples_by_node |= {
                (node.tree, node.child): pdf[left_mask],
                (node.tree, node.child + 1): pdf[~left_mask],
            }
    assert {node.feature == 0 for node in nodes if node.child >= 0} == {True, False}


def test_training_examples_are_not_downsampled_by_default(spark):
    balanced_df = spark.range(10_000_100).selectExpr(
        "IF(id >= 100, string(id), NULL) AS event_id",
        "IF(id < 100, id, NULL) AS sintetico_id",
        f"int(id % 2) AS {LABEL}",
        *(f"0D AS {name}" for name in FEATURES),
    )
    assert build_training_examples(balanced_df, ForestSettings()).count() == 10_000_100


def test_splits_are_consistent_and_respect_size_and_depth_limits(forest):
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData for row in forest.nodes.collect()
    }
    depths = {(tree, 0): 0 for tree in range(9)}
    for (tree, node_id), node in sorted(nodes.items()):
        if node.leftChild >= 0:
            children = [nodes[tree, node.leftChild], nodes[tree, node.rightChild]]
            depths |= {
                (tree, child.id): depths[tree, node_id] + 1 for child in children
            }
            assert sum(child.rawCount for child in children) == node.rawCount
            assert min(child.rawCount for child in children) >= 3
            split_impurity = sum(
                child.impurity * sum(child.impurityStats) for child in children
            ) / sum(node.impurityStats)
            assert node.gain == pytest.approx(node.impurity - split_impurity)
    assert depths.keys() == nodes.keys()
    assert max(depths.values()) == 5


def test_value_equal_to_threshold_falls_in_lower_bin(spark):
    df = spark.createDataFrame(
        [(*[value] * len(FEATURES), 0) for value in (0.0, 0.5, 0.6)], [*FEATURES, LABEL]
    )
    counts_df = Bins([[0.5]] * len(FEATURES)).cells(df).count()
    assert dict(counts_df.select(BIN_COLUMNS[0], "count").collect()) == {0: 2, 1: 1}


def test_batch_scores_match_pipeline_scores(examples, forest):
    model = FraudModel.assemble(FeatureEncoding(0.0, 1.0, None), forest)
    _assert_scores_match(with_scores(forest, examples), model.pipeline.stages[1:])


def test_spark_ml_forest_scores_match_after_save_and_load(examples, tmp_path):
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    stages = [
        assembler,
        RandomForestClassifier(labelCol=LABEL, numTrees=4).fit(
            assembler.transform(examples)
        ),
    ]
    PipelineModel([SQLTransformer(statement="SELECT * FROM __THIS__"), *stages]).save(
        str(tmp_path / "model")
    )
    _assert_scores_match(
        FraudModel.load(str(tmp_path / "model")).score(examples), stages
    )
