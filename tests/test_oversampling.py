"""Test nearest neighbors against a brute-force search, and the SMOTE oversampling that uses them."""

import numpy as np
import pandas as pd
import pytest

from ledgerwatch.fraud.features import FEATURES, LABEL
from ledgerwatch.functions.grid import Grid
from ledgerwatch.operators.neighbors import nearest_neighbors
from ledgerwatch.plans import model_training
from ledgerwatch.session import with_settings
from tests.support import (
    CLUSTER_LIKE_CONF,
    run_reference_sql,
    transaction,
    write_dataset,
)


def _to_sorted_pandas(df, *order):
    return df.toArrow().to_pandas().sort_values(list(order), ignore_index=True)


def _compute_pairwise_distances(points):
    values = points.to_numpy(dtype=float)
    distances = np.linalg.norm(values[:, None] - values[None], axis=2)
    np.fill_diagonal(distances, np.inf)
    return distances


def _check_neighbors(neighbors_df, points, slack=0.0):
    """Validate ``neighbors_df`` against a brute-force search of ``points`` and return its recall."""
    points, neighbors_pdf = points.sort_index(), _to_sorted_pandas(
        neighbors_df, "event_id", "rango"
    )
    k = min(5, len(points) - 1)
    distances = _compute_pairwise_distances(points)
    knn_distances = np.sort(distances, axis=1)[:, :k]
    source_idx, neighbor_idx = (
        points.index.get_indexer(neighbors_pdf[name])
        for name in ("event_id", "vecino_id")
    )
    assert list(neighbors_pdf["rango"]) == list(range(1, k + 1)) * len(points)
    assert not neighbors_pdf.duplicated(["event_id", "vecino_id"]).any()
    np.testing.assert_allclose(
        neighbors_pdf["distancia"], distances[source_idx, neighbor_idx], atol=1e-9
    )
    assert (
        neighbors_pdf["distancia"] <= knn_distances.ravel() * (1 + slack) + 1e-9
    ).all()
    return (neighbors_pdf["distancia"] <= knn_distances[source_idx, -1] + 1e-9).mean()


@pytest.fixture(scope="module")
def features(data_dir):
    return pd.DataFrame(run_reference_sql(data_dir, "feature_matrix")).set_index(
        "event_id"
    )


@pytest.fixture(scope="module")
def minority(features):
    return features.loc[features[LABEL] == 1, list(FEATURES)]


@pytest.mark.parametrize(
    ("count", "spread", "identical", "block_rows"),
    [
        (2, 1, 0, 5),
        (6, 9, 3, 5),
        (300, 0.3, 100, 7),
        (300, 40, 0, 11),
        (900, 3, 300, 1000),
    ],
)
def test_neighbors_are_exact_for_any_distribution_and_block_size(
    spark, count, spread, identical, block_rows
):
    rng = np.random.default_rng(count)
    points = pd.DataFrame(
        {
            "x": rng.normal(0, spread, count).round(1),
            "hour": rng.integers(0, 9, count),
            "flag": rng.integers(0, 2, count),
        },
        index=pd.Index([f"p{n}" for n in range(count)], name="event_id"),
    )
    points.iloc[:identical] = (0.0, 4, 1)
    points_df = spark.createDataFrame(points.reset_index())
    grid = Grid({"hour": 9, "flag": 2})
    neighbors_df = nearest_neighbors(
        points_df, "event_id", "x", grid, k=5, block_rows=block_rows
    )
    assert _check_neighbors(neighbors_df, points) == 1


def test_minority_neighbors_are_exact(spark, data_dir, minority):
    assert (
        _check_neighbors(model_training.minority_neighbors(spark, data_dir), minority)
        == 1
    )


def test_approximate_neighbors_are_within_tolerance(spark, data_dir, minority):
    neighbors_df = model_training.minority_neighbors_approx(spark, data_dir)
    assert _check_neighbors(neighbors_df, minority, slack=0.05) >= 0.9


def test_synthetic_rows_balance_classes_and_interpolate_between_neighbors(
    spark, data_dir, lake, features, minority
):
    synthetic_pdf = _to_sorted_pandas(
        model_training.minority_oversampling(spark, data_dir, lake.root), "sintetico_id"
    )
    assert list(synthetic_pdf["sintetico_id"]) == list(
        range(1, len(features) - 2 * len(minority) + 1)
    )
    assert 0.45 < synthetic_pdf["paso"].mean() < 0.55
    assert synthetic_pdf["origen_id"].nunique() > 0.99 * len(minority)

    source_idx, neighbor_idx = (
        minority.index.get_indexer(synthetic_pdf[name])
        for name in ("origen_id", "vecino_id")
    )
    distances = _compute_pairwise_distances(minority)
    values = minority.to_numpy()
    assert (
        distances[source_idx, neighbor_idx]
        <= np.sort(distances, axis=1)[source_idx, 4] + 1e-9
    ).all()
    interpolated = values[source_idx] + synthetic_pdf[["paso"]].to_numpy() * (
        values[neighbor_idx] - values[source_idx]
    )
    np.testing.assert_allclose(synthetic_pdf[list(FEATURES)], interpolated, atol=1e-9)

    balanced_pdf = _to_sorted_pandas(
        spark.read.parquet(lake.path("balanceado")), "event_id"
    ).set_index("event_id")
    assert balanced_pdf[LABEL].mean() == 0.5
    np.testing.assert_allclose(
        balanced_pdf.loc[features.index, features.columns], features, atol=1e-9
    )

    with with_settings(
        spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "3"}
    ):
        assert synthetic_pdf.equals(
            _to_sorted_pandas(
                model_training.minority_oversampling(spark, data_dir), "sintetico_id"
            )
        )


@pytest.mark.parametrize(
    ("approved", "rejected", "added_labels"),
    [(0, 0, []), (4, 0, []), (4, 1, []), (2, 2, []), (2, 4, [0, 0])],
)
def test_oversampling_requires_at_least_two_minority_rows(
    spark, tmp_path, approved, rejected, added_labels
):
    statuses = ["APPROVED"] * approved + ["REJECTED"] * rejected
    rows = [transaction(f"e{n}", estado=status) for n, status in enumerate(statuses)]
    folder = write_dataset(tmp_path, transacciones_procesadas=rows)
    synthetic_df = model_training.minority_oversampling(spark, folder)
    assert [row[LABEL] for row in synthetic_df.collect()] == added_labels
