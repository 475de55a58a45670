"""Exact k-nearest-neighbour search over one continuous and several small integer coordinates.

The integer coordinates assign each point to a *cell* of a bounded grid. Within a
cell, points differ only in the continuous coordinate. After one global sort by
(cell, continuous value), the search has two phases:

1. A point's nearest neighbours in its own cell are among the ``k`` rows on either
   side of it. Other cells are at least 1 away, so a dense cell needs no further
   search. The larger the dataset, the more points are resolved in this phase.
2. Each remaining point probes only the cells that could contain a closer neighbour,
   based on an index of per-cell bounds. A probe also reads only the ``k`` rows on
   either side of its insertion point.

The sorted points are split into equal-sized blocks that overlap by ``k`` rows, so
skewed cells and duplicate points are distributed across tasks and the work stays
linear. Ties are broken by sort position, which makes the result independent of
partitioning and block size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.grid import Grid
from ledgerwatch.operators.ordering import with_position
from ledgerwatch.session import SHUFFLE_PARTITIONS

_MIN_BLOCK_ROWS, _BLOCK_ROWS = 1000, 200_000
# Block size grows to stay within this limit, which bounds the size of the broadcast cell index.
_MAX_BLOCKS = 1 << 20
# Batch size for probe planning, and the number of nearby cells used for a cheap initial search radius.
_CHUNK_ROWS = 256
_INITIAL_CELL_COUNT = 64

_POINT_SCHEMA = "posicion long, id string, cell long, x double"
_PROBE_SCHEMA = f"{_POINT_SCHEMA}, block int, target long, apart double, radius double"
_CANDIDATE_SCHEMA = f"{_POINT_SCHEMA}, vecino_id string, target long, target_x double, squared double, tie long"


def nearest_neighbors(
    points: DataFrame,
    key: str,
    value_col: str,
    grid: Grid,
    k: int,
    tolerance: float = 0.0,
    block_rows: int = _BLOCK_ROWS,
    count: int | None = None,
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours by Euclidean distance, excluding itself.

    ``key`` is a unique string column, ``value_col`` a double column and ``grid`` the integer
    columns. A positive ``tolerance`` probes fewer cells, but a returned distance may exceed
    the exact one by that fraction. Pass the row ``count`` to avoid an extra scan.

    Returns (key, rango, vecino_id, distancia, posicion, origen, vecino), where posicion is
    the point's 1-based sort position and the last two are structs of both points' coordinates.
    """
    spark = points.sparkSession
    cell_points = points.select(
        F.col(key).alias("id"), grid.cell().alias("cell"), F.col(value_col).alias("x")
    )
    sorted_points = with_position(cell_points, ["cell", "x", "id"])

    count = sorted_points.count() if count is None else count
    rows_per_core = max(
        math.ceil(count / spark.sparkContext.defaultParallelism), _MIN_BLOCK_ROWS
    )
    block_size = max(min(block_rows, rows_per_core), k, math.ceil(count / _MAX_BLOCKS))
    num_partitions = min(
        math.ceil(max(count, 1) / block_size), int(spark.conf.get(SHUFFLE_PARTITIONS))
    )
    sorted_points = sorted_points.withColumn(
        "home", F.expr(f"(posicion - 1) DIV {block_size}")
    )
    # At most one segment per grid cell plus one per block, regardless of the number of points.
    segments = sorted_points.groupBy("cell", "home").agg(
        F.min("x").alias("low"), F.max("x").alias("high"), F.count("*").alias("points")
    )
    cell_index = _Directory.of(segments.toArrow().to_pandas(), grid.shape)
    broadcast_index = spark.sparkContext.broadcast(vars(cell_index))

    def plan(block: pd.DataFrame) -> pd.DataFrame:
        return _plan_probes(
            _sort_block(block), _Directory(**broadcast_index.value), k, tolerance
        )

    def search(block: pd.DataFrame, probes: pd.DataFrame) -> pd.DataFrame:
        return _search_block(_sort_block(block), probes, k)

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_partitions, "block").groupBy("block")

    def build_overlapping_blocks() -> GroupedData:
        block_ids_sql = f"""sequence(int(greatest(posicion - 1 - {k}, 0) DIV {block_size}),
                             int(least(posicion - 1 + {k}, {count - 1}) DIV {block_size}))"""
        return group_by_block(
            sorted_points.withColumn("block", F.explode(F.expr(block_ids_sql)))
        )

    probes = build_overlapping_blocks().applyInPandas(plan, _PROBE_SCHEMA)
    candidates = (
        build_overlapping_blocks()
        .cogroup(group_by_block(probes))
        .applyInPandas(search, _CANDIDATE_SCHEMA)
    )
    rank = F.row_number().over(Window.partitionBy("posicion").orderBy("squared", "tie"))
    return (
        candidates.withColumn("rango", rank)
        .where(F.col("rango") <= k)
        .select(
            F.col("id").alias(key),
            "rango",
            "vecino_id",
            F.sqrt("squared").alias("distancia"),
            "posicion",
            _coordinates("x", "cell", value_col, grid).alias("origen"),
            _coordinates("target_x", "target", value_col, grid).alias("vecino"),
        )
    )


def _coordinates(x_col: str, cell_col: str, value_col: str, grid: Grid) -> Column:
    return F.expr(
        f"struct({x_col} AS {value_col}, {', '.join(grid.coordinates(cell_col))})"
    )


def _sort_key(cells, values) -> np.ndarray:
    """Encode (cell, value) pairs as complex numbers, which NumPy sorts by real, then imaginary part."""
    return np.asarray(cells) + 1j * np.asarray(values)


def _sort_block(block: pd.DataFrame) -> pd.DataFrame:
    return block.sort_values("posicion", ignore_index=True)


@dataclass(frozen=True)
class _Directory:
    """Index of each non-empty cell's bounds and the block containing each of its segments.

    All distances in this class are squared.
    """

    cells: np.ndarray
    coordinates: np.ndarray
    low: np.ndarray
    high: np.ndarray
    single: np.ndarray
    strip_ends: np.ndarray
    strip_blocks: np.ndarray

    @classmethod
    def of(cls, segments: pd.DataFrame, grid_shape: tuple[int, ...]) -> "_Directory":
        segments = segments.sort_values(["cell", "home"])
        cell_stats = segments.groupby("cell").agg(
            {"low": "min", "high": "max", "points": "sum"}
        )
        return cls(
            cells=cell_stats.index.to_numpy(),
            coordinates=np.array(
                np.unravel_index(cell_stats.index.to_numpy(), grid_shape), dtype=float
            ),
            low=cell_stats["low"].to_numpy(),
            high=cell_stats["high"].to_numpy(),
            single=cell_stats["points"].to_numpy() == 1,
            strip_ends=_sort_key(segments["cell"], segments["high"]),
            strip_blocks=segments["home"].to_numpy(),
        )

    def landing_blocks(self, targets: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Return the block containing each value's insertion point in its target cell."""
        search_keys = _sort_key(self.cells[targets], np.minimum(x, self.high[targets]))
        return self.strip_blocks[np.searchsorted(self.strip_ends, search_keys)]

    def worth_probing(
        self, cell: int, x: np.ndarray, best_distances: np.ndarray, tolerance: float
    ) -> tuple[np.ndarray, ...]:
        """Return (point, target cell, cell distance, search radius) probes for points in one cell.

        ``best_distances`` holds each point's k smallest distances so far. The bounds of the other
        cells are actual points, so they tighten the search radius before any rows are fetched.
        """
        cell_idx = np.searchsorted(self.cells, cell)
        cell_distances = (
            (self.coordinates - self.coordinates[:, [cell_idx]]) ** 2
        ).sum(axis=0)
        other_cells = np.delete(np.arange(len(cell_distances)), cell_idx)
        x, k = x[:, None], best_distances.shape[1]

        def compute_radius(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            low_distances = cell_distances[targets] + (self.low[targets] - x) ** 2
            high_distances = cell_distances[targets] + (self.high[targets] - x) ** 2
            high_distances[:, self.single[targets]] = np.inf
            radius = np.partition(
                np.hstack([best_distances, low_distances, high_distances]),
                k - 1,
                axis=1,
            )[:, [k - 1]]
            return radius, np.minimum(low_distances, high_distances)

        initial_count = min(_INITIAL_CELL_COUNT, len(other_cells))
        radius, _ = compute_radius(
            other_cells[
                cell_distances[other_cells]
                <= np.partition(cell_distances, initial_count)[initial_count]
            ]
        )
        targets = other_cells[cell_distances[other_cells] <= radius.max()]
        radius, endpoint_distances = compute_radius(targets)
        lower_bounds = (
            cell_distances[targets]
            + (np.clip(x, self.low[targets], self.high[targets]) - x) ** 2
        )
        point_idx, target_idx = np.nonzero(
            (endpoint_distances <= radius)
            | (lower_bounds * (1 + tolerance) ** 2 < radius)
        )
        return (
            point_idx,
            targets[target_idx],
            cell_distances[targets[target_idx]],
            radius[point_idx, 0],
        )


def _find_nearest_in_cell(
    block: pd.DataFrame,
    probes: pd.DataFrame,
    left_start: np.ndarray,
    right_start: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find each probe's ``k`` nearest rows in its target cell, scanning outwards from the start indices.

    Returns row indices and squared distances, padded with infinity if the cell has too few rows.
    """
    offsets = np.arange(k)
    row_idx = np.hstack([left_start[:, None] - offsets, right_start[:, None] + offsets])
    clipped_idx = row_idx.clip(0, len(block) - 1)
    is_valid = (row_idx == clipped_idx) & (
        block["cell"].to_numpy()[clipped_idx] == probes[["target"]].to_numpy()
    )
    delta_x = block["x"].to_numpy()[clipped_idx] - probes[["x"]].to_numpy()
    squared_distances = np.where(
        is_valid, probes[["apart"]].to_numpy() + delta_x**2, np.inf
    )
    top_k_idx = np.argsort(squared_distances, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(row_idx, top_k_idx, axis=1), np.take_along_axis(
        squared_distances, top_k_idx, axis=1
    )


def _build_local_probes(
    block: pd.DataFrame,
) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Return same-cell probes and their adjacent row indices, excluding overlap rows from other blocks."""
    local_points = block[block["home"] == block["block"]]
    row_idx = local_points.index.to_numpy()
    return (
        local_points.assign(target=local_points["cell"], apart=0.0, radius=np.inf),
        row_idx - 1,
        row_idx + 1,
    )


def _same_cell_chunks(row_idx: np.ndarray, cells: np.ndarray) -> Iterator[np.ndarray]:
    for cell_rows in np.split(row_idx, np.flatnonzero(np.diff(cells[row_idx])) + 1):
        for start in range(0, len(cell_rows), _CHUNK_ROWS):
            yield cell_rows[start : start + _CHUNK_ROWS]


def _plan_probes(
    block: pd.DataFrame, cell_index: _Directory, k: int, tolerance: float
) -> pd.DataFrame:
    local_probes, left_start, right_start = _build_local_probes(block)
    _, best_distances = _find_nearest_in_cell(
        block, local_probes, left_start, right_start, k
    )
    cells = local_probes["cell"].to_numpy()
    x = local_probes["x"].to_numpy()
    unresolved_idx = np.flatnonzero(best_distances[:, -1] > (1 + tolerance) ** 2)
    probe_batches = [(unresolved_idx[:0],) * 4]
    for row_idx in _same_cell_chunks(unresolved_idx, cells):
        point_idx, *probe_fields = cell_index.worth_probing(
            cells[row_idx[0]], x[row_idx], best_distances[row_idx], tolerance
        )
        probe_batches.append((row_idx[point_idx], *probe_fields))
    row_idx, targets, cell_distances, radius = map(np.concatenate, zip(*probe_batches))
    return local_probes.iloc[row_idx][["posicion", "id", "cell", "x"]].assign(
        block=cell_index.landing_blocks(targets, x[row_idx]),
        target=cell_index.cells[targets],
        apart=cell_distances.astype(float),
        radius=radius.astype(float),
    )


def _search_block(block: pd.DataFrame, probes: pd.DataFrame, k: int) -> pd.DataFrame:
    insertion_idx = np.searchsorted(
        _sort_key(block["cell"], block["x"]), _sort_key(probes["target"], probes["x"])
    )
    candidate_batches = []
    for probe_batch, left_start, right_start in (
        _build_local_probes(block),
        (probes, insertion_idx - 1, insertion_idx),
    ):
        row_idx, squared_distances = _find_nearest_in_cell(
            block, probe_batch, left_start, right_start, k
        )
        probe_idx, neighbor_idx = np.nonzero(
            np.isfinite(squared_distances)
            & (squared_distances <= probe_batch[["radius"]].to_numpy())
        )
        neighbors = block.iloc[row_idx[probe_idx, neighbor_idx]]
        direction = np.where(
            row_idx[probe_idx, neighbor_idx] < right_start[probe_idx], -1, 1
        )
        candidate_batches.append(
            probe_batch.iloc[probe_idx][
                ["posicion", "id", "cell", "x", "target"]
            ].assign(
                vecino_id=neighbors["id"].to_numpy(),
                target_x=neighbors["x"].to_numpy(),
                squared=squared_distances[probe_idx, neighbor_idx],
                tie=direction * neighbors["posicion"].to_numpy(),
            )
        )
    return pd.concat(candidate_batches, ignore_index=True)
