"""Distributed connected components using randomised contraction.

Each task contracts a bounded partition of the edges. Each node is then assigned the root with the
smallest priority value across all tasks, and the remaining edges between roots form the next,
smaller graph. Priorities are rehashed at each step, so even a long chain converges in a logarithmic
number of steps (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
Every step is materialized in the shared workspace.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import lookup
from ledgerwatch.sources.workspace import materialize

LINKS_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Assign a ``component`` to each ``node`` connected to another node by ``edges`` (src, dst: long).

    A component is identified by one of its nodes. Edges are undirected and may contain duplicates.
    """
    parent_dfs = []
    graph = _normalize_edges(edges)
    while edge_count := graph.count():
        # Range partitioning colocates a node's edges, so far more are contracted, but still splits high-degree nodes.
        partitioned = graph.repartitionByRange(
            math.ceil(edge_count / links_per_task), "src", "dst"
        )
        contract = partial(_contract_edges, step=len(parent_dfs))
        local_roots = materialize(
            partitioned.mapInArrow(contract, "node long, root long, priority long")
        )
        parent_df = materialize(
            local_roots.groupBy("node").agg(
                F.min_by("root", "priority").alias("component")
            )
        )
        parent_dfs.append(parent_df)
        remapped = local_roots.filter(F.col("node") != F.col("root")).join(
            parent_df.toDF("node", "src"), "node"
        )
        graph = _normalize_edges(
            lookup(
                remapped,
                {"root": parent_df.toDF("root", "dst")},
                ["node"],
                skewed_like=local_roots,
            )
        )

    labels = parent_dfs.pop() if parent_dfs else graph.toDF("node", "component")
    for parent_df in reversed(parent_dfs):
        resolved = lookup(
            parent_df, {"component": labels.toDF("component", "final")}, ["node"]
        )
        labels = materialize(
            resolved.select("node", F.coalesce("final", "component").alias("component"))
        )
    return labels


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the edges in ascending order, and the smallest node reachable from each."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return nodes, nodes[parent]


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return materialize(ordered.filter(F.col("src") != F.col("dst")).distinct())


def _contract_edges(
    batches: Iterator[pa.RecordBatch], step: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the node with the smallest priority value that is reachable within the partition."""
    edge_batches = list(batches)
    if not edge_batches:
        return
    src, dst = (
        column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns
    )
    nodes = np.union1d(src, dst)
    nodes = nodes[np.argsort(_hash_priorities(nodes, step))]
    hashes, root_hashes = find_local_roots(
        _hash_priorities(src, step), _hash_priorities(dst, step)
    )
    yield pa.record_batch(
        {
            "node": nodes,
            "root": nodes[np.searchsorted(hashes, root_hashes)],
            "priority": root_hashes,
        }
    )


def _hash_priorities(nodes: np.ndarray, step: int) -> np.ndarray:
    """Hash node ids to collision-free priorities using SplitMix64, seeded by ``step``."""
    mixed = nodes.view(np.uint64) + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ mixed >> 31).view(np.int64)
