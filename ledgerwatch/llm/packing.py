"""Best-fit packing of documents into training sequences, using an island-model grouping genetic algorithm.

Pieces are ranked by length and assigned to islands round-robin. This bounds the size of each
island even when lengths are skewed, and makes the n-th piece about the same length on every
island. A good packing for one island is therefore a good starting point for the next: after each
epoch, elites migrate in a ring topology. Only lengths and row ids are shuffled to the islands.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerwatch.llm.frames import unique_column_name
from ledgerwatch.llm.grouping_genetic import Island, Packing
from ledgerwatch.llm.text import text_or_empty
from ledgerwatch.llm.tokenization import (
    ID_TYPE,
    broadcast_tokenizer,
    split_batches,
    get_worker_encoder,
)
from ledgerwatch.operators.ordering import with_position
from ledgerwatch.session import SHUFFLE_PARTITIONS
from ledgerwatch.sources.workspace import materialize

SEQUENCE_TOKENS = 2048

# An island's state row holds its pieces and population. A migrant row holds one packing and no pieces.
_ISLAND_SCHEMA = pa.schema(
    {
        "island": pa.int64(),
        "rows": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int32()),
        "population": pa.list_(pa.list_(pa.int32())),
    }
)
_PLACEMENT_SCHEMA = pa.schema(
    {"row": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}
)


@dataclass(frozen=True)
class EvolutionSettings:
    """Search budget for the genetic algorithm. An island stops early once its bin count is provably optimal."""

    island_pieces: int = 4096
    population: int = 6
    children_per_epoch: int = 80
    epochs: int = 3
    seed: int = 0


def tokenize_and_split(
    docs_df: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids``, as little-endian unsigned 32-bit integers. Only a document's last piece can be short.

    Null or empty text produces one piece containing only ``eos_token_id``. Duplicate rows and null
    ids are processed like any other row. Empty input produces empty output.
    """
    texts_df = docs_df.select(
        F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    tokenizer = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            token_ids, doc_offsets = get_worker_encoder(tokenizer).encode_texts(
                batch["text"]
            )
            token_ids = np.insert(token_ids, doc_offsets[1:], eos_token_id)
            doc_offsets = doc_offsets + np.arange(len(doc_offsets))
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            row_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = (
                np.arange(len(row_idx))
                - (np.cumsum(piece_counts) - piece_counts)[row_idx]
            )
            piece_offsets = np.append(
                doc_offsets[row_idx] + piece_idx * capacity, len(token_ids)
            )
            buffers = [
                None,
                pa.py_buffer(piece_offsets * ID_TYPE.itemsize),
                pa.py_buffer(token_ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(row_idx), buffers
                    ).cast(pa.binary()),
                }
            )

    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    return texts_df.mapInArrow(
        tokenize_partition,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    settings: EvolutionSettings = EvolutionSettings(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence. Pieces are contiguous from offset 0.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Existing ``sequence_id`` and
    ``offset`` columns are replaced, and all others are preserved. Ties in length are broken by id and
    piece, so the result does not depend on partitioning. Duplicate rows are each packed.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    row_id_col = unique_column_name(pieces_df, "row")
    staged_df = materialize(
        pieces_df.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    length = F.col("length")
    num_pieces, num_full, num_short = staged_df.agg(
        F.count("*"),
        F.count_if(length == capacity),
        F.count_if(length.between(1, capacity - 1)),
    ).first()
    if num_full + num_short < num_pieces:
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")

    lengths_df = staged_df.select(
        F.col(row_id_col).alias("row"), "doc_id", "piece", length.cast("int")
    )
    ranked_df = with_position(
        lengths_df, [F.desc("length"), "doc_id", "piece", "row"], name="rank"
    )
    placements_df = ranked_df.where(length == capacity).select(
        "row", F.col("rank") - 1, F.lit(0).cast("long")
    )
    if num_short:
        short_pieces_df = ranked_df.where(length < capacity).withColumn(
            "rank", F.col("rank") - 1 - num_full
        )
        packed_df = _run_island_search(
            short_pieces_df,
            math.ceil(num_short / settings.island_pieces),
            capacity,
            settings,
        )
        placements_df = placements_df.union(
            packed_df.withColumn("sequence_id", F.col("sequence_id") + num_full)
        )
    # Use a shuffle hash join to avoid sorting the rows that carry token ids.
    return staged_df.join(
        placements_df.toDF(row_id_col, "sequence_id", "offset").hint("shuffle_hash"),
        row_id_col,
    ).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    assembled_df = sequences_df.select(
        "sequence_id", token_ids, "pieces.doc_id", "pieces.length"
    )
    return assembled_df.toDF("sequence_id", "ids", "doc_ids", "lengths")


def _run_island_search(
    ranked_df: DataFrame, num_islands: int, capacity: int, settings: EvolutionSettings
) -> DataFrame:
    """Run the genetic search. Seeds are derived from the island and epoch, so task retries are deterministic."""
    num_partitions = min(
        num_islands, int(ranked_df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    )
    assigned_df = ranked_df.withColumn(
        "island", F.col("rank") % num_islands
    ).repartition(num_partitions, "island")
    island_pieces_df = assigned_df.groupBy("island").agg(
        F.sort_array(F.collect_list(F.struct("rank", "row", "length"))).alias("all")
    )
    state_df = island_pieces_df.select(
        "island", "all.row", "all.length", F.array().cast("array<array<int>>")
    ).toDF(*_ISLAND_SCHEMA.names)

    def run_epoch(prev_state_df: DataFrame, epoch: int) -> DataFrame:
        is_last_epoch = epoch == settings.epochs - 1

        def evolve_island(group: pa.Table) -> pa.Table:
            island_state, *migrants = sorted(
                group.to_pylist(), key=lambda row: row["rows"] is None
            )
            island = Island(
                island_state["lengths"],
                capacity,
                seed=f"{settings.seed}/{island_state['island']}/{epoch}",
            )
            population = [
                island.decode(chromosome)
                for row in (island_state, *migrants)
                for chromosome in row["population"]
            ]
            population = island.evolve(
                population or island.founders(settings.population),
                settings.population,
                settings.children_per_epoch,
            )
            if is_last_epoch:
                return _build_placements(population[0], island_state, num_islands)
            chromosomes = [island.encode(packing) for packing in population]
            elite_row = {
                "island": (island_state["island"] + 1) % num_islands,
                "population": chromosomes[:1],
            }
            return pa.Table.from_pylist(
                [{**island_state, "population": chromosomes}, elite_row], _ISLAND_SCHEMA
            )

        schema = from_arrow_schema(
            _PLACEMENT_SCHEMA if is_last_epoch else _ISLAND_SCHEMA
        )
        evolved_df = prev_state_df.groupBy("island").applyInArrow(evolve_island, schema)
        # Rows are small but expensive to process, so repartition explicitly to stop AQE coalescing by size.
        return (
            evolved_df
            if is_last_epoch
            else evolved_df.repartition(num_partitions, "island")
        )

    for epoch in range(settings.epochs):
        state_df = run_epoch(state_df, epoch)
    return state_df


def _build_placements(
    packing: Packing, island_state: dict, num_islands: int
) -> pa.Table:
    placements = []
    for bin_idx, (_, pieces) in enumerate(packing):
        sequence_id = bin_idx * num_islands + island_state["island"]
        offset = 0
        for piece_idx in sorted(pieces):
            placements.append(
                {
                    "row": island_state["rows"][piece_idx],
                    "sequence_id": sequence_id,
                    "offset": offset,
                }
            )
            offset += island_state["lengths"][piece_idx]
    return pa.Table.from_pylist(placements, _PLACEMENT_SCHEMA)
