"""Hash sharding with a fixed number of virtual slots.

Each record is hashed to one of thousands of slots, and a small persisted map assigns each slot to a
shard. Rebalancing writes a new version of the map that reassigns few slots, so only their records
move. Records are processed with built-in functions only; the map is updated from per-slot byte
totals.

Records are hashed by text, so duplicates are colocated in one shard. Only duplicate groups larger
than a whole shard are hashed by id instead. The map lists those groups.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.frames import create_literal_df, row_key, unique_column_name
from ledgerwatch.sources.workspace import path_exists

VIRTUAL_SLOTS = 4096
RECORD_OVERHEAD_BYTES = 16

# Salt buckets per slot for row numbering, so that no task has to sort a whole slot.
_LANES = 16
_MAP_SCHEMA = (
    "version INT, shards INT, shard_of_slot ARRAY<INT>, spread_groups ARRAY<BIGINT>"
)


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping. ``spread_groups`` lists skewed text hashes, sharded by id."""

    version: int
    shards: int
    shard_of_slot: Sequence[int]
    spread_groups: Sequence[int]

    def slot(self, doc_id: Column, text_hash: Column) -> Column:
        """Return the virtual slot of a record."""
        return _virtual_slot(
            doc_id, text_hash, len(self.shard_of_slot), self.spread_groups
        )

    def shard(self, slot: Column) -> Column:
        """Return the shard that a virtual slot is assigned to."""
        return F.get(
            F.from_json(F.lit(str(list(self.shard_of_slot))), "ARRAY<INT>"), slot
        )


@dataclass(frozen=True)
class SlotMapStore:
    """Append-only store of slot map versions, numbered from 1, with one directory per version."""

    spark: SparkSession
    folder: str

    def read(self, version: int | None = None) -> SlotMap | None:
        """Return the given version (the latest by default), or None if it does not exist."""
        path_glob = f"{self.folder}/v*/*.parquet"
        if not path_exists(self.spark, path_glob):
            return None
        all_versions = self.spark.read.schema(_MAP_SCHEMA).parquet(path_glob)
        matching_versions = (
            all_versions
            if version is None
            else all_versions.filter(F.col("version") == version)
        )
        row = matching_versions.orderBy(F.desc("version")).first()
        return SlotMap(**row.asDict()) if row else None

    def write(self, slot_map: SlotMap) -> None:
        """Write a new version. Fails if a concurrent job has already written the same version number."""
        row = (
            slot_map.version,
            slot_map.shards,
            slot_map.shard_of_slot,
            slot_map.spread_groups,
        )
        create_literal_df(self.spark, [row], _MAP_SCHEMA).write.parquet(
            f"{self.folder}/v{slot_map.version}"
        )


def measure_records(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``size`` and ``text_crc32``. Null text counts as 0 bytes.

    Downstream steps read the result several times, so materialize it first.
    """
    content = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    size = F.octet_length(content).cast("long") + RECORD_OVERHEAD_BYTES
    return docs.select(
        *row_key(id_col, text_col),
        size.alias("size"),
        F.crc32(content).alias("text_crc32"),
    )


def rebalance(
    records: DataFrame,
    store: SlotMapStore,
    shards: int,
    num_slots: int = VIRTUAL_SLOTS,
    tolerance: float = 0.01,
) -> SlotMap:
    """Balance ``records`` across ``shards`` by bytes, starting from the store's latest map.

    Slots move until the most and least loaded shards differ by at most ``tolerance`` of the mean, or
    no move helps. A changed map is stored as the next version. ``num_slots`` only applies to the
    first version.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    current_map = store.read() or SlotMap(0, 0, [None] * num_slots, [])
    skewed_hashes = sorted(
        {*current_map.spread_groups, *_find_oversized_groups(records, shards)}
    )
    slot = _virtual_slot(
        F.col("doc_id"),
        F.col("text_hash"),
        len(current_map.shard_of_slot),
        skewed_hashes,
    )
    slot_bytes = dict(records.groupBy(slot).agg(F.sum("size")).collect())
    assignments = _rebalance_slots(
        current_map.shard_of_slot, slot_bytes, shards, tolerance
    )
    if SlotMap(current_map.version, shards, assignments, skewed_hashes) == current_map:
        return current_map
    new_map = SlotMap(current_map.version + 1, shards, assignments, skewed_hashes)
    store.write(new_map)
    return new_map


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each record's ``virtual_slot``, ``shard`` and contiguous, zero-based ``position`` in its shard.

    Duplicate rows and rows with null ids each get their own position. Empty input produces empty output.
    """
    slot = slot_map.slot(F.col("doc_id"), F.col("text_hash"))
    salted = records.withColumns(
        {"virtual_slot": slot, "lane": F.pmod(F.hash("doc_id"), F.lit(_LANES))}
    )
    bucket_cols = ["virtual_slot", "lane"]
    bucket_counts = (
        salted.groupBy(*bucket_cols)
        .count()
        .withColumn("shard", slot_map.shard(F.col("virtual_slot")))
    )
    offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(*bucket_cols)
    ) - F.col("count")
    bucket_offsets = bucket_counts.select(*bucket_cols, "shard", offset.alias("start"))
    ranked = salted.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(*bucket_cols).orderBy("doc_id", "text_hash")
        ),
    )
    # Safe to broadcast: there is one offset per slot and salt bucket, regardless of the record count.
    joined = ranked.join(F.broadcast(bucket_offsets), bucket_cols)
    position = F.col("start") + F.col("rank") - 1
    return joined.select(
        *records.columns, "virtual_slot", "shard", position.alias("position")
    )


def write_shards(
    docs: DataFrame,
    slot_map: SlotMap,
    output_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the documents as Parquet to a new ``output_dir``, partitioned by shard (``shard=N``).

    Large shards are split across tasks. If a ``shard`` column already exists, underscores are added
    to the partition column name to avoid a collision.
    """
    shard_col = unique_column_name(docs, "shard")
    sharded = docs.withColumn(
        shard_col, slot_map.shard(slot_map.slot(F.col(id_col), F.xxhash64(text_col)))
    )
    sharded.hint("rebalance", shard_col).write.partitionBy(shard_col).parquet(
        output_dir
    )


def _virtual_slot(
    doc_id: Column, text_hash: Column, num_slots: int, skewed_hashes: Sequence[int]
) -> Column:
    shard_key = F.when(
        text_hash.isin(list(skewed_hashes)), F.xxhash64(doc_id)
    ).otherwise(text_hash)
    return F.pmod(shard_key, F.lit(num_slots)).cast("int")


def _find_oversized_groups(records: DataFrame, shards: int) -> list[int]:
    """Return the text hashes of duplicate groups with more bytes or rows than an average shard.

    There are fewer than ``2 * shards`` such groups, so they are safe to collect.
    """
    aggregations = [
        F.count("*").alias("rows"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"),
    ]
    totals = records.agg(*aggregations).first()
    duplicate_groups = (
        records.groupBy("text_hash").agg(*aggregations).filter(F.col("rows") > 1)
    )
    is_oversized = (F.col("bytes") * shards > totals["bytes"]) | (
        F.col("rows") * shards > totals["rows"]
    )
    return [
        group["text_hash"] for group in duplicate_groups.filter(is_oversized).collect()
    ]


def _rebalance_slots(
    assignments: Sequence[int | None],
    slot_bytes: Mapping[int, int],
    shards: int,
    tolerance: float,
) -> list[int]:
    """Place unassigned slots, largest first, on the least loaded shard, then move slots to reduce imbalance."""
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    loads = [0] * shards

    def assign_slot(shard: int, size: int, slot: int) -> None:
        insort(slots_by_shard[shard], (size, slot))
        loads[shard] += size

    def try_move_slot(max_gap: float) -> bool:
        least_loaded, *other_shards = sorted(range(shards), key=loads.__getitem__)
        for source in reversed(other_shards):
            gap = loads[source] - loads[least_loaded]
            if gap <= max_gap:
                break
            # Moving a slot half the size of the gap closes it; any slot smaller than the gap reduces it.
            index = bisect_left(slots_by_shard[source], (gap / 2, 0))
            candidates = [
                entry
                for entry in slots_by_shard[source][max(index - 1, 0) : index + 1]
                if 0 < entry[0] < gap
            ]
            if candidates:
                size, slot = min(candidates, key=lambda entry: abs(gap - 2 * entry[0]))
                slots_by_shard[source].remove((size, slot))
                loads[source] -= size
                assign_slot(least_loaded, size, slot)
                return True
        return False

    unassigned = []
    for slot, assigned_shard in enumerate(assignments):
        if assigned_shard is not None and assigned_shard < shards:
            assign_slot(assigned_shard, slot_bytes.get(slot, 0), slot)
        else:
            unassigned.append((slot_bytes.get(slot, 0), slot))
    for size, slot in sorted(unassigned, reverse=True):
        # Assign empty slots round-robin, since future records will fill them evenly.
        assign_slot(loads.index(min(loads)) if size else slot % shards, size, slot)
    while try_move_slot(tolerance * sum(loads) / shards):
        pass
    shard_by_slot = {
        slot: shard for shard in range(shards) for _, slot in slots_by_shard[shard]
    }
    return [shard_by_slot[slot] for slot in range(len(assignments))]
