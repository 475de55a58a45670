import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException

from ledgerwatch.llm.queries import shard_manifest
from ledgerwatch.llm.sharding import (
    SlotMapStore,
    measure_records,
    assign_shards,
    rebalance,
    write_shards,
)
from tests.llm.corpora import index_by_id, documents, create_documents_df


@pytest.fixture
def store(spark, tmp_path):
    return SlotMapStore(spark, str(tmp_path / "map"))


def validate_and_measure_shards(rows, position_col="position"):
    """Return each shard's size in bytes, asserting that its positions are contiguous."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row[position_col] for row in shard_rows) == list(
            range(len(shard_rows))
        )
    return [sum(row.size for row in shards[shard]) for shard in range(len(shards))]


def test_manifest_balances_bytes_and_colocates_duplicates(
    spark, data_dir, stored_texts
):
    manifest = index_by_id(shard_manifest(spark, data_dir))
    shards_by_text = defaultdict(set)
    for doc_id, text in stored_texts.items():
        row = manifest[doc_id]
        assert row[1:4] == (len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes")
        shards_by_text[text].add(row.shard)
    shard_sizes = validate_and_measure_shards(manifest.values(), "slot")
    assert len(shard_sizes) == 40 and max(shard_sizes) < 1.02 * min(shard_sizes)
    text_counts = Counter(stored_texts.values())
    assert all(
        len(shards) == 1
        for text, shards in shards_by_text.items()
        if text_counts[text] == 2
    )


def test_spreads_hot_key_across_shards(spark, store):
    records = measure_records(
        documents(
            spark, ["hot text" if i % 3 == 0 else f"text {i}" for i in range(3000)]
        )
    )
    slot_map = rebalance(records, store, shards=10)
    shard_sizes = validate_and_measure_shards(
        assign_shards(records, slot_map).collect()
    )
    assert len(slot_map.spread_groups) == 1 and max(shard_sizes) < 1.02 * min(
        shard_sizes
    )


def test_rebalance_limits_data_movement_and_retains_all_versions(spark, store):
    records = measure_records(
        documents(spark, ["x" * (i % 97) + str(i) for i in range(8000)])
    )
    initial_map = rebalance(records, store, shards=10)
    assert rebalance(records, store, shards=10) == initial_map
    expanded_map = rebalance(records, store, shards=11)
    before = index_by_id(assign_shards(records, initial_map))
    after = index_by_id(assign_shards(records, expanded_map))
    shard_sizes = validate_and_measure_shards(after.values())
    assert len(shard_sizes) == 11 and max(shard_sizes) < 1.02 * min(shard_sizes)
    assert (
        sum(
            row.size
            for doc_id, row in after.items()
            if row.shard != before[doc_id].shard
        )
        < 1.05 * sum(shard_sizes) / 11
    )
    reduced_map = rebalance(records, store, shards=3)
    assert set(reduced_map.shard_of_slot) == {0, 1, 2}
    assert [store.read(1), store.read(2), store.read(), store.read(4)] == [
        initial_map,
        expanded_map,
        reduced_map,
        None,
    ]
    with pytest.raises(AnalysisException):
        store.write(expanded_map)


def test_handles_nulls_duplicates_and_empty_input(spark, store, no_docs):
    empty_df = measure_records(no_docs)
    assert assign_shards(empty_df, rebalance(empty_df, store, shards=1)).count() == 0
    records = measure_records(
        create_documents_df(spark, [(None, None), (None, None), (1, "é"), (1, "é")])
    )
    assignments = assign_shards(records, rebalance(records, store, shards=1)).collect()
    assert validate_and_measure_shards(assignments) == [16 + 16 + 18 + 18]
    assert {row.text_crc32 for row in assignments} == {0, zlib.crc32("é".encode())}


def test_written_shards_match_slot_map(spark, store, odd_docs, tmp_path):
    records = measure_records(odd_docs)
    slot_map = rebalance(records, store, shards=3)
    write_shards(odd_docs, slot_map, str(tmp_path / "shards"))
    written = index_by_id(spark.read.parquet(str(tmp_path / "shards")))
    assignments = index_by_id(assign_shards(records, slot_map))
    assert written == {
        doc_id: (*row, assignments[doc_id].shard)
        for doc_id, row in index_by_id(odd_docs).items()
    }
