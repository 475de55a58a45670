"""Tests for small-file compaction in the Bronze and Silver layers."""

from datetime import datetime

import pytest

from ledgerwatch import schemas
from ledgerwatch.plans.lakehouse import compact_lake, compaction_drill
from ledgerwatch.sources import layer_table
from ledgerwatch.sources.tables import Lake
from ledgerwatch.sources.topics import FolderTopic
from ledgerwatch.streaming.layers import ingest_available_messages
from tests.support import (
    assert_same_rows,
    list_data_files,
    event,
    create_df,
    messages,
    collect_rows,
    run_reference_sql,
)


def test_compaction_drill_stores_each_record_once_in_fewer_files(spark, small_dir):
    compact_at = datetime(2025, 10, 1)
    rows = collect_rows(compaction_drill(spark, small_dir, compact_at))
    columns = [
        "kafka_partition",
        "kafka_offset",
        "kafka_timestamp",
        "event_id",
        "monto",
        "hash_evento",
    ]
    for layer, statement_name in (
        ("BRONZE", "bronze_ingest_stream"),
        ("SILVER", "silver_rows"),
    ):
        layer_rows = [row for row in rows if row["capa"] == layer]
        actual_and_expected = (layer_rows, run_reference_sql(small_dir, statement_name))
        assert_same_rows(
            *(
                [{name: row[name] for name in columns} for row in result]
                for result in actual_and_expected
            )
        )
        assert all(row["archivo"] for row in layer_rows)
        assert all(
            bool(row["archivo_antes"]) == (row["kafka_timestamp"] < compact_at)
            for row in layer_rows
        )
        pre_compaction_rows = [row for row in layer_rows if row["archivo_antes"]]
        assert len({row["archivo"] for row in pre_compaction_rows}) < len(
            {row["archivo_antes"] for row in pre_compaction_rows}
        )


def test_compaction_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    lake = Lake(spark, str(tmp_path / "a lake ñ"))

    def ingest(offset):
        records = messages(
            event(f"e{offset}"), event("timeless", timestamp="?"), first_offset=offset
        )
        topic.records.append(create_df(spark, records, schemas.MESSAGES).coalesce(1))
        ingest_available_messages(topic, lake)

    def compact(**options):
        return compact_lake(spark, str(tmp_path), lake.root, **options).collect()

    noop_result = [("BRONZE", 0, 0), ("SILVER", 0, 0)]
    assert compact() == noop_result
    ingest(0)
    ingest(2)
    rows_before = [collect_rows(table.read()) for table in (lake.bronze, lake.silver)]
    assert compact(target_bytes=100) == noop_result

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(layer_table, "small_frame", lambda *_: 1 / 0)
        lake.bronze.compact()
    assert_same_rows(lake.bronze.read(), rows_before[0])

    assert compact() == [("BRONZE", 2, 1), ("SILVER", 4, 2)]
    for table, rows in zip((lake.bronze, lake.silver), rows_before):
        assert_same_rows(table.read(), rows)
    files = list_data_files(lake.root)
    assert compact() == noop_result
    assert list_data_files(lake.root) == files

    ingest(4)
    assert compact() == [("BRONZE", 2, 1), ("SILVER", 4, 2)]
    assert sorted(row.kafka_offset for row in lake.silver.read().collect()) == list(
        range(6)
    )
