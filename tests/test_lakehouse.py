"""Tests for the Bronze, Silver and Gold layers and the serving table, including restarts and failure recovery."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from ledgerwatch import schemas
from ledgerwatch.functions.times import utc_now
from ledgerwatch.operators.serving import ServingLoader
from ledgerwatch.plans import lakehouse, live
from ledgerwatch.sources.dataset import Dataset
from ledgerwatch.sources.topics import FolderTopic
from ledgerwatch.streaming import layers
from ledgerwatch.streaming.medallion import run_medallion, rejected_events_table
from tests.support import (
    NOON,
    assert_same_rows,
    list_data_files,
    event,
    delete_last_commit,
    create_df,
    collect_by_key,
    messages,
    collect_rows,
    run_reference_sql,
    transaction,
    write_dataset,
)

parametrize_datasets = pytest.mark.parametrize(
    "dataset", ["data_dir", "odd_dir", "empty_dir"]
)


@pytest.fixture
def topic(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    topic.records.create_if_absent()
    return topic


def _publish_messages(topic, *values):
    records = messages(*values, first_offset=topic.read().count())
    topic.records.append(create_df(topic.spark, records, schemas.MESSAGES).coalesce(1))


class _FailOnceAfterWriteTable:
    """Serving table wrapper whose first append writes its rows and then raises ConnectionError."""

    def __init__(self, table):
        self.table = table
        self.read = table.read
        self.loads = 0

    def append(self, df):
        self.table.append(df)
        self.loads += 1
        if self.loads == 1:
            raise ConnectionError("made up for the test")


@parametrize_datasets
def test_silver_contains_all_valid_messages(request, spark, dataset):
    folder = request.getfixturevalue(dataset)
    start_time = utc_now()
    silver_df = lakehouse.silver_validate_stream(spark, folder)
    assert_same_rows(
        silver_df.drop("procesado_en"), run_reference_sql(folder, "silver_rows")
    )
    assert all(
        start_time <= row.procesado_en <= utc_now() for row in silver_df.collect()
    )


@pytest.mark.parametrize(
    ("dataset", "stop_at"),
    [("data_dir", datetime(2025, 10, 1)), ("odd_dir", NOON + timedelta(seconds=1))],
)
def test_restart_writes_each_record_exactly_once(request, spark, dataset, stop_at):
    folder = request.getfixturevalue(dataset)
    records = run_reference_sql(folder, "typed_messages")
    expected = []
    for run, cutoff in enumerate([stop_at, datetime.max, datetime.max], start=1):
        for partition in sorted({row["kafka_partition"] for row in records}):
            ingested = [
                r
                for r in records
                if r["kafka_partition"] == partition and r["kafka_timestamp"] < cutoff
            ]
            max_offset = max((row["kafka_offset"] for row in ingested), default=None)
            expected.append(
                (
                    run,
                    partition,
                    len(ingested),
                    sum(row["is_valid"] for row in ingested),
                    max_offset,
                )
            )
    assert sorted(lakehouse.restart_drill(spark, folder, stop_at).collect()) == expected


def test_bronze_ingests_multi_file_archive(spark, odd_dir, tmp_path):
    multi_file_dataset = Dataset(spark, str(tmp_path))
    Dataset(spark, odd_dir).messages.repartition(3).write.parquet(
        multi_file_dataset.path("mensajes")
    )
    bronze_df = lakehouse.bronze_ingest_stream(spark, multi_file_dataset.folder)
    assert_same_rows(bronze_df, run_reference_sql(odd_dir, "bronze_ingest_stream"))


def test_layers_start_empty_and_batch_replay_is_idempotent(spark, topic, lake):
    layers.ingest_available_messages(topic, lake)
    assert lake.bronze.exists()
    assert lake.bronze.read().isEmpty()
    _publish_messages(topic, event("e1"), "not json")
    layers.ingest_available_messages(topic, lake)
    initial_files = list_data_files(lake.root)
    for stream in ("bronze", "silver"):
        delete_last_commit(lake, stream)
    _publish_messages(topic, event("e2"))
    layers.ingest_available_messages(topic, lake)
    assert sorted(collect_by_key(lake.bronze.read(), "kafka_offset")) == [0, 1, 2]
    assert sorted(collect_by_key(lake.silver.read(), "event_id")) == ["e1", "e2"]
    assert initial_files < list_data_files(lake.root)


def test_every_message_is_routed_to_silver_or_quarantine(spark, odd_dir, lake):
    quarantine_df = lakehouse.silver_quarantine(spark, odd_dir, lake.root)
    silver_df = spark.read.parquet(lake.path("silver_valido"))
    combined_df = silver_df.select(*schemas.RECORD_KEY).union(
        quarantine_df.select(*schemas.RECORD_KEY)
    )
    assert_same_rows(
        combined_df, Dataset(spark, odd_dir).messages.select(*schemas.RECORD_KEY)
    )


def test_strict_silver_records_rejection_reasons(spark, odd_dir, lake):
    lakehouse.silver_verified(spark, odd_dir, lake.root)
    quarantined = collect_rows(spark.read.parquet(lake.path("cuarentena_estricta")))
    reasons = {
        row["event_id"]: row["motivos"] for row in quarantined if row["kafka_value"]
    }
    assert reasons["damaged-first"] == "HASH_ALTERADO"
    assert reasons["no-hash"] == "SIN_HASH"
    assert reasons["time-2025-02-30"] == "TIMESTAMP_ILEGIBLE"


def test_serving_load_is_idempotent_and_records_rejection_reasons(spark, odd_dir, lake):
    lakehouse.serving_load(spark, odd_dir, lake.root)
    assert_same_rows(
        lakehouse.serving_load(spark, odd_dir, lake.root),
        run_reference_sql(odd_dir, "serving_load"),
    )
    rejected = collect_by_key(
        spark.read.parquet(lake.path("carga_apartadas")), "event_id"
    )
    assert rejected["twice"]["motivos"] == "CLIENTE_DESCONOCIDO"
    assert (
        rejected["amount-0.004"]["motivos"]
        == rejected["amount-2.5e+16"]["motivos"]
        == "MONTO_FUERA_DE_RANGO"
    )


def test_restatement_rewrites_only_months_with_new_events(spark, tmp_path, lake):
    ledger = [transaction("e1"), transaction("e2", ts=datetime(2025, 1, 5))]
    published = [event("e1"), event("late", timestamp="2025-01-06")]

    def restate(name, events):
        folder = write_dataset(
            tmp_path / name, transacciones_procesadas=ledger, mensajes=messages(*events)
        )
        totals_df = lakehouse.gold_late_restatement(spark, folder, lake.root)
        totals = sorted(
            totals_df.select("periodo", "total_transacciones", "cambio").collect()
        )
        return totals, list_data_files(lake.path("gold_corregido"))

    initial_totals, initial_files = restate("first", published)
    assert initial_totals == [("2025-01", 2, "CORREGIDO"), ("2025-03", 1, "SIN_CAMBIO")]
    assert restate("again", published) == (initial_totals, initial_files)
    updated_totals, updated_files = restate(
        "later", [*published, event("new", timestamp="2025-05-01")]
    )
    assert updated_totals == [*initial_totals, ("2025-05", 1, "NUEVO")]
    assert initial_files < updated_files


def test_restatement_includes_events_loaded_since_last_run(spark, tmp_path, lake):
    def restate(name, loaded, sent):
        tables = {
            "transacciones_procesadas": list(map(transaction, loaded)),
            "mensajes": messages(*map(event, sent)),
        }
        totals_df = lakehouse.gold_late_restatement(
            spark, write_dataset(tmp_path / name, **tables), lake.root
        )
        return totals_df.select(
            "total_transacciones", "total_monto", "agregadas", "cambio"
        ).collect()

    assert restate("first", loaded="a", sent="b") == [(2, 200, 1, "CORREGIDO")]
    assert restate("later", loaded="abc", sent="bc") == [(3, 300, 0, "SIN_CAMBIO")]


def test_failed_gold_cycle_recovers_without_stopping_streams(
    spark, odd_dir, topic, lake
):
    dataset, stop = Dataset(spark, odd_dir), Event()
    serving_table = _FailOnceAfterWriteTable(
        lake.table("serving", schemas.TRANSACTIONS)
    )
    loader = ServingLoader(
        serving_table, lambda: dataset.clients, lambda: dataset.accounts
    )
    _publish_messages(topic, event("a"), event("a"), event("b", cuenta_id="unknown"))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            run_medallion,
            topic,
            lake,
            loader,
            batch_seconds=0.2,
            gold_seconds=0.2,
            stop=stop,
        )
        deadline = time.monotonic() + 180
        while (
            serving_table.loads < 2
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        loads_before_stop = serving_table.loads
        stop.set()
        future.result()
    assert loads_before_stop >= 2
    assert list(collect_by_key(serving_table.read(), "event_id")) == ["a"]
    assert list(collect_by_key(rejected_events_table(lake).read(), "event_id")) == ["b"]
    assert lake.gold.read().select("total_transacciones", "total_monto").collect() == [
        (3, 300)
    ]
    assert not spark.streams.active


def test_lakehouse_resumes_from_checkpoint(spark, odd_dir, topic, lake):
    def run_pipeline():
        gold_df = live.run_lakehouse(
            spark, odd_dir, topic.path, lake.root, batch_seconds=0.1, until_idle=True
        )
        return sorted(gold_df.select("periodo", "total_transacciones").collect())

    _publish_messages(topic, event("a"))
    assert run_pipeline() == [("2025-03", 1)]
    _publish_messages(topic, event("a", monto=5.0), event("b", timestamp="2025-04-01"))
    assert run_pipeline() == [("2025-03", 2), ("2025-04", 1)]
    appended_df = (
        Dataset(spark, odd_dir).copy_in(lake, "transacciones_procesadas").added.read()
    )
    assert sorted(appended_df.select("event_id", "monto").collect()) == [
        ("a", 100),
        ("b", 100),
    ]


def test_job_fails_fast_on_stream_failure(spark, odd_dir, tmp_path, lake):
    source = tmp_path / "broken"
    source.mkdir()
    (source / "part-0.parquet").write_text("made up for the test, and not Parquet")
    with pytest.raises(StreamingQueryException):
        live.run_lakehouse(spark, odd_dir, str(source), lake.root, gold_seconds=3600)
    assert not spark.streams.active
