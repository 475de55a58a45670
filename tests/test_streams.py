"""The stateful streams give the same tables whatever their batches, restarts and repeats."""

from datetime import timedelta
from pathlib import Path

import pytest

from ledgerwatch import schemas
from ledgerwatch.operators.events import decode_messages
from ledgerwatch.plans import live, replays
from ledgerwatch.session import SHUFFLE_PARTITIONS, with_settings
from ledgerwatch.sources.tables import UpsertTable
from ledgerwatch.sources.topics import FolderTopic
from ledgerwatch.streaming import runtime, statistics, unique_events
from ledgerwatch.streaming.first_copies import EventMemory
from ledgerwatch.streaming.runtime import (
    CLUSTER_DEFAULTS,
    LOCAL_DEFAULTS,
    await_termination,
)
from tests.support import (
    NOON,
    assert_same_rows,
    list_data_files,
    event,
    delete_last_commit,
    create_df,
    collect_by_key,
    messages,
    prediction,
    run_reference_sql,
    transaction,
    write_dataset,
)

# Each job with the name under which its stream keeps its progress.
STREAMS = {
    replays.silver_dedup_stream: "silver_unico",
    replays.gold_incremental_stream: "gold_verificado",
    replays.regulatory_alerts_stream: "alertas",
    replays.account_statistics_stream: "estadisticas_cuentas",
    replays.dashboard_refresh_stream: "resumen_predicciones",
}


@pytest.mark.parametrize("job", STREAMS, ids=STREAMS.values())
def test_other_batches_and_a_repeated_one_change_nothing(spark, odd_dir, lake, job):
    settings = spark.conf.getAll
    job(spark, odd_dir, lake.root, deliveries=5)
    delete_last_commit(lake, STREAMS[job])
    assert_same_rows(
        job(spark, odd_dir, lake.root), run_reference_sql(odd_dir, job.__name__)
    )
    assert spark.conf.getAll == settings
    assert settings.keys().isdisjoint(CLUSTER_DEFAULTS | LOCAL_DEFAULTS)


@pytest.mark.parametrize("job", STREAMS, ids=STREAMS.values())
def test_a_resumed_stream_takes_in_tied_and_earlier_rows(spark, tmp_path, lake, job):
    def tables(arrivals):
        sent = messages(*(event(f"e{n}", monto=3e7) for n in range(len(arrivals))))
        return {
            "mensajes": [
                {**record, "kafka_timestamp": at} for record, at in zip(sent, arrivals)
            ],
            "transacciones_procesadas": [
                transaction(f"e{n}", procesado_en=at) for n, at in enumerate(arrivals)
            ],
            "predicciones_modelo": [
                prediction(n, at=at) for n, at in enumerate(arrivals)
            ],
        }

    job(spark, write_dataset(tmp_path / "first", **tables([NOON])), lake.root)
    grown = write_dataset(
        tmp_path / "grown", **tables([NOON, NOON, NOON - timedelta(hours=1)])
    )
    assert_same_rows(
        job(spark, grown, lake.root, deliveries=1),
        run_reference_sql(grown, job.__name__),
    )


def test_a_cluster_keeps_event_counters_in_rocksdb(spark, odd_dir, lake, monkeypatch):
    monkeypatch.setattr(runtime, "is_local", lambda _: False)
    with with_settings(spark, {SHUFFLE_PARTITIONS: "2"}):
        unique = replays.silver_dedup_stream(spark, odd_dir, lake.root)
    assert_same_rows(unique, run_reference_sql(odd_dir, "silver_dedup_stream"))
    assert any(Path(lake.progress("silver_unico")).rglob("*.changelog"))


def test_late_messages_are_set_aside_and_early_ones_harm_nobody(spark, tmp_path, lake):
    sent = [
        event("ahead", timestamp="2030-01-01"),
        event("late", timestamp="2025-03-10T10:00:00"),
        event("timeless", timestamp="yesterday"),
        event("prompt", timestamp="2025-03-10T11:00:03"),
    ]
    folder = write_dataset(tmp_path / "data", mensajes=messages(*sent))
    kept = replays.silver_dedup_stream(spark, folder, lake.root, late_hours=1)
    assert collect_by_key(kept, "event_id").keys() == {"ahead", "prompt"}
    assert collect_by_key(
        unique_events.late_events_table(lake).read(), "event_id"
    ).keys() == {"late", "timeless"}


def test_a_limited_memory_drops_close_copies_and_frees_its_state(spark, lake):
    topic = FolderTopic(spark, lake.path("topic"))
    arrivals = [
        [("a", 59), ("a", 59), ("b", 59)],
        [("a", 118), ("c", 118)],
        [("b", 6000)],
    ]
    for batch in arrivals:
        records = [
            {
                **messages(event(name))[0],
                "kafka_timestamp": NOON + timedelta(minutes=minutes),
            }
            for name, minutes in batch
        ]
        topic.records.append(create_df(spark, records, schemas.MESSAGES))
        decoded = decode_messages(topic.read_stream())
        query = unique_events.start_unique_silver(
            decoded, lake, memory=EventMemory(hours=1), interval=None
        )
        await_termination(query)
    assert sorted(
        row.event_id
        for row in unique_events.deduplicated_silver_table(lake).read().collect()
    ) == list("abbc")
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_gold_rewrites_only_the_months_with_new_events(spark, tmp_path, lake):
    sent = [event("a", timestamp="2025-01-01"), event("b")]

    def totals(name, events):
        folder = write_dataset(tmp_path / name, mensajes=messages(*events))
        gold = replays.gold_incremental_stream(spark, folder, lake.root, deliveries=1)
        return sorted(gold.select("periodo", "total_monto").collect())

    assert totals("first", sent) == [("2025-01", 100), ("2025-03", 100)]
    january = f"{unique_events.verified_gold_table(lake).path}/periodo=2025-01"
    files = list_data_files(january)
    assert totals("grown", [*sent, sent[0], event("c", monto=5.0)]) == [
        ("2025-01", 100),
        ("2025-03", 105),
    ]
    assert files
    assert list_data_files(january) == files


def test_upserts_hold_across_snapshots_and_repeats(spark, lake):
    schema = schemas.struct(key=schemas.TEXT, value=schemas.INT)
    table = UpsertTable(
        lake.batch_table("latest", schema).table, "key", snapshot_every=2
    )
    expected = {}
    for batch_id, keys in [
        (0, "ab"),
        (1, "bc"),
        (2, ""),
        (2, ""),
        (3, "a"),
        (4, "d"),
        (4, "d"),
    ]:
        table.upsert(
            create_df(spark, [{"key": key, "value": batch_id} for key in keys], schema),
            batch_id,
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert sorted(table.read().collect()) == sorted(expected.items())


def test_the_live_streams_share_one_lake(spark, odd_dir, lake):
    source = f"{odd_dir}/mensajes.*"
    alerts = live.run_event_streams(
        spark, odd_dir, lake.root, source, batch_seconds=0.1, until_idle=True
    )
    rollup = live.run_summary_streams(
        spark, odd_dir, lake.root, batch_seconds=0.1, until_idle=True
    )
    gold = unique_events.verified_gold_table(lake).read().drop("generado_en")
    accounts = statistics.account_statistics_table(lake).read()
    assert_same_rows(alerts, run_reference_sql(odd_dir, "regulatory_alerts_stream"))
    assert_same_rows(gold, run_reference_sql(odd_dir, "gold_incremental_stream"))
    assert_same_rows(accounts, run_reference_sql(odd_dir, "account_statistics_stream"))
    assert rollup.count() == len(run_reference_sql(odd_dir, "dashboard_refresh_stream"))
