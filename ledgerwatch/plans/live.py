"""Jobs that run against live systems: an unbounded topic and the audit database.

The streams run until Ctrl-C or a termination signal, or with ``until_idle`` until they have
caught up. ``source`` is ``kafka://servers/topic`` or a folder of records.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch import schemas
from ledgerwatch.operators.serving import ServingLoader
from ledgerwatch.sources.database import AUDIT_TABLES, CATALOG_TABLES, Database
from ledgerwatch.sources.dataset import DataDir, Dataset, open_lake
from ledgerwatch.sources.files import BATCH_BYTES
from ledgerwatch.sources.topics import open_topic
from ledgerwatch.sources.workspace import small_frame
from ledgerwatch.streaming import layers, scoring, statistics, unique_events
from ledgerwatch.streaming.first_copies import UNBOUNDED_STATE, EventMemory
from ledgerwatch.streaming.medallion import GOLD_SECONDS, run_medallion
from ledgerwatch.streaming.runtime import BATCH_SECONDS, running, stop_on_signals

# Lets point lookups on event_id skip row groups that cannot contain the key.
_BLOOM_FILTER_OPTIONS = {"parquet.bloom.filter.enabled#event_id": "true"}


def run_lakehouse(
    spark: SparkSession,
    data_dir: DataDir,
    source: str,
    output_dir: str,
    database_url: str | None = None,
    batch_seconds: float = BATCH_SECONDS,
    gold_seconds: float = GOLD_SECONDS,
    batch_bytes: int = BATCH_BYTES,
    until_idle: bool = False,
) -> DataFrame:
    """Stream a topic through Bronze and Silver into Gold and the serving table; return Gold on exit.

    Loads the database's serving table if ``database_url`` is set, otherwise a copy in the lake.
    """
    data, lake = open_lake(spark, data_dir, output_dir, database_url)
    serving, clients, accounts = (
        data.writable(name, lake)
        for name in ("transacciones_procesadas", "clientes", "cuentas")
    )
    with stop_on_signals() as stop:
        run_medallion(
            open_topic(spark, source),
            lake,
            ServingLoader(serving, clients.read, accounts.read),
            batch_seconds=batch_seconds,
            gold_seconds=gold_seconds,
            batch_bytes=batch_bytes,
            stop=stop,
            until_idle=until_idle,
        )
    return lake.gold.read()


def run_event_streams(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str,
    source: str | None = None,
    model_dir: str | None = None,
    late_hours: float = unique_events.ALLOWED_LATENESS_HOURS,
    dedup_state: EventMemory = UNBOUNDED_STATE,
    batch_seconds: float = BATCH_SECONDS,
    until_idle: bool = False,
) -> DataFrame:
    """Run the alert, deduplicated Silver, verified Gold and optional scoring streams; return the alerts.

    All streams read from Bronze, so the topic is read and decoded only once. Pass ``source``
    unless ``run_lakehouse`` is already writing to Bronze. ``dedup_state`` can limit the
    deduplication window, which bounds the streaming state.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    streams = []
    if source is not None:
        lake.bronze.create_if_absent()
        streams.append(partial(layers.start_bronze, open_topic(spark, source), lake))
    decoded = lake.bronze.read_stream()
    read_clients = partial(data.read, "clientes")
    read_accounts = partial(data.read, "cuentas")
    streams += [
        partial(unique_events.start_alerts, decoded, read_clients, lake, dedup_state),
        partial(
            unique_events.start_unique_silver, decoded, lake, late_hours, dedup_state
        ),
        partial(unique_events.start_verified_gold, decoded, lake, dedup_state),
    ]
    if model_dir is not None:
        streams.append(
            partial(
                scoring.start_scoring,
                decoded,
                model_dir,
                read_clients,
                read_accounts,
                lake,
            )
        )
    _run_streams(streams, batch_seconds, until_idle)
    return unique_events.alerts_table(lake).read()


def run_summary_streams(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str,
    batch_seconds: float = BATCH_SECONDS,
    until_idle: bool = False,
) -> DataFrame:
    """Update the account statistics and dashboard rollup as new files arrive in their source tables."""
    data, lake = open_lake(spark, data_dir, output_dir)
    streams = [
        partial(
            statistics.start_account_statistics,
            data.read_stream("transacciones_procesadas"),
            lake,
        ),
        partial(
            statistics.start_dashboard_rollup,
            data.read_stream("predicciones_modelo"),
            lake,
        ),
    ]
    _run_streams(streams, batch_seconds, until_idle)
    return statistics.dashboard_rollup_table(lake).read()


def snapshot_database(
    spark: SparkSession, data_dir: DataDir, database_url: str, with_catalog: bool = True
) -> DataFrame:
    """Export the database to a new ``data_dir``, so that the other jobs put no load on it.

    Each file covers one time range, which lets monthly jobs skip most files. Tables are read
    sequentially, not in a single transaction. Returns the row count per table.
    """
    data = Dataset(spark, data_dir)
    database = Database(spark, database_url)
    counts = []
    for name in (AUDIT_TABLES | CATALOG_TABLES) if with_catalog else AUDIT_TABLES:
        df = database.table(name).read()
        if name in AUDIT_TABLES:
            df = df.sortWithinPartitions(AUDIT_TABLES[name])
        df.write.options(**_BLOOM_FILTER_OPTIONS).parquet(data.path(name))
        counts.append((name, spark.read.parquet(data.path(name)).count()))
    return small_frame(
        spark, counts, schemas.struct(tabla=schemas.TEXT, filas=schemas.LONG)
    )


def _run_streams(
    streams: Iterable[Callable[..., StreamingQuery]],
    batch_seconds: float,
    until_idle: bool,
) -> None:
    query_factories = [partial(stream, interval=batch_seconds) for stream in streams]
    with stop_on_signals() as stop, running(query_factories, stop, until_idle):
        stop.wait()
