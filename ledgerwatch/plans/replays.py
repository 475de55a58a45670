"""Streaming jobs replayed over historical data.

Each job feeds a source table to its stream in ``deliveries`` consecutive time ranges,
stopping and resuming the stream in between. Use these jobs to backfill a new stream
before it goes live. Rerunning a job with the same ``output_dir`` resumes it and
ingests every unprocessed row, regardless of its timestamp.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.operators.events import decode_messages
from ledgerwatch.sources.dataset import DataDir, Dataset, open_lake
from ledgerwatch.sources.tables import Lake
from ledgerwatch.streaming import statistics, unique_events
from ledgerwatch.streaming.replay import replay
from ledgerwatch.streaming.runtime import await_termination

DELIVERIES = 3

# Unique key and arrival timestamp column for each table.
_ARRIVALS = {
    "mensajes": (schemas.RECORD_KEY, "kafka_timestamp"),
    "transacciones_procesadas": (["event_id"], "procesado_en"),
    "predicciones_modelo": (["id"], "timestamp_prediccion"),
}


def silver_dedup_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    late_hours: float = unique_events.ALLOWED_LATENESS_HOURS,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Deduplicate events to their first on-time message and route valid late messages to a side table.

    A message is on time if it arrived at most ``late_hours`` after its own event time. Writes
    ``silver_unico`` and ``silver_tardio``.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    for messages in _replay_table(data, "mensajes", lake, "silver_unico", deliveries):
        await_termination(
            unique_events.start_unique_silver(
                decode_messages(messages), lake, late_hours, interval=None
            )
        )
    return (
        unique_events.deduplicated_silver_table(lake)
        .read()
        .select(*schemas.EVENT.names, "ts", *schemas.RECORD_KEY)
    )


def gold_incremental_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Update Gold from verified, deduplicated events, refreshing only the months each batch affects.

    Each event is counted once, even if it arrives late or more than once. Writes ``gold_verificado``.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    for messages in _replay_table(
        data, "mensajes", lake, "gold_verificado", deliveries
    ):
        await_termination(
            unique_events.start_verified_gold(
                decode_messages(messages), lake, interval=None
            )
        )
    return unique_events.verified_gold_table(lake).read().drop("generado_en")


def regulatory_alerts_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Emit each regulatory alert once, when its event arrives rather than at month end.

    Only an event's first valid message is evaluated, using the client's status at processing time.
    Writes ``alertas``.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    for messages in _replay_table(data, "mensajes", lake, "alertas", deliveries):
        decoded = decode_messages(messages)
        await_termination(
            unique_events.start_alerts(
                decoded, lambda: data.clients, lake, interval=None
            )
        )
    return unique_events.alerts_table(lake).read()


def account_statistics_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Upsert per-account statistics as transactions are loaded.

    Read the result with :func:`ledgerwatch.streaming.statistics.account_statistics_table`.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    for transactions in _replay_table(
        data, "transacciones_procesadas", lake, "estadisticas_cuentas", deliveries
    ):
        await_termination(
            statistics.start_account_statistics(transactions, lake, interval=None)
        )
    return statistics.account_statistics_table(lake).read()


def dashboard_refresh_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Maintain the prediction dashboard rollup so its panels avoid a full scan of the predictions table.

    Writes one row per day and risk band to ``resumen_predicciones``.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    for predictions in _replay_table(
        data, "predicciones_modelo", lake, "resumen_predicciones", deliveries
    ):
        await_termination(
            statistics.start_dashboard_rollup(predictions, lake, interval=None)
        )
    rollup = statistics.dashboard_rollup_table(lake).read()
    return rollup.withColumn(
        "suma_prob_sospechosas", F.col("suma_prob_sospechosas").cast("double")
    )


def _replay_table(
    data: Dataset, name: str, lake: Lake, stream_name: str, deliveries: int
) -> Iterator[DataFrame]:
    """Replay table ``name`` as the input of ``stream_name``, yielding the stream after each delivery."""
    staging_table = lake.batch_table(
        f"entrada/{stream_name}", schemas.SOURCE_TABLES[name]
    )
    return replay(data.read(name), *_ARRIVALS[name], staging_table, deliveries)
