"""Incremental updates of the Bronze, Silver and Gold layers, each from its upstream source."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch import schemas
from ledgerwatch.functions.times import processing_time
from ledgerwatch.operators.events import decode_messages
from ledgerwatch.operators.gold import (
    filter_matching_periods,
    merge_totals,
    compute_monthly_totals,
)
from ledgerwatch.operators.silver import to_silver
from ledgerwatch.sources.files import BATCH_BYTES, LakeTable
from ledgerwatch.sources.tables import Lake
from ledgerwatch.sources.topics import Topic
from ledgerwatch.streaming.runtime import BATCH_SECONDS, await_termination, start


def start_bronze(
    topic: Topic,
    lake: Lake,
    interval: float | None = BATCH_SECONDS,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Append every record of the topic to Bronze, decoded but unfiltered, including the raw payload."""
    lake.bronze.create_if_absent()
    writer = lake.bronze.stream_writer(decode_messages(topic.read_stream(batch_bytes)))
    return start(writer, lake, "bronze", interval)


def start_silver(
    lake: Lake, interval: float | None = BATCH_SECONDS, batch_bytes: int = BATCH_BYTES
) -> StreamingQuery:
    """Stream from the Bronze table and append its valid events to Silver."""
    lake.silver.create_if_absent()
    writer = lake.silver.stream_writer(to_silver(lake.bronze.read_stream(batch_bytes)))
    return start(writer, lake, "silver", interval)


def ingest_available_messages(
    topic: Topic, lake: Lake, batch_bytes: int = BATCH_BYTES
) -> None:
    """Ingest all available messages through Bronze into Silver in micro-batches, then stop."""
    await_termination(start_bronze(topic, lake, interval=None, batch_bytes=batch_bytes))
    await_termination(start_silver(lake, interval=None, batch_bytes=batch_bytes))


def add_to_gold(
    lake: Lake, table_name: str, events_df: DataFrame, batch_id: int
) -> None:
    """Merge one micro-batch of events into a totals table, overwriting only the affected months.

    The batch is merged with the previous batch's snapshot of the totals, never with the table itself.
    Retries are therefore idempotent, and earlier events are not read again.
    """
    # Only the latest batch can be retried, so two alternating snapshot locations are enough.
    previous_snapshot, current_snapshot = (
        LakeTable(
            lake.spark,
            lake.progress(f"{table_name}_totales/{snapshot_id % 2}"),
            schemas.MERGED_TOTALS,
        )
        for snapshot_id in (batch_id - 1, batch_id)
    )
    if previous_snapshot.exists() != (batch_id > 0):
        raise RuntimeError(
            f"the totals in {previous_snapshot.path} do not belong to this stream's progress"
        )
    current_snapshot.overwrite(
        merge_totals(previous_snapshot.read(), compute_monthly_totals(events_df))
    )
    totals_df = current_snapshot.read()
    updated_months_df = filter_matching_periods(
        totals_df, totals_df.filter("agregadas > 0")
    )
    lake.totals_table(table_name).replace_partitions(
        updated_months_df.withColumn("generado_en", processing_time())
    )
