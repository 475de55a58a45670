"""Deduplicated streams that process each event once, however often or late it is redelivered."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch import schemas
from ledgerwatch.operators.alerts import find_alerts
from ledgerwatch.operators.gold import GOLD_EVENTS
from ledgerwatch.operators.silver import filter_valid_events, verify_strictly
from ledgerwatch.sources.files import LakeTable
from ledgerwatch.sources.tables import BatchTable, Lake
from ledgerwatch.sources.workspace import cached
from ledgerwatch.streaming.first_copies import UNBOUNDED_STATE, EventMemory
from ledgerwatch.streaming.layers import add_to_gold
from ledgerwatch.streaming.runtime import BATCH_SECONDS, start

ALLOWED_LATENESS_HOURS = 168

_VERIFIED_GOLD_TABLE_NAME = "gold_verificado"
_ALERTS_SCHEMA = schemas.struct(
    schemas.EVENT, ts=schemas.TIME, kyc_status=schemas.TEXT, tipo_alerta=schemas.TEXT
)


def deduplicated_silver_table(lake: Lake) -> BatchTable:
    """Return the table holding the first on-time occurrence of each event."""
    return lake.batch_table("silver_unico", schemas.TYPED_EVENTS)


def late_events_table(lake: Lake) -> BatchTable:
    """Return the table of valid messages that arrived late or have an unparseable timestamp."""
    return lake.batch_table("silver_tardio", schemas.TYPED_EVENTS)


def verified_gold_table(lake: Lake) -> LakeTable:
    """Return the table of monthly totals over deduplicated, hash-verified events."""
    return lake.totals_table(_VERIFIED_GOLD_TABLE_NAME)


def alerts_table(lake: Lake) -> BatchTable:
    """Return the table of alerts raised so far."""
    return lake.batch_table("alertas", _ALERTS_SCHEMA)


def start_unique_silver(
    decoded: DataFrame,
    lake: Lake,
    late_hours: float = ALLOWED_LATENESS_HOURS,
    memory: EventMemory = UNBOUNDED_STATE,
    interval: float | None = BATCH_SECONDS,
) -> StreamingQuery:
    """Append each event's first on-time message, and route valid but late messages to the late events table.

    Lateness compares each message's arrival time with its own event time. With a watermark,
    a single future-dated event could cause other events to be silently dropped as late.
    """
    is_on_time = F.col("kafka_timestamp") <= F.col("ts") + _to_interval(
        timedelta(hours=late_hours)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            deduplicated_silver_table(lake).write(memory.new_events(batch_df), batch_id)
            late_events_table(lake).write(batch_df.filter("NOT eligible"), batch_id)

    writer = memory.counted(filter_valid_events(decoded), is_on_time).foreachBatch(
        process_batch
    )
    return start(writer, lake, "silver_unico", interval)


def start_verified_gold(
    decoded: DataFrame,
    lake: Lake,
    memory: EventMemory = UNBOUNDED_STATE,
    interval: float | None = BATCH_SECONDS,
) -> StreamingQuery:
    """Update monthly totals from each event's first message that passes strict verification."""
    verified_df = (
        verify_strictly(decoded).filter(F.isnull("motivos")).select(*GOLD_EVENTS.names)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        add_to_gold(
            lake, _VERIFIED_GOLD_TABLE_NAME, memory.new_events(batch_df), batch_id
        )

    writer = memory.counted(verified_df).foreachBatch(process_batch)
    return start(writer, lake, _VERIFIED_GOLD_TABLE_NAME, interval)


def start_alerts(
    decoded: DataFrame,
    clients: Callable[[], DataFrame],
    lake: Lake,
    memory: EventMemory = UNBOUNDED_STATE,
    interval: float | None = BATCH_SECONDS,
) -> StreamingQuery:
    """Check each event's first valid message for alerts, reloading ``clients()`` for every batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            memory.new_events(batch_df).drop(*schemas.ARRIVAL_ORDER)
        ) as events_df:
            # Force evaluation of the whole batch, which also commits its counts to the state store.
            events_df.count()
            alerts_table(lake).write(find_alerts(events_df, clients()), batch_id)

    writer = memory.counted(
        filter_valid_events(decoded).drop("hash_evento")
    ).foreachBatch(process_batch)
    return start(writer, lake, "alertas", interval)


def _to_interval(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")
