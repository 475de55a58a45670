"""Audits of the raw topic: hashes, duplicates, offset gaps, arrival lag and message reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import topic_health
from ledgerwatch.operators.events import decode_messages, verify_hashes
from ledgerwatch.operators.serving import reconcile_with_serving
from ledgerwatch.operators.silver import filter_valid_events
from ledgerwatch.sources.dataset import DataDir, Dataset
from ledgerwatch.streaming.unique_events import ALLOWED_LATENESS_HOURS


def event_hash_verify(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Verify each message against its embedded hash to detect changes in transit.

    resultado is VALIDO, ALTERADO, SIN_HASH, or VACIO if nothing could be decoded. Altered
    messages also include the recomputed hash.
    """
    return verify_hashes(decode_messages(Dataset(spark, data_dir).messages))


def duplicate_events(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List duplicate events, distinguishing redeliveries from conflicting versions.

    Invalid messages are included. Duplicates with equal values count as one version, regardless of
    formatting or hash.
    """
    return topic_health.find_duplicate_events(
        decode_messages(Dataset(spark, data_dir).messages)
    )


def topic_offset_gaps(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List offsets missing from the lake, since ingestion does not fail on data loss.

    Returns one row per contiguous range of missing offsets in a partition. The arrival timestamps
    before and after the gap bound when the loss occurred.
    """
    return topic_health.find_offset_gaps(Dataset(spark, data_dir).messages)


def layer_daily_balance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each day's messages as rejected, duplicate, already loaded or new.

    Each message falls into the first matching category, so the counts sum to the total received.
    Duplicates are detected across days.
    """
    data = Dataset(spark, data_dir)
    return topic_health.reconcile_daily_messages(
        decode_messages(data.messages), data.transactions
    )


def arrival_lag_quantiles(
    spark: SparkSession, data_dir: DataDir, late_hours: float = ALLOWED_LATENESS_HOURS
) -> DataFrame:
    """Estimate monthly arrival lag quantiles to decide how long a period close should wait for late data.

    Lags are in seconds and are negative for future-dated events. Counts are exact; quantiles
    have a rank error of at most 0.01% of the month's messages.
    """
    return topic_health.compute_arrival_lags(
        decode_messages(Dataset(spark, data_dir).messages), late_hours
    )


def lake_serving_reconciliation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconcile each valid event with the serving table, marking it as missing, matching or mismatched.

    Compares the event's first valid occurrence. resultado is NO_CARGADO, IGUAL or DISTINTO.
    """
    data = Dataset(spark, data_dir)
    return reconcile_with_serving(
        filter_valid_events(decode_messages(data.messages)), data.transactions
    )
