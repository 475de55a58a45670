"""Kafka topic health checks: duplicates, offset gaps, arrival lag and message reconciliation."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.times import month_of
from ledgerwatch.operators.events import with_event_time
from ledgerwatch.operators.joins import key_flags
from ledgerwatch.operators.profiling import SKETCH_ACCURACY
from ledgerwatch.operators.silver import is_valid
from ledgerwatch.sources.workspace import materialize

# Compare offsets hierarchically: within blocks of 2^12, then those blocks within ranges of 2^30,
# and so on up to the whole Kafka partition. This caps each window partition at 2^18 rows.
_BLOCK_BITS = (12, 30, 48)


def find_duplicate_events(decoded_df: DataFrame) -> DataFrame:
    """Find event IDs received more than once and count their distinct payloads."""
    payload_columns = (
        "cliente_id",
        "cuenta_id",
        "monto",
        "moneda",
        "estado",
        "ts_texto",
    )
    versions = (
        decoded_df.filter(F.isnotnull("event_id"))
        .groupBy("event_id", *payload_columns)
        .agg(
            F.count("*").alias("copias"),
            F.min("kafka_timestamp").alias("first"),
            F.max("kafka_timestamp").alias("last"),
        )
    )
    events = versions.groupBy("event_id").agg(
        F.sum("copias").alias("copias"),
        F.count("*").alias("versiones"),
        (F.count("*") > 1).alias("en_conflicto"),
        F.min("first").alias("primera_llegada"),
        F.max("last").alias("ultima_llegada"),
    )
    return events.filter("copias > 1")


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive records in each Kafka partition."""
    record = F.expr("struct(kafka_offset AS offset, kafka_timestamp AS arrival)")
    offset_ranges = messages.select(
        "kafka_partition", record.alias("first"), record.alias("last")
    )
    block_keys = [F.shiftright("first.offset", bits) for bits in _BLOCK_BITS] + [
        F.lit("all")
    ]
    adjacent_pairs = []
    for block_key in block_keys:
        ranges_with_block = offset_ranges.withColumn("block", block_key)
        block_window = Window.partitionBy("kafka_partition", "block").orderBy(
            "first.offset"
        )
        adjacent_pairs.append(
            ranges_with_block.select(
                "kafka_partition",
                "first",
                F.lag("last").over(block_window).alias("before"),
            )
        )
        offset_ranges = ranges_with_block.groupBy("kafka_partition", "block").agg(
            F.expr(
                """struct(min(first.offset) AS offset,
                             min_by(first.arrival, first.offset) AS arrival) AS first"""
            ),
            F.expr("""struct(max(last.offset) AS offset,
                             max_by(last.arrival, last.offset) AS arrival) AS last"""),
        )
    return (
        reduce(DataFrame.union, adjacent_pairs)
        .filter("before.offset + 1 < first.offset")
        .selectExpr(
            "kafka_partition",
            "before.offset + 1 AS desde",
            "first.offset - 1 AS hasta",
            "first.offset - before.offset - 1 AS perdidos",
            "before.arrival AS llegada_anterior",
            "first.arrival AS llegada_siguiente",
        )
    )


def reconcile_daily_messages(
    decoded_df: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count rejected, duplicate, already loaded and new messages per day."""
    arrival_date = F.col("kafka_timestamp").cast("date").alias("fecha")
    # Materialize because both the daily counts and the first-occurrence counts read the decoded messages.
    received_df = materialize(
        decoded_df.select(
            arrival_date, F.when(is_valid(), F.col("event_id")).alias("event_id")
        )
    )
    daily_counts = received_df.groupBy("fecha").agg(
        F.count("*").alias("recibidos"), F.count("event_id").alias("valid")
    )
    first_seen_counts = (
        received_df.filter(F.isnotnull("event_id"))
        .groupBy("event_id")
        .agg(F.min("fecha").alias("fecha"))
        .join(key_flags(transactions, "event_id", "loaded"), "event_id", "left")
        .groupBy("fecha")
        .agg(F.count("*").alias("firsts"), F.count("loaded").alias("ya_cargados"))
    )
    return (
        daily_counts.join(first_seen_counts, "fecha", "left")
        .fillna(0)
        .selectExpr(
            "fecha",
            "recibidos",
            "recibidos - valid AS rechazados",
            "valid - firsts AS repetidos",
            "ya_cargados",
            "firsts - ya_cargados AS nuevos",
        )
    )


def compute_arrival_lags(
    decoded_df: DataFrame, late_threshold_hours: float
) -> DataFrame:
    """Compute the late message count and approximate lag quantiles, in seconds, per arrival month."""
    lags = with_event_time(decoded_df).select(
        month_of("kafka_timestamp").alias("mes"),
        (F.timestamp_diff("MICROSECOND", "ts", "kafka_timestamp") / 1e6).alias("lag"),
    )
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    approx_quantiles = F.percentile_approx(
        "lag", list(quantiles.values()), SKETCH_ACCURACY
    )
    monthly_stats = lags.groupBy("mes").agg(
        F.count("lag").alias("total"),
        F.count_if(F.col("lag") > late_threshold_hours * 3600).alias("tardios"),
        *(approx_quantiles[index].alias(name) for index, name in enumerate(quantiles)),
    )
    return monthly_stats.filter("total > 0")
