"""Integrity checks that detect tampering with stored transactions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.costly import with_pushdown_barrier
from ledgerwatch.functions.hashing import event_hash
from ledgerwatch.functions.json_text import json_cents
from ledgerwatch.functions.rules import matching_condition_names
from ledgerwatch.functions.times import format_time, month_of, time_literal
from ledgerwatch.operators.digests import compute_ordered_digest

_HASHES_PER_PART = 1024


def _with_recomputed_hash(transactions: DataFrame) -> DataFrame:
    formatted = transactions.withColumn("ts_texto", format_time("ts"))
    return with_pushdown_barrier(
        formatted, "hash_calculado", event_hash(json_cents("monto"))
    )


def find_hash_mismatches(transactions: DataFrame) -> DataFrame:
    """Find transactions whose stored hash differs from the recomputed hash, with the likely reason."""
    reason = F.when(F.col("hash_evento") == F.md5("event_id"), "MD5_ANTIGUO").otherwise(
        "ALTERADA"
    )
    return (
        _with_recomputed_hash(transactions)
        .filter("NOT hash_evento <=> hash_calculado")
        .select(
            "event_id",
            month_of("ts").alias("periodo"),
            "hash_evento",
            "hash_calculado",
            reason.alias("motivo"),
        )
    )


def compute_daily_digests(
    transactions: DataFrame, hashes_per_part: int = _HASHES_PER_PART
) -> DataFrame:
    """Compute each day's totals and the SHA-256 digest of its sorted, recomputed event hashes.

    Hashes are uniformly distributed, so grouping by hash prefix splits even the largest day
    into small parts that are sorted in parallel. Days with more rows use a longer prefix.
    """
    with_date = transactions.withColumn("fecha", F.expr("string(date(ts))"))
    daily_totals = with_date.groupBy("fecha").agg(
        F.count("*").alias("total_transacciones"), F.sum("monto").alias("total_monto")
    )
    prefix_length = F.expr(
        f"greatest(int(ceil(log(16, total_transacciones / {hashes_per_part}))), 0)"
    )
    parts = (
        _with_recomputed_hash(with_date)
        # Safe to broadcast: one row per calendar day, regardless of transaction volume.
        .join(
            F.broadcast(daily_totals.select("fecha", prefix_length.alias("digits"))),
            "fecha",
        )
        .groupBy("fecha", F.left("hash_calculado", "digits").alias("parte"))
        .agg(
            F.array_join(F.sort_array(F.collect_list("hash_calculado")), "").alias(
                "texto"
            )
        )
    )
    return daily_totals.join(
        compute_ordered_digest(parts, "fecha"), "fecha"
    ).selectExpr("date(fecha) AS fecha", "total_transacciones", "total_monto", "sello")


def diff_against_backup(
    backup: DataFrame,
    current: DataFrame,
    backup_time: datetime,
    key: str = "event_id",
    stored_at: str = "procesado_en",
) -> DataFrame:
    """Return the rows that differ between a backup and the current table.

    Any change other than an insert made since the backup is a violation. Works for any
    append-only table with a unique ``key`` and an insertion timestamp column
    ``stored_at``. The backup may contain duplicate rows.
    """
    value_columns = sorted(name for name in current.columns if name != key)
    old = backup.select(key, F.struct(*value_columns).alias("old")).dropDuplicates(
        [key]
    )
    new = current.select(key, F.struct(*value_columns).alias("new"))
    change_type = (
        F.when(F.isnull("new"), "ELIMINADA")
        .when(F.isnotnull("old"), "MODIFICADA")
        .when(F.col(f"new.{stored_at}") < time_literal(backup_time), "RETROACTIVA")
        .otherwise("AGREGADA")
    )
    changed_columns = matching_condition_names(
        {name: F.expr(f"NOT old.{name} <=> new.{name}") for name in value_columns}
    )
    return (
        old.join(new, key, "full")
        .filter("NOT old <=> new")
        .withColumn("cambio", change_type)
        .select(
            key,
            "cambio",
            F.when(F.col("cambio") == "MODIFICADA", changed_columns).alias("campos"),
            (F.col("cambio") != "AGREGADA").alias("infraccion"),
        )
    )
