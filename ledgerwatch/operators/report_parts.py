"""Audit reports from their ordered parts, without loading a whole document into a single value.

A part is one line of an exported document. Each part holds a batch of alerts, except
the last, which holds the remaining fields and the integrity hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.digests import compute_ordered_digest
from ledgerwatch.operators.report_audit import trace_entries

_HASH_FIELD_PATTERN = r', "hash_integridad": "([0-9a-f]{64})"(?=\}$)'
_ALERTS_PREFIX_PATTERN = r'^(?:\{"alertas_regulatorias": \[|, )'


def verify_hashes_from_parts(parts: DataFrame, reports: DataFrame) -> DataFrame:
    """Verify each report's integrity by incrementally hashing its parts in order.

    The computed hash must match the hash in the last part and the one in the report's row, if any.
    A modified, missing, duplicated or reordered part fails verification.
    """
    text = F.coalesce("texto", F.lit(""))
    text_without_hash = F.when(
        _is_last_part(), F.regexp_replace(text, _HASH_FIELD_PATTERN, "")
    ).otherwise(text)
    computed_hashes = compute_ordered_digest(
        parts.select("reporte_id", "parte", text_without_hash.alias("texto")),
        "reporte_id",
    )
    embedded_hashes = parts.groupBy("reporte_id").agg(
        F.min("periodo").alias("periodo"),
        F.max(
            F.when(_is_last_part(), F.regexp_extract(text, _HASH_FIELD_PATTERN, 1))
        ).alias("hash_integridad"),
    )
    stored_hashes = reports.select(
        "reporte_id", F.rtrim("hash_integridad").alias("row_hash")
    )
    hash_matches = F.expr(
        "sello = hash_integridad AND sello = coalesce(row_hash, sello)"
    )
    status = F.when(hash_matches, "ÍNTEGRO ✓").otherwise("COMPROMETIDO ✗")
    joined_hashes = embedded_hashes.join(computed_hashes, "reporte_id").join(
        stored_hashes, "reporte_id", "left"
    )
    return joined_hashes.select(*embedded_hashes.columns, status.alias("estado"))


def trace_part_alerts(parts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compare reported alerts with current transactions in parallel. posicion is relative to each part."""
    alerts_json = F.concat(
        F.lit("["), F.regexp_replace("texto", _ALERTS_PREFIX_PATTERN, ""), F.lit("]")
    )
    alerts = F.from_json(alerts_json, "array<variant>")
    return trace_entries(
        parts.filter(~_is_last_part()), ["reporte_id", "parte"], alerts, transactions
    )


def audit_parts(
    parts: DataFrame, reports: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return one row per report with its integrity status and counts of total, mismatched and missing alerts."""
    alert_counts = (
        trace_part_alerts(parts, transactions)
        .groupBy("reporte_id")
        .agg(
            F.count("*").alias("alertas_listadas"),
            F.count_if(F.col("resultado") == "DISTINTA").alias("alertas_distintas"),
            F.count_if(F.col("resultado") == "AUSENTE").alias("alertas_ausentes"),
        )
    )
    return (
        verify_hashes_from_parts(parts, reports)
        .join(alert_counts, "reporte_id", "left")
        .fillna(0)
    )


def _is_last_part() -> Column:
    return F.col("texto").startswith("]")
