"""Monthly statistics and the regulatory reports built from them, each with an integrity hash.

A report lists every alert for its month, so it can be too large for a single task. It is
therefore built as ordered text parts: alerts are sorted and serialized in parallel,
then a single pass hashes each month's parts and streams them to its export.
The parts are stored in the lake so that a report of any size can be audited.
"""

import hashlib
import json
from collections.abc import Iterator, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch import domain, schemas
from ledgerwatch.concurrency import run_concurrently
from ledgerwatch.functions.json_text import (
    json_cents,
    json_double,
    json_members,
    json_object,
    json_string,
)
from ledgerwatch.functions.rules import over_threshold, safe_divide, state_counts
from ledgerwatch.functions.times import format_time, in_periods, month_of, time_literal
from ledgerwatch.operators.alerts import alert_order, blocked, find_alerts
from ledgerwatch.operators.digests import group_by_first_column
from ledgerwatch.sources.exports import ReportExports
from ledgerwatch.sources.tables import AppendOnlyTable, Lake
from ledgerwatch.sources.workspace import materialize, small_frame

AUTHOR = "ledgerwatch"

# Statistics that count a subset of a month's transactions, and the columns of a new report row.
PARTIAL_COUNTS = ("aprobadas", "rechazadas", "revertidas", "en_usd", "sobre_umbral_cmf")
REPORT_COLUMNS = (
    "reporte_id",
    "periodo",
    "total_transacciones",
    "total_monto_clp",
    "monto_promedio",
    *PARTIAL_COUNTS,
    "total_alertas",
    "hash_integridad",
    "contenido_json",
)

_ALERTS_PER_PART = 256
# Maximum long value, so the summary sorts after all alert parts.
_SUMMARY_PART_INDEX = (1 << 63) - 1
_DOCUMENT_SCHEMA = schemas.struct(
    reporte_id=schemas.TEXT,
    estadisticas=schemas.struct(
        total_monto_clp=schemas.REPORT_MONEY,
        monto_promedio=schemas.DOUBLE,
        **dict.fromkeys(("total_transacciones", *PARTIAL_COUNTS), schemas.LONG),
    ),
    total_alertas_regulatorias=schemas.LONG,
    hash_integridad=schemas.TEXT,
)


def compute_monthly_statistics(
    transactions: DataFrame, required_periods: Sequence[str] = ()
) -> DataFrame:
    """Compute regulatory statistics per month, including ``required_periods`` even if they are empty."""
    periods_df = small_frame(
        transactions.sparkSession,
        [[period] for period in required_periods],
        schemas.struct(periodo=schemas.TEXT),
    )
    transactions_with_period = transactions.select(
        month_of("ts").alias("periodo"), "monto", "moneda", "estado"
    )
    return (
        transactions_with_period.unionByName(periods_df, allowMissingColumns=True)
        .groupBy("periodo")
        .agg(
            F.count("monto").alias("total_transacciones"),
            F.zeroifnull(F.sum("monto")).alias("total_monto"),
            safe_divide(F.sum("monto"), F.count("monto")).alias("monto_promedio"),
            *state_counts(),
            F.count_if(F.col("moneda") == "USD").alias("en_usd"),
            F.count_if(over_threshold()).alias("sobre_umbral_cmf"),
        )
    )


def report_id(run_time: datetime) -> Column:
    """Build the report ID from the ``periodo`` column and ``run_time``."""
    return F.format_string(_id_format(run_time), "periodo")


def export_reports(
    transactions: DataFrame,
    clients: DataFrame,
    periods: Sequence[str],
    run_time: datetime,
    lake: Lake,
) -> None:
    """Build, hash and export one report per period, regardless of report size."""
    transactions = transactions.filter(in_periods("ts", periods))
    monthly_stats = compute_monthly_statistics(transactions, periods).withColumns(
        {
            "reporte_id": report_id(run_time),
            "total_monto_clp": F.col("total_monto").cast(schemas.REPORT_MONEY),
        }
    )
    summaries = monthly_stats.select(
        "periodo", F.lit(_SUMMARY_PART_INDEX), F.lit(0), _summary_json_fields(run_time)
    )
    parts = _build_alert_parts(find_alerts(transactions, blocked(clients))).union(
        summaries
    )
    sorted_parts = parts.repartition("periodo").sortWithinPartitions("periodo", "parte")
    ReportExports.of(lake).write(
        sorted_parts.mapInArrow(
            _serialize_with_hash, "periodo string, parte long, texto string"
        )
    )


def read_exported_reports(
    periods: Sequence[str], run_time: datetime, lake: Lake
) -> DataFrame:
    """Read exported reports as table rows with their full JSON. Raises if a document is too large for one value."""
    # The last line of a document contains everything except the alerts, so parse only that line.
    last_line = F.substring_index("contenido_json", "\n], ", -1)
    documents = ReportExports.of(lake).read(periods)
    parsed_df = documents.withColumn(
        "stated", F.from_json(F.concat(F.lit("{"), last_line), _DOCUMENT_SCHEMA)
    )
    flattened_df = parsed_df.select("*", "stated.*", "stated.estadisticas.*")
    renamed_df = flattened_df.withColumnRenamed(
        "total_alertas_regulatorias", "total_alertas"
    )
    return materialize(
        renamed_df.select(
            *REPORT_COLUMNS, time_literal(run_time).alias("fecha_generacion")
        )
    )


def store_parts(
    periods: Sequence[str], run_time: datetime, lake: Lake, without_rows: bool
) -> None:
    """Store exported reports as ordered parts, overwriting any that a failed run left under the same IDs."""
    metadata_columns = {
        "reporte_id": report_id(run_time),
        "solo_partes": F.lit(without_rows),
    }
    lake.report_parts.replace_partitions(
        ReportExports.of(lake).read_parts(periods).withColumns(metadata_columns)
    )


def store_reports(
    periods: Sequence[str],
    run_time: datetime,
    reports_table: AppendOnlyTable,
    lake: Lake,
) -> DataFrame:
    """Store the parts of exported reports, then append and return their table rows."""
    _, reports_df = run_concurrently(
        lake.spark,
        [
            lambda: store_parts(periods, run_time, lake, without_rows=False),
            lambda: read_exported_reports(periods, run_time, lake),
        ],
    )
    reports_table.append(reports_df)
    return reports_df


def find_unissued_periods(
    periods: Sequence[str],
    run_time: datetime,
    reports_table: AppendOnlyTable,
    lake: Lake,
) -> list[str]:
    """Return the periods whose report ID for ``run_time`` has neither a table row nor a parts-only report."""
    period_by_id = dict(zip(report_ids(periods, run_time), periods))
    issued_ids = reports_table.read().select("reporte_id")
    if lake.report_parts.exists():
        issued_ids = issued_ids.union(
            lake.report_parts.read()
            .filter("solo_partes")
            .select("reporte_id")
            .distinct()
        )
    existing_rows = issued_ids.filter(
        F.col("reporte_id").isin(list(period_by_id))
    ).collect()
    return sorted(
        set(periods) - {period_by_id[row.reporte_id] for row in existing_rows}
    )


def issue_absent_reports(
    transactions: DataFrame,
    clients: DataFrame,
    periods: Sequence[str],
    run_time: datetime,
    reports_table: AppendOnlyTable,
    lake: Lake,
) -> dict[str, bool]:
    """Export and store reports not yet issued. Return a map of each report ID to whether it was inserted.

    The table row is written last, so a partially failed run is retried in full rather than skipped.
    """
    if unissued_periods := find_unissued_periods(
        periods, run_time, reports_table, lake
    ):
        export_reports(transactions, clients, unissued_periods, run_time, lake)
        store_reports(unissued_periods, run_time, reports_table, lake)
    return {
        id_: period in unissued_periods
        for id_, period in zip(report_ids(periods, run_time), periods)
    }


def report_ids(periods: Sequence[str], run_time: datetime) -> list[str]:
    """Return the report ID of each period for a run at ``run_time``."""
    return [_id_format(run_time) % period for period in periods]


def _id_format(run_time: datetime) -> str:
    return f"RPT-%s-{run_time:%H%M%S}"


def _serialize_with_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each month's sorted parts as document lines, adding the SHA-256 hash to the last line."""
    for period, parts in group_by_first_column(batches):
        digest, total_alerts = hashlib.sha256(), 0
        for _, part_index, alert_count, text in parts:
            prefix = "" if total_alerts else '{"alertas_regulatorias": ['
            if part_index == _SUMMARY_PART_INDEX:
                line = f'], {text}, "total_alertas_regulatorias": {total_alerts}'
                digest.update(f"{prefix}{line}}}".encode())
                line = (
                    prefix and f"{prefix}\n"
                ) + f'{line}, "hash_integridad": "{digest.hexdigest()}"}}'
            else:
                line = (prefix or ", ") + text
                digest.update(line.encode())
                total_alerts += alert_count
            yield pa.record_batch(
                {"periodo": [period], "parte": [part_index], "texto": [line]}
            )


def _build_alert_parts(alerts: DataFrame) -> DataFrame:
    """Serialize consecutive alerts into small chunks of canonical JSON, numbered in sort order."""
    string_columns = (
        "event_id",
        "cliente_id",
        "moneda",
        "estado",
        "timestamp",
        "tipo_alerta",
    )
    alert_json = json_object(
        monto=json_cents("monto"),
        **{name: json_string(name, ascii_only=True) for name in string_columns},
    )
    sort_keys = ["periodo", *alert_order()]
    sorted_alerts = (
        alerts.withColumns({"periodo": month_of("ts"), "timestamp": format_time("ts")})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            "periodo",
            F.monotonically_increasing_id().alias("place"),
            alert_json.alias("entry"),
        )
    )
    return sorted_alerts.groupBy(
        "periodo", F.expr(f"place DIV {_ALERTS_PER_PART} AS parte")
    ).agg(
        F.count("*").alias("alertas"),
        F.expr(
            "array_join(sort_array(collect_list(struct(place, entry))).entry, ', ') AS texto"
        ),
    )


def _summary_json_fields(run_time: datetime) -> Column:
    """Serialize the JSON fields whose keys sort between the alert list and the alert count."""
    count_columns = ("total_transacciones", *PARTIAL_COUNTS)
    statistics = json_object(
        total_monto_clp=json_cents("total_monto_clp"),
        monto_promedio=json_double("monto_promedio"),
        **{name: F.col(name).cast("string") for name in count_columns},
    )
    metadata = {
        "generado_en": run_time.isoformat(),
        "generado_por": AUTHOR,
        "normativa": domain.REGULATIONS,
    }
    return json_members(
        reporte_id=json_string("reporte_id"),
        periodo=json_string("periodo"),
        estadisticas=statistics,
        **{name: F.lit(json.dumps(value)) for name, value in metadata.items()},
    )
