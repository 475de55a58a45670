"""Validate stored reports against their JSON documents, integrity hashes and the current ledger."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerwatch import schemas
from ledgerwatch.functions.costly import with_pushdown_barrier
from ledgerwatch.functions.hashing import HASH_LENGTH_CHECK_SQL, document_hash
from ledgerwatch.functions.json_fields import as_integer, as_number, as_text
from ledgerwatch.functions.rules import over_threshold
from ledgerwatch.functions.times import month_of, parse_time
from ledgerwatch.operators.alerts import blocked, find_alerts, summarize_by_month
from ledgerwatch.operators.joins import lookup
from ledgerwatch.operators.ordering import top_rows, with_running_totals
from ledgerwatch.operators.reporting import PARTIAL_COUNTS

_ALERT_LIST = "alertas_regulatorias array<variant>"


def _variant_fields_ddl(*names: str) -> str:
    """Build DDL for variant fields, deferring JSON type checks until the fields are used."""
    return ", ".join(f"{name} variant" for name in names)


def _parse_documents(reports: DataFrame, *fields: str) -> DataFrame:
    """Parse ``fields`` into a doc column. Stored documents are well-formed, so one parse is enough."""
    return with_pushdown_barrier(
        reports, "doc", F.from_json("contenido_json", ", ".join(fields))
    )


def _listed_alert_count() -> Column:
    return F.expr("bigint(array_size(doc.alertas_regulatorias)) AS alertas_listadas")


def list_recent_reports(reports: DataFrame, limit: int) -> DataFrame:
    """Return the most recent reports, with an integrity status based only on the stored hash's length."""
    status = F.expr(f"IF({HASH_LENGTH_CHECK_SQL}, 'ÍNTEGRO', 'COMPROMETIDO')")
    recent_reports = top_rows(
        reports.drop("contenido_json"),
        [F.desc("fecha_generacion"), "reporte_id"],
        limit,
    )
    return recent_reports.withColumns(
        {"hash_integridad": F.rtrim("hash_integridad"), "estado_integridad": status}
    )


def get_current_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each period, without its document."""
    age = F.expr("TIMESTAMP_NTZ '1970-01-01' - fecha_generacion AS age")
    latest_report = F.min(
        F.struct(
            age, "reporte_id", "total_transacciones", "total_monto_clp", "total_alertas"
        )
    )
    return (
        reports.groupBy("periodo")
        .agg(latest_report.alias("report"))
        .select("periodo", "report.*")
        .drop("age")
    )


def get_current_documents(reports: DataFrame) -> DataFrame:
    """Return the latest report for each period among those whose document is a JSON object."""
    reports_with_json = reports.filter(F.col("contenido_json").rlike(r"^\s*\{"))
    # Broadcast one ID per calendar month to avoid shuffling the documents.
    latest_ids = F.broadcast(
        get_current_reports(reports_with_json).select("reporte_id")
    )
    return reports.join(latest_ids, "reporte_id", "left_semi")


def extract_document_statistics(reports: DataFrame) -> DataFrame:
    """Extract the statistics from each report's document, with null for missing values."""
    statistics_ddl = _variant_fields_ddl(
        "total_transacciones", "total_monto_clp", "monto_promedio", *PARTIAL_COUNTS
    )
    parsed = _parse_documents(
        reports,
        _variant_fields_ddl("generado_por"),
        f"estadisticas struct<{statistics_ddl}>",
        _ALERT_LIST,
    )
    return parsed.select(
        "reporte_id",
        "periodo",
        "fecha_generacion",
        as_text("doc.generado_por").alias("generado_por"),
        as_integer("doc.estadisticas.total_transacciones").alias("total_transacciones"),
        as_number("doc.estadisticas.total_monto_clp", schemas.REPORT_MONEY).alias(
            "total_monto_clp"
        ),
        as_number("doc.estadisticas.monto_promedio", schemas.DOUBLE).alias(
            "monto_promedio"
        ),
        *(
            as_integer(f"doc.estadisticas.{name}").alias(name)
            for name in PARTIAL_COUNTS
        ),
        _listed_alert_count(),
    )


def verify_report_hashes(reports: DataFrame) -> DataFrame:
    """Recompute each report's hash from its document and compare it with the stored hash."""
    hash_matches = F.col("seal") == F.rtrim("hash_integridad")
    status = (
        F.when(F.isnull("seal"), "SIN CONTENIDO")
        .when(hash_matches, "ÍNTEGRO ✓")
        .otherwise("COMPROMETIDO ✗")
    )
    hashed_reports = reports.select(
        "reporte_id",
        "periodo",
        "hash_integridad",
        document_hash("contenido_json").alias("seal"),
    )
    return hashed_reports.select(
        "reporte_id",
        "periodo",
        F.expr(HASH_LENGTH_CHECK_SQL).alias("longitud_ok"),
        status.alias("estado"),
        F.when(~hash_matches, F.col("seal")).alias("hash_calculado"),
    )


def find_inconsistent_columns(reports: DataFrame) -> DataFrame:
    """Return one row for each stored column that does not match the report's document."""
    parsed = _parse_documents(
        reports.filter(F.isnotnull("contenido_json")),
        _variant_fields_ddl(
            "reporte_id", "periodo", "hash_integridad", "total_alertas_regulatorias"
        ),
        f"estadisticas struct<{_variant_fields_ddl('total_transacciones', 'total_monto_clp')}>",
    ).withColumn("hash_integridad", F.rtrim("hash_integridad"))
    document_values = {
        "reporte_id": as_text("doc.reporte_id"),
        "periodo": as_text("doc.periodo"),
        "hash_integridad": as_text("doc.hash_integridad"),
        "total_transacciones": as_number(
            "doc.estadisticas.total_transacciones", schemas.TOTAL_MONEY
        ),
        "total_monto_clp": as_number(
            "doc.estadisticas.total_monto_clp", schemas.TOTAL_MONEY
        ),
        "total_alertas": as_number(
            "doc.total_alertas_regulatorias", schemas.TOTAL_MONEY
        ),
    }
    mismatch_exprs = [
        F.when(~F.equal_null(name, value), name)
        for name, value in document_values.items()
    ]
    exploded = parsed.select(
        "reporte_id", F.explode(F.array(*mismatch_exprs)).alias("campo"), "periodo"
    )
    return exploded.filter(F.isnotnull("campo"))


def trace_alerts(reports: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compare each reported alert with the current transaction record."""
    return trace_entries(
        _parse_documents(reports, _ALERT_LIST),
        ["reporte_id"],
        F.col("doc.alertas_regulatorias"),
        transactions,
    )


def trace_entries(
    df: DataFrame, keys: Sequence[str], alerts: Column, transactions: DataFrame
) -> DataFrame:
    """Compare each entry in the ``alerts`` variant array with the current transaction record.

    ``keys`` are the columns that identify a row of ``df``.
    """
    string_fields = (
        "event_id",
        "tipo_alerta",
        "cliente_id",
        "moneda",
        "estado",
        "timestamp",
    )
    comparison_struct = F.struct("cliente_id", "monto", "moneda", "estado", "ts")
    entries = (
        df.select(*keys, F.posexplode(alerts).alias("place", "entry"))
        .select(
            *keys,
            (F.col("place") + 1).alias("posicion"),
            *(
                F.try_variant_get("entry", f"$.{name}", "string").alias(name)
                for name in string_fields
            ),
            _entry_amount(F.col("entry"), schemas.MONEY).alias("monto"),
        )
        .withColumn("ts", parse_time("timestamp"))
        .select(
            *keys,
            "posicion",
            "event_id",
            "tipo_alerta",
            comparison_struct.alias("reported"),
        )
    )
    transaction_lookup = {
        "event_id": transactions.select("event_id", comparison_struct.alias("stored"))
    }
    return lookup(
        entries, transaction_lookup, spread_by=[*keys, "posicion"]
    ).selectExpr(
        *keys,
        "posicion",
        "event_id",
        "tipo_alerta",
        "reported.monto AS monto_reportado",
        "stored.monto AS monto_actual",
        """CASE WHEN stored IS NULL THEN 'AUSENTE'
                WHEN reported <=> stored THEN 'IGUAL'
                ELSE 'DISTINTA' END AS resultado""",
    )


def extract_reported_events(reports: DataFrame) -> DataFrame:
    """Return the reporte_id, periodo and event_id of every reported alert."""
    entries = _parse_documents(reports, _ALERT_LIST).select(
        "reporte_id", "periodo", F.explode("doc.alertas_regulatorias")
    )
    return entries.withColumn(
        "event_id", F.try_variant_get("col", "$.event_id", "string")
    ).drop("col")


def find_unreported_alerts(
    reports: DataFrame, transactions: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return current alerts missing from their month's latest document, each with the likely reason."""
    documents = get_current_documents(reports)
    reported_events = extract_reported_events(documents).drop("reporte_id")
    alerts = find_alerts(transactions, blocked(clients)).withColumn(
        "periodo", month_of("ts")
    )
    return (
        alerts.join(reported_events.distinct(), ["periodo", "event_id"], "left_anti")
        # Small enough to broadcast: one row per calendar month, without the document.
        .join(
            F.broadcast(documents.select("periodo", "reporte_id", "fecha_generacion")),
            "periodo",
            "left",
        ).selectExpr(
            "periodo",
            "reporte_id",
            "event_id",
            "monto",
            "tipo_alerta",
            """CASE WHEN reporte_id IS NULL THEN 'SIN_REPORTE'
                    WHEN procesado_en > fecha_generacion THEN 'CARGA_TARDIA'
                    ELSE 'OMITIDA' END AS motivo""",
        )
    )


def describe_exports(exports: DataFrame) -> DataFrame:
    """Summarize each exported document and verify its integrity hash."""
    hashed_exports = exports.withColumn("seal", document_hash("contenido_json"))
    parsed = _parse_documents(
        hashed_exports,
        _variant_fields_ddl("reporte_id", "generado_por", "hash_integridad"),
        _ALERT_LIST,
    )

    def add_amount(acc: Column, entry: Column) -> Column:
        amount = F.zeroifnull(_entry_amount(entry, schemas.TOTAL_MONEY))
        return (acc + amount).cast(schemas.TOTAL_MONEY)

    zero = F.lit(0).cast(schemas.TOTAL_MONEY)
    hash_matches = F.col("seal") == as_text("doc.hash_integridad")
    return parsed.select(
        "periodo",
        as_text("doc.reporte_id").alias("reporte_id"),
        as_text("doc.generado_por").alias("generado_por"),
        _listed_alert_count(),
        F.aggregate("doc.alertas_regulatorias", zero, add_amount).alias(
            "monto_alertas"
        ),
        F.coalesce(hash_matches, F.lit(False)).alias("sello_valido"),
    )


def reconcile_reports(
    reports: DataFrame, transactions: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return each month's current ledger totals minus the totals in its latest report."""
    current_totals = summarize_by_month(transactions, clients)
    differences = (
        get_current_reports(reports)
        .join(current_totals, "periodo", "full")
        .selectExpr(
            "periodo",
            "reporte_id",
            "zeroifnull(transacciones) - total_transacciones AS dif_transacciones",
            "CAST(zeroifnull(monto) - total_monto_clp AS DECIMAL(28, 2)) AS dif_monto",
            "zeroifnull(alertas) - total_alertas AS dif_alertas",
        )
    )
    outcome_expr = F.expr("""
        CASE WHEN reporte_id IS NULL THEN 'SIN_REPORTE'
             WHEN dif_transacciones = 0 AND dif_monto = 0 AND dif_alertas = 0 THEN 'CUADRA'
             ELSE 'DIFIERE' END
    """)
    return differences.withColumn("resultado", outcome_expr)


def find_late_loaded_transactions(
    reports: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Summarize the transactions in each report's month that were loaded after it was generated.

    Reports and loads are unioned into one timeline per month. Running totals in reverse
    chronological order give each report's metrics without a many-to-many join.
    """
    # One row per calendar month, regardless of the number of reports.
    report_time_bounds = reports.groupBy("periodo").agg(
        F.min("fecha_generacion").alias("first_made"),
        F.max("fecha_generacion").alias("last_made"),
    )
    # Loads before a month's first report are never late. Loads after its last report are
    # late for every report, so they can share one timestamp.
    capped_load_time = F.expr(
        "least(procesado_en, last_made + INTERVAL 1 SECOND) AS moment"
    )
    loads = (
        transactions.withColumn("periodo", month_of("ts"))
        .join(F.broadcast(report_time_bounds), "periodo")
        .filter("procesado_en > first_made")
        .groupBy("periodo", capped_load_time)
        .agg(
            F.count("*").alias("loaded"),
            F.sum("monto").alias("amount"),
            F.count_if(over_threshold()).alias("large"),
        )
    )
    report_times = reports.selectExpr(
        "reporte_id", "periodo", "fecha_generacion AS moment"
    )
    timeline = with_running_totals(
        loads.unionByName(report_times, allowMissingColumns=True).fillna(0),
        # A load with the same timestamp as a report sorts after it, so it is not counted as late.
        order=[F.desc("moment"), F.asc_nulls_last("reporte_id")],
        totals={
            "tardias": "loaded",
            "monto_tardio": "amount",
            "tardias_sobre_umbral": "large",
        },
        partition_by=["periodo"],
    )
    return timeline.filter(F.isnotnull("reporte_id")).select(
        "reporte_id",
        "periodo",
        F.col("moment").alias("fecha_generacion"),
        "tardias",
        F.col("monto_tardio").cast(schemas.TOTAL_MONEY),
        "tardias_sobre_umbral",
    )


def _entry_amount(entry: Column, decimal_type: DecimalType) -> Column:
    return as_number(F.try_variant_get(entry, "$.monto", "variant"), decimal_type)
