"""Audits of the stored regulatory reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators import report_audit, report_parts
from ledgerwatch.sources.dataset import DataDir, Dataset, open_lake
from ledgerwatch.sources.exports import ReportExports
from ledgerwatch.sources.workspace import cached


def report_details(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse the statistics in each stored report's JSON document into typed columns.

    Values that are missing or have the wrong type become null.
    """
    return report_audit.extract_document_statistics(Dataset(spark, data_dir).reports)


def report_seal_verify(
    spark: SparkSession, data_dir: DataDir, report_id: str | None = None
) -> DataFrame:
    """Detect tampering by recomputing the integrity hash of every report, or only of ``report_id``.

    Each report is classified as intact, compromised or missing its content. Compromised reports
    also include the recomputed hash.
    """
    reports = Dataset(spark, data_dir).reports
    if report_id is not None:
        reports = reports.filter(F.col("reporte_id") == report_id)
    return report_audit.verify_report_hashes(reports)


def report_consistency_check(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List mismatches between a report's columns and its document, which the integrity hash cannot detect."""
    return report_audit.find_inconsistent_columns(Dataset(spark, data_dir).reports)


def report_alert_trace(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check whether each reported alert's source transaction is unchanged, modified or missing.

    Returns one row per alert entry in each document. resultado is IGUAL, DISTINTA or AUSENTE.
    """
    data = Dataset(spark, data_dir)
    return report_audit.trace_alerts(data.reports, data.transactions)


def report_parts_audit(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Verify the hash and alerts of every report issued in a lake from its parts, regardless of size.

    estado indicates whether the hash matches. alertas_distintas and alertas_ausentes count the reported
    alerts whose transaction has since been modified or is missing.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    return report_parts.audit_parts(
        lake.report_parts.read(), data.reports, data.transactions
    )


def unreported_alerts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List alerts not yet reported to the regulator, for use in an amended filing.

    Compares against each month's latest document. motivo is CARGA_TARDIA if the transaction was loaded
    after it, SIN_REPORTE if there is no document, and otherwise OMITIDA (e.g. a client was blocked later).
    """
    data = Dataset(spark, data_dir)
    return report_audit.find_unreported_alerts(
        data.reports, data.transactions, data.clients
    )


def report_reconciliation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconcile each month's latest report with current transactions to find reports that need reissuing.

    Differences are current values minus reported values. resultado is CUADRA, DIFIERE or
    SIN_REPORTE.
    """
    data = Dataset(spark, data_dir)
    return report_audit.reconcile_reports(data.reports, data.transactions, data.clients)


def late_postings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """For each report, summarize the transactions in its month that were loaded after it was generated."""
    data = Dataset(spark, data_dir)
    return report_audit.find_late_loaded_transactions(data.reports, data.transactions)


def report_export_reload(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Export each period's current document for the regulator, then read it back for verification."""
    data, lake = open_lake(spark, data_dir, output_dir)
    exports = ReportExports.of(lake)
    with cached(report_audit.get_current_documents(data.reports)) as current_documents:
        exports.write(
            current_documents.selectExpr(
                "periodo", "0 AS parte", "contenido_json AS texto"
            )
        )
        # Safe to collect: one row per calendar month.
        periods = [row.periodo for row in current_documents.select("periodo").collect()]
    return report_audit.describe_exports(exports.read(periods))
