"""Regulatory reporting jobs: monthly statistics, alerts and reports with integrity hashes."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.times import (
    as_utc,
    in_month,
    month_of,
    months_between,
    utc_now,
)
from ledgerwatch.operators import alerts, reporting
from ledgerwatch.operators.ordering import with_position
from ledgerwatch.operators.report_parts import audit_parts
from ledgerwatch.sources.dataset import DataDir, Dataset, open_lake


def statistics_by_month(
    spark: SparkSession,
    data_dir: DataDir,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compute monthly regulatory statistics. Months in the given date range are included even if empty."""
    required_periods = (
        months_between(first_day, last_day) if first_day and last_day else []
    )
    return reporting.compute_monthly_statistics(
        Dataset(spark, data_dir).transactions, required_periods
    )


def month_extract(
    spark: SparkSession, data_dir: DataDir, year: int, month: int
) -> DataFrame:
    """Extract a month's transactions, numbered in timestamp order, as audit evidence for its report."""
    transactions = Dataset(spark, data_dir).transactions
    month_df = transactions.filter(in_month("ts", year, month)).drop("procesado_en")
    return with_position(month_df, ["ts", "event_id"]).select(
        "posicion", *month_df.columns
    )


def regulatory_alerts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List every reportable transaction with its alert type, ranked by amount within its month.

    The first matching rule sets the type: UMBRAL_CMF for a large amount, CLIENTE_BLOQUEADO for a blocked
    client, RECHAZO_ALTO_MONTO for a high-value rejection. Amount rules apply even if the client is unknown.
    """
    data = Dataset(spark, data_dir)
    return alerts.rank_alerts(data.transactions, data.clients)


def client_alert_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize alert types and amounts per client for compliance review."""
    data = Dataset(spark, data_dir)
    return alerts.summarize_alerts_by_client(data.transactions, data.clients)


def issue_monthly_report(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    year: int | None = None,
    month: int | None = None,
    run_time: datetime | None = None,
    database_url: str | None = None,
) -> DataFrame:
    """Build, hash, export and store the report for one month, by default the current one.

    The report is stored in the database if one is configured, otherwise in a clone of the reports table.
    Its parts go to the lake. Stored reports are never overwritten: if the ID exists, the new one is only exported.
    """
    data, lake = open_lake(spark, data_dir, output_dir, database_url)
    run_time = as_utc(run_time or utc_now())
    first_day = date(
        run_time.year if year is None else year,
        run_time.month if month is None else month,
        1,
    )
    periods = months_between(first_day, first_day)
    reporting.export_reports(data.transactions, data.clients, periods, run_time, lake)
    reports_table = data.writable("reportes_regulatorios", lake)
    if reporting.find_unissued_periods(periods, run_time, reports_table, lake):
        report = reporting.store_reports(periods, run_time, reports_table, lake)
    else:
        report = reporting.read_exported_reports(periods, run_time, lake)
    return report.select(*reporting.REPORT_COLUMNS)


def issue_missing_reports(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Issue a report for every month with transactions in one run, skipping existing report IDs.

    An ID combines the month and the time of day of ``run_time``. Returns the stored report for
    each ID; insertado indicates whether this run inserted it.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    run_time = as_utc(run_time or utc_now())
    reports_table = data.writable("reportes_regulatorios", lake)
    inserted = reporting.issue_absent_reports(
        data.transactions,
        data.clients,
        _list_months(data),
        run_time,
        reports_table,
        lake,
    )
    stored_df = reports_table.read().filter(F.col("reporte_id").isin(list(inserted)))
    return stored_df.select(
        "reporte_id",
        "periodo",
        "total_transacciones",
        "total_monto_clp",
        "total_alertas",
        "fecha_generacion",
        F.col("reporte_id")
        .isin([report_id for report_id, is_new in inserted.items() if is_new])
        .alias("insertado"),
        "hash_integridad",
    )


def issue_reports_in_parts(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Issue every month's report as an export and ordered parts, with no limit on document size.

    Intended for documents too large for a single column value, so no row is added to the reports table.
    Existing IDs are skipped. Returns the parts audit for each ID, as ``report_parts_audit`` does.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    run_time = as_utc(run_time or utc_now())
    periods = _list_months(data)
    if unissued := reporting.find_unissued_periods(
        periods, run_time, data.writable("reportes_regulatorios", lake), lake
    ):
        reporting.export_reports(
            data.transactions, data.clients, unissued, run_time, lake
        )
        reporting.store_parts(unissued, run_time, lake, without_rows=True)
    parts = lake.report_parts.read().filter(
        F.col("reporte_id").isin(reporting.report_ids(periods, run_time))
    )
    return audit_parts(parts, data.reports, data.transactions)


def _list_months(data: Dataset) -> list[str]:
    # Safe to collect: one row per calendar month, regardless of transaction volume.
    return [
        period
        for (period,) in data.transactions.select(month_of("ts")).distinct().collect()
    ]
