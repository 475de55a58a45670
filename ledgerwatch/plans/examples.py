"""Example invocations of the parameterized jobs, with arguments that suit the sample data."""

import secrets
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.plans import (
    end_to_end,
    lakehouse,
    ledger_audit,
    lookups,
    model_training,
    privacy,
    regulatory,
)


def transactions_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows 11 to 60 of the most active account's approved transactions over thirteen months."""
    return lookups.list_transactions(
        spark,
        data_dir,
        account_id="CTA-000000001",
        state="approved",
        first_day=date(2024, 3, 1),
        last_day=date(2025, 3, 31),
        limit=50,
        offset=10,
    )


def period_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for every month, including empty months from December 2023 to July 2025."""
    return regulatory.statistics_by_month(
        spark, data_dir, date(2023, 12, 1), date(2025, 7, 31)
    )


def period_transactions_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the transactions underlying the March 2025 report."""
    return regulatory.month_extract(spark, data_dir, year=2025, month=3)


def regulatory_report_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue the March 2025 report with a run time of 08:30 on 1 July 2025."""
    run_time = datetime(2025, 7, 1, 8, 30)
    return regulatory.issue_monthly_report(
        spark, data_dir, year=2025, month=3, run_time=run_time
    )


def regulatory_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill reports for all months with a run time of 02:00 on 1 July 2025."""
    return regulatory.issue_missing_reports(
        spark, data_dir, run_time=datetime(2025, 7, 1, 2)
    )


def regulatory_report_in_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue all monthly reports in parts and audit those parts, with a run time of 08:30 on 1 July 2025."""
    return regulatory.issue_reports_in_parts(
        spark, data_dir, run_time=datetime(2025, 7, 1, 8, 30)
    )


def immutability_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ledger with its backup from 1 July 2024."""
    return ledger_audit.compare_with_backup(
        spark, data_dir, taken_at=datetime(2024, 7, 1)
    )


def medallion_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test restart recovery by stopping the streams at the end of September 2025."""
    return lakehouse.restart_drill(spark, data_dir, stop_at=datetime(2025, 10, 1))


def fraud_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all transactions from 2025 onward with a model trained on data through 2024."""
    return model_training.score_new_transactions(
        spark, data_dir, first_day=date(2025, 1, 1), run_time=datetime(2025, 8, 1)
    )


def pseudonymized_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export data pseudonymized with a random, ephemeral secret, so it cannot be linked to other exports."""
    return privacy.export_pseudonymized(spark, data_dir, secret=secrets.token_hex(32))


def report_immutability_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reports with their backup from 1 January 2025."""
    return ledger_audit.compare_reports_with_backup(
        spark, data_dir, taken_at=datetime(2025, 1, 1)
    )


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test compacting the lake at the end of September 2025."""
    return lakehouse.compaction_drill(spark, data_dir, compact_at=datetime(2025, 10, 1))


def month_close_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the month-end close for all months with new transactions, with a run time of 08:30 on 1 January 2026."""
    return end_to_end.close_months(
        spark, data_dir, run_time=datetime(2026, 1, 1, 8, 30)
    )
