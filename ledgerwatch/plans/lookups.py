"""Audit queries over transactions, accounts, reports and predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators import lookups
from ledgerwatch.operators.alerts import get_largest_alerts
from ledgerwatch.operators.report_audit import list_recent_reports
from ledgerwatch.sources.dataset import DataDir, Dataset


def list_transactions(
    spark: SparkSession,
    data_dir: DataDir,
    account_id: str | None = None,
    state: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    limit: int = 50,
    offset: int = 0,
) -> DataFrame:
    """List one page of transactions, newest first. Every filter is optional."""
    _check_limit(limit, 500)
    if offset < 0:
        raise ValueError(f"offset must not be negative, but is {offset}")
    transactions = Dataset(spark, data_dir).transactions
    filtered = lookups.filter_transactions(
        transactions, account_id, state, first_day, last_day
    )
    return lookups.paginate_transactions(filtered, limit, offset)


def transaction_details(
    spark: SparkSession, data_dir: DataDir, event_id: str | None = None
) -> DataFrame:
    """Return transactions joined to their client and account, optionally filtered by ``event_id``.

    The client is the payer, who is not necessarily the account owner. Unmatched ids yield nulls.
    """
    data = Dataset(spark, data_dir)
    transactions = data.transactions
    clients = data.clients
    accounts = data.accounts
    if event_id is not None:
        transactions = lookups.get_row_by_key(transactions, "event_id", event_id)
        clients = lookups.get_referenced_row(clients, "cliente_id", transactions)
        accounts = lookups.get_referenced_row(accounts, "cuenta_id", transactions)
    return lookups.with_client_and_account(transactions, clients, accounts)


def account_statistics(
    spark: SparkSession, data_dir: DataDir, account_id: str | None = None
) -> DataFrame:
    """Return accounts with their owner and lifetime statistics, optionally filtered by ``account_id``.

    Transactions of every status are included. Accounts with no transactions show zeros.
    """
    data = Dataset(spark, data_dir)
    accounts = data.accounts
    clients = data.clients
    transactions = data.transactions
    if account_id is not None:
        accounts = lookups.get_row_by_key(accounts, "cuenta_id", account_id)
        clients = lookups.get_referenced_row(clients, "cliente_id", accounts)
        transactions = lookups.filter_transactions(transactions, account_id)
    return lookups.build_account_overview(accounts, clients, transactions)


def reports_latest(
    spark: SparkSession, data_dir: DataDir, limit: int = 12
) -> DataFrame:
    """List the most recent reports with their totals and a basic integrity label.

    The label only checks that the hash has the expected length; ``report_seal_verify`` recomputes
    the hash.
    """
    _check_limit(limit, 50)
    return list_recent_reports(Dataset(spark, data_dir).reports, limit)


def stored_report(spark: SparkSession, data_dir: DataDir, report_id: str) -> DataFrame:
    """Return one report as stored, including its document, or no rows if the id is not found."""
    return Dataset(spark, data_dir).reports.filter(F.col("reporte_id") == report_id)


def alerts_top(spark: SparkSession, data_dir: DataDir, limit: int = 50) -> DataFrame:
    """List the largest regulatory alerts of all time."""
    _check_limit(limit, 200)
    data = Dataset(spark, data_dir)
    return get_largest_alerts(data.transactions, data.clients, limit)


def predictions_top(
    spark: SparkSession,
    data_dir: DataDir,
    limit: int = 50,
    suspicious_only: bool | None = None,
) -> DataFrame:
    """List the top predictions by score: overall, suspicious only, or both lists by default."""
    _check_limit(limit, 200)
    predictions = Dataset(spark, data_dir).predictions

    def get_top(filter_suspicious: bool) -> DataFrame:
        top_predictions = lookups.get_top_predictions(
            predictions, limit, filter_suspicious
        )
        return top_predictions.select(
            F.lit(filter_suspicious).alias("solo_sospechosas"), "*"
        )

    return (
        get_top(False).union(get_top(True))
        if suspicious_only is None
        else get_top(suspicious_only)
    )


def suspicious_case_review(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the transactions the model currently flags, with client and account details for review.

    Only the latest prediction is used; ``evaluaciones`` is the transaction's prediction count.
    """
    data = Dataset(spark, data_dir)
    return lookups.get_flagged_transactions(
        data.predictions, data.transactions, data.clients, data.accounts
    )


def _check_limit(limit: int, max_limit: int) -> None:
    if not 1 <= limit <= max_limit:
        raise ValueError(f"limit must be from 1 to {max_limit}, not {limit}")
