"""Audit queries for transactions, accounts, predictions and flagged cases."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.functions.rules import safe_divide, risk_band, state_counts
from ledgerwatch.functions.times import time_literal
from ledgerwatch.operators.dedup import get_latest_predictions
from ledgerwatch.operators.joins import lookup
from ledgerwatch.operators.ordering import top_rows
from ledgerwatch.sources.workspace import small_frame


def filter_transactions(
    transactions: DataFrame,
    account_id: str | None = None,
    state: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return the transactions that match all given filters. Both date bounds are inclusive."""
    if account_id is not None:
        transactions = transactions.filter(F.col("cuenta_id") == account_id)
    if state is not None:
        transactions = transactions.filter(F.col("estado") == state.upper())
    if first_day is not None:
        transactions = transactions.filter(F.col("ts") >= time_literal(first_day))
    if last_day is not None:
        transactions = transactions.filter(
            F.col("ts") < time_literal(last_day + timedelta(days=1))
        )
    return transactions


def paginate_transactions(
    transactions: DataFrame, limit: int, offset: int
) -> DataFrame:
    """Return one page of transactions. The sort is deterministic, so pages never overlap or skip rows."""
    page = top_rows(
        transactions.drop("procesado_en"), [F.desc("ts"), "event_id"], limit, offset
    )
    return page.withColumn("posicion", F.col("posicion").cast("long"))


def with_client_and_account(
    transactions: DataFrame, clients: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Add the client's name and KYC status and the account's type and balance, or null if unmatched."""
    return lookup(transactions, _lookup_dimensions(clients, accounts))


def get_row_by_key(table: DataFrame, key: str, value: str | None) -> DataFrame:
    """Return the row whose unique ``key`` equals ``value``, if any.

    The row is collected into a new DataFrame so the optimizer knows it is small when planning joins.
    """
    matches = table.filter(F.col(key) == F.lit(value)).take(1)
    return small_frame(table.sparkSession, matches, table.schema)


def get_referenced_row(table: DataFrame, key: str, source: DataFrame) -> DataFrame:
    """Return the row of ``table``, if any, that ``source`` (a :func:`get_row_by_key` result) references by ``key``."""
    source_row = source.first()
    return get_row_by_key(table, key, source_row[key] if source_row else None)


def compute_account_totals(transactions: DataFrame) -> DataFrame:
    """Compute lifetime statistics for each account with transactions. Also supports streaming DataFrames."""
    return (
        transactions.filter(F.isnotnull("cuenta_id"))
        .groupBy("cuenta_id")
        .agg(
            F.count("*").alias("total_transacciones"),
            F.sum("monto").alias("monto_total"),
            safe_divide(F.sum("monto"), F.count("*")).alias("monto_promedio"),
            F.max("monto").alias("monto_maximo"),
            *state_counts(),
            F.min("ts").alias("primera_transaccion"),
            F.max("ts").alias("ultima_transaccion"),
        )
    )


def build_account_overview(
    accounts: DataFrame, clients: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return every account with its owner and statistics; counts and amounts are zero if it has no transactions."""
    owners = {"cliente_id": clients.select("cliente_id", "nombre", "kyc_status")}
    account_details = lookup(accounts, owners, spread_by=["cuenta_id"]).select(
        "cuenta_id", "tipo_cuenta", "saldo", "nombre", "kyc_status"
    )
    return account_details.join(
        compute_account_totals(transactions), "cuenta_id", "left"
    ).fillna(0)


def get_top_predictions(
    predictions: DataFrame, limit: int, suspicious_only: bool
) -> DataFrame:
    """Return the top ``limit`` predictions by score, optionally only those classified as suspicious."""
    if suspicious_only:
        predictions = predictions.filter("prediccion_binaria = 1")
    return top_rows(predictions, [F.desc("probabilidad_sospechosa"), "id"], limit)


def get_flagged_transactions(
    predictions: DataFrame,
    transactions: DataFrame,
    clients: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Return transactions flagged by their latest prediction, with score, client and account details."""
    latest = get_latest_predictions(predictions, F.count("*").alias("evaluaciones"))
    flagged = transactions.join(latest.filter("prediccion_binaria = 1"), "event_id")
    return lookup(
        flagged, _lookup_dimensions(clients, accounts), skewed_like=transactions
    ).select(
        *schemas.SOURCE_EVENTS.names,
        "kyc_status",
        "tipo_cuenta",
        "probabilidad_sospechosa",
        "timestamp_prediccion",
        "evaluaciones",
        risk_band().alias("rango_riesgo"),
    )


def _lookup_dimensions(clients: DataFrame, accounts: DataFrame) -> dict[str, DataFrame]:
    return {
        "cliente_id": clients.select("cliente_id", "nombre", "kyc_status"),
        "cuenta_id": accounts.select("cuenta_id", "tipo_cuenta", "saldo"),
    }
