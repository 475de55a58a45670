"""Cross-row compliance checks for issues that row-level alert rules and table constraints miss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.rules import (
    is_suspicious,
    matching_condition_names,
    over_threshold,
)
from ledgerwatch.functions.tax_ids import has_valid_check_digit, normalized_tax_id
from ledgerwatch.operators.joins import lookup


def find_split_payments(transactions: DataFrame) -> DataFrame:
    """Find days on which a client's below-threshold payments in one currency sum to a reportable amount.

    Rejected and reversed payments are excluded because they moved no money.
    """
    unreported = transactions.filter(
        F.isnotnull("cliente_id") & ~over_threshold() & (is_suspicious() == 0)
    )
    daily_groups = unreported.groupBy(
        "cliente_id", F.col("ts").cast("date").alias("fecha"), "moneda"
    )
    return daily_groups.agg(*_activity_aggregates()).filter(
        over_threshold("monto_total")
    )


def find_third_party_account_activity(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Aggregate each client's activity on each known account owned by another client."""
    identified = transactions.dropna(subset=["cuenta_id", "cliente_id"])
    activity = identified.groupBy("cuenta_id", "cliente_id").agg(
        *_activity_aggregates()
    )
    owners = {"cuenta_id": accounts.selectExpr("cuenta_id", "cliente_id AS titular_id")}
    joined = lookup(activity, owners, spread_by=["cliente_id"], skewed_like=identified)
    return joined.filter("titular_id != cliente_id")


def find_invalid_tax_ids(clients: DataFrame) -> DataFrame:
    """Find clients whose tax ID is missing, malformed, duplicated or has an invalid check digit.

    Clients that share a tax ID get the same primer_cliente_id.
    """
    normalized = clients.select(
        "cliente_id", "rut", normalized_tax_id("rut").alias("tax_id")
    )
    duplicate_ids = (
        normalized.filter(F.isnotnull("tax_id"))
        .groupBy("tax_id")
        .agg(
            F.min("cliente_id").alias("primer_cliente_id"),
            F.count("*").alias("holders"),
        )
        .filter("holders > 1")
    )
    violations = {
        "SIN_RUT": F.isnull("rut"),
        "FORMATO_INVALIDO": F.isnotnull("rut") & F.isnull("tax_id"),
        "DIGITO_INCORRECTO": ~has_valid_check_digit("tax_id"),
        "COMPARTIDO": F.isnotnull("holders"),
    }
    return (
        lookup(normalized, {"tax_id": duplicate_ids}, spread_by=["cliente_id"])
        .select(
            "cliente_id",
            matching_condition_names(violations).alias("motivos"),
            "primer_cliente_id",
        )
        .filter(F.isnotnull("motivos"))
    )


def _activity_aggregates() -> list[Column]:
    return [
        F.count("*").alias("transacciones"),
        F.sum("monto").alias("monto_total"),
        F.min("ts").alias("primera_transaccion"),
        F.max("ts").alias("ultima_transaccion"),
    ]
