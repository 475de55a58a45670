"""Identify and summarize transactions that must be reported to the regulator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch import domain, schemas
from ledgerwatch.functions.rules import alert_type, amount_alert
from ledgerwatch.functions.times import month_of
from ledgerwatch.operators.joins import fits_broadcast, lookup, prefilter_by_keys
from ledgerwatch.operators.ordering import top_rows, with_position


def alert_order() -> list[Column | str]:
    """Return the sort order for alerts: amount descending, then event id."""
    return [F.desc("monto"), "event_id"]


def blocked(clients: DataFrame) -> DataFrame:
    """Filter to blocked clients. Only they affect the alert type, so the join input is much smaller."""
    return clients.filter("kyc_status = 'BLOCKED'").select("cliente_id", "kyc_status")


def find_alerts(transactions: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the transactions that trigger an alert, with the alert type and the client's KYC status."""
    statuses = clients.select("cliente_id", "kyc_status")
    if not fits_broadcast(statuses):
        transactions = prefilter_by_keys(
            transactions, blocked(clients), "cliente_id", F.isnotnull(amount_alert())
        )
    joined = lookup(transactions, {"cliente_id": statuses})
    return joined.withColumn("tipo_alerta", alert_type()).filter(
        F.isnotnull("tipo_alerta")
    )


def rank_alerts(transactions: DataFrame, clients: DataFrame) -> DataFrame:
    """Return all alerts, ranked within each month."""
    projected = transactions.select(
        "event_id", "cliente_id", "monto", "moneda", "estado", "ts"
    )
    alerts = find_alerts(projected, clients)
    ranked = with_position(
        alerts.withColumn("periodo", month_of("ts")), alert_order(), ["periodo"]
    )
    return ranked.select("periodo", "posicion", *alerts.columns)


def get_largest_alerts(
    transactions: DataFrame, clients: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` alerts by amount across all periods.

    Amount-based alerts do not depend on client data. If there are at least ``limit`` of them, they set
    a lower bound on the result's amounts, so only the few transactions at or above it are joined.
    """
    candidates = transactions.select(*schemas.SOURCE_EVENTS.names)
    amount_alerts = candidates.filter(F.isnotnull(amount_alert())).select("monto")
    top_amounts = amount_alerts.orderBy(F.desc("monto")).take(limit)
    if len(top_amounts) == limit:
        candidates = candidates.filter(F.col("monto") >= top_amounts[-1].monto)
    return top_rows(find_alerts(candidates, clients), alert_order(), limit)


def summarize_alerts_by_client(
    transactions: DataFrame, clients: DataFrame
) -> DataFrame:
    """Summarize alert counts by type, total alerted amount and alert timing for each client with alerts."""
    client_transactions = transactions.filter(F.isnotnull("cliente_id"))
    activity = _aggregate_monthly_activity(
        client_transactions, clients.select("cliente_id", "kyc_status")
    )
    has_alert = F.isnotnull("tipo_alerta")
    alert_types = (
        domain.ALERT_OVER_THRESHOLD,
        domain.ALERT_BLOCKED_CLIENT,
        domain.ALERT_HIGH_REJECTION,
    )
    summary = activity.groupBy("cliente_id", "kyc_status").agg(
        F.sum("filas").alias("total_transacciones"),
        *(
            F.expr(f"sum(IF(tipo_alerta = '{kind}', filas, 0))").alias(kind.lower())
            for kind in alert_types
        ),
        F.sum(F.when(has_alert, F.col("monto")))
        .cast(schemas.TOTAL_MONEY)
        .alias("monto_alertado"),
        F.count_distinct(F.when(has_alert, F.col("periodo"))).alias(
            "periodos_con_alerta"
        ),
        F.max(F.when(has_alert, F.col("ts"))).alias("ultima_alerta"),
    )
    return summary.filter("periodos_con_alerta > 0")


def summarize_by_month(transactions: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the transaction count, total amount and alert count for each month."""
    return (
        _aggregate_monthly_activity(transactions, blocked(clients))
        .groupBy("periodo")
        .agg(
            F.sum("filas").alias("transacciones"),
            F.sum("monto").cast(schemas.TOTAL_MONEY).alias("monto"),
            F.expr("sum(IF(tipo_alerta IS NULL, 0, filas))").alias("alertas"),
        )
    )


def _aggregate_monthly_activity(
    transactions: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Compute totals per client, month and alert type, aggregating before the join to avoid skew from busy clients."""
    group_keys = [
        "cliente_id",
        month_of("ts").alias("periodo"),
        amount_alert().alias("by_amount"),
    ]
    totals = transactions.groupBy(*group_keys).agg(
        F.count("*").alias("filas"),
        F.sum("monto").alias("monto"),
        F.max("ts").alias("ts"),
    )
    joined = totals.join(statuses, "cliente_id", "left")
    return joined.withColumn("tipo_alerta", alert_type(F.col("by_amount")))
