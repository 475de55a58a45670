"""Business rules as column expressions over transactions, events and predictions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch import domain

# Kept as SQL text because the published dashboard views are defined in SQL.
RISK_BAND_SQL = "CASE {} END".format(
    " ".join(
        f"WHEN probabilidad_sospechosa >= {min_score} THEN '{label}'"
        for min_score, label in domain.RISK_BANDS
    )
)
NEAR_MISS_SQL = (
    f"prediccion_binaria = 0 AND probabilidad_sospechosa > {domain.NEAR_MISS_SCORE}"
)


def is_one_of(code_col: str, allowed_codes: Sequence[str]) -> Column:
    """Check whether ``code_col`` exactly matches one of ``allowed_codes``. Nulls evaluate to false."""
    codes_sql = ", ".join(f"'{code}'" for code in allowed_codes)
    return F.expr(f"{code_col} IS NOT NULL AND {code_col} IN ({codes_sql})")


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the matching conditions in order, or null if none match."""
    names = [F.when(condition, name) for name, condition in conditions.items()]
    return F.nullif(F.concat_ws(",", *names), F.lit(""))


def cents(amount_col: str) -> Column:
    """Round ``amount_col`` half up to cents, returning null if it does not fit the ledger's DECIMAL(18, 2)."""
    return F.expr(f"try_cast({amount_col} AS DECIMAL(18, 2))")


def over_threshold(amount_col: str = "monto") -> Column:
    """Check whether ``amount_col`` meets or exceeds the reporting threshold."""
    return F.col(amount_col) >= domain.REPORTING_THRESHOLD


def amount_alert() -> Column:
    """Return the alert type based only on the transaction's amount and status, or null if none applies."""
    is_high_value_rejection = (F.col("estado") == "REJECTED") & (
        F.col("monto") >= domain.HIGH_REJECTION_THRESHOLD
    )
    return F.when(over_threshold(), domain.ALERT_OVER_THRESHOLD).when(
        is_high_value_rejection, domain.ALERT_HIGH_REJECTION
    )


def alert_type(amount_alert_type: Column | None = None) -> Column:
    """Return the alert type, taking the client's ``kyc_status`` into account, or null if none applies.

    Pass a precomputed :func:`amount_alert` column to classify rows that were aggregated
    before being joined to clients.
    """
    amount_alert_type = (
        amount_alert() if amount_alert_type is None else amount_alert_type
    )
    return (
        F.when(
            amount_alert_type == domain.ALERT_OVER_THRESHOLD,
            domain.ALERT_OVER_THRESHOLD,
        )
        .when(F.col("kyc_status") == "BLOCKED", domain.ALERT_BLOCKED_CLIENT)
        .otherwise(amount_alert_type)
    )


def is_suspicious() -> Column:
    """Return the ground-truth label: 1 if the transaction was rejected or reversed, otherwise 0."""
    return is_one_of("estado", domain.SUSPICIOUS_STATES).cast("int")


def risk_band() -> Column:
    """Map a prediction's score to its dashboard risk band."""
    return F.expr(RISK_BAND_SQL)


def state_counts() -> list[Column]:
    """Return aggregate expressions that count approved, rejected and reversed transactions."""
    states_by_alias = {
        "aprobadas": "APPROVED",
        "rechazadas": "REJECTED",
        "revertidas": "REVERSED",
    }
    return [
        F.count_if(F.col("estado") == state).alias(name)
        for name, state in states_by_alias.items()
    ]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or 0 if the denominator is zero or either is null."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator), F.lit(0.0))
