"""Data quality checks for the audit tables' not-null, value range, unique and foreign key constraints."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch import domain


class Rule(NamedTuple):
    """A constraint on one field, with the SQL predicate that matches rows violating it."""

    field: str
    kind: str
    broken_when: str


def _not_null_rules(*fields: str) -> list[Rule]:
    return [Rule(field, "NO_NULO", f"{field} IS NULL") for field in fields]


def _check_rule(field: str, condition: str) -> Rule:
    return Rule(field, "DOMINIO", f"{field} IS NOT NULL AND ({condition}) IS NOT TRUE")


def _allowed_values_rule(field: str, allowed_values: tuple[str, ...]) -> Rule:
    return _check_rule(field, f"{field} IN {allowed_values}")


EVENT_RULES = (
    *_not_null_rules("event_id", "monto", "estado", "hash_evento"),
    _check_rule("monto", "try_cast(monto AS DECIMAL(18, 2)) > 0"),
    _check_rule("moneda", "length(rtrim(moneda)) <= 3"),
    _allowed_values_rule("estado", domain.STATES),
)
CLIENT_RULES = (
    *_not_null_rules("cliente_id", "nombre"),
    _allowed_values_rule("kyc_status", domain.KYC_STATUSES),
)
ACCOUNT_RULES = (
    *_not_null_rules("cuenta_id", "cliente_id"),
    _allowed_values_rule("tipo_cuenta", domain.ACCOUNT_TYPES),
)


def extract_request_fields(requests: DataFrame, entity: str) -> DataFrame:
    """Flatten the ``cliente`` or ``cuenta`` struct, returning one row per request that has it."""
    with_entity = requests.filter(F.isnotnull(entity))
    return with_entity.select("solicitud_id", "recibido_en", f"{entity}.*").distinct()


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true for rows violating at least one rule."""
    return F.expr(" OR ".join(f"({rule.broken_when})" for rule in rules))


def find_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row (campo, regla, fila) per violation, with the full invalid row as JSON."""
    checks_sql = ", ".join(
        f"struct('{rule.field}' AS campo, '{rule.kind}' AS regla, {rule.broken_when} AS broken)"
        for rule in rules
    )
    invalid_rows = df.filter(violates_any(rules))
    check_results = invalid_rows.selectExpr(
        f"inline(array({checks_sql}))", "to_json(struct(*)) AS fila"
    )
    return check_results.filter("broken").drop("broken")


def count_evaluated_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row (campo, regla, evaluadas) per rule, with the number of rows evaluated."""
    rules_sql = ", ".join(
        f"struct('{rule.field}' AS campo, '{rule.kind}' AS regla)" for rule in rules
    )
    return df.selectExpr("count(*) AS evaluadas").selectExpr(
        f"inline(array({rules_sql}))", "evaluadas"
    )


def find_duplicate_keys(
    stored: DataFrame, requested: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find values of the unique ``keys`` that occur more than once across stored rows and requests."""
    combined = stored.select(*keys).unionByName(
        requested.select(*keys, "solicitud_id"), allowMissingColumns=True
    )
    return (
        combined.unpivot("solicitud_id", list(keys), "clave", "valor")
        .filter(F.isnotnull("valor"))
        .groupBy("clave", "valor")
        .agg(
            F.count_if(F.isnull("solicitud_id")).alias("almacenadas"),
            F.count("solicitud_id").alias("solicitadas"),
            F.min("solicitud_id").alias("primera_solicitud"),
        )
        .filter("almacenadas + solicitadas > 1")
    )


def find_orphan_keys(
    children: DataFrame, foreign_key: str, parents: DataFrame, key: str
) -> DataFrame:
    """Find non-null foreign key values that have no parent row, with a row count for each.

    Aggregating before the join leaves one row per value, so hot keys cannot skew the join.
    """
    grouped = children.filter(F.isnotnull(foreign_key)).groupBy(
        F.col(foreign_key).alias("valor")
    )
    key_counts = grouped.agg(F.count("*").alias("filas"))
    return key_counts.join(
        parents.select(F.col(key).alias("valor")), "valor", "left_anti"
    )
