"""Sensitive data discovery and access audits for database roles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch import domain
from ledgerwatch.functions.privacy import first_matching_word
from ledgerwatch.functions.rules import is_one_of
from ledgerwatch.operators.joins import lookup

_PREDICTION_TABLE = "predicciones_modelo"
_TABLE_KEY = ("table_schema", "table_name")
_WRITE_PRIVILEGES = ("INSERT", "UPDATE", "DELETE", "TRUNCATE")


def with_sensitivity(columns: DataFrame) -> DataFrame:
    """Add razon, the first sensitive keyword matched in the column name, or null if none match."""
    return columns.withColumn(
        "razon", first_matching_word("column_name", domain.SENSITIVE_WORDS)
    )


def find_sensitive_columns(catalog: DataFrame) -> DataFrame:
    """Find columns outside system schemas whose names suggest personal or financial data."""
    business_columns = catalog.filter(~is_one_of("table_schema", domain.SYSTEM_SCHEMAS))
    return (
        with_sensitivity(business_columns)
        .filter(F.isnotnull("razon"))
        .drop("ordinal_position")
    )


def audit_prediction_columns(catalog: DataFrame) -> DataFrame:
    """List the columns of all prediction tables, flagging those whose names indicate PII."""
    is_pii = F.isnotnull(first_matching_word("column_name", domain.PERSONAL_WORDS))
    columns = (
        catalog.filter(F.col("table_name") == _PREDICTION_TABLE)
        .drop("table_name")
        .withColumn("dato_personal", is_pii)
    )
    table_exposure = columns.groupBy("table_schema").agg(
        F.bool_or("dato_personal").alias("tabla_expuesta")
    )
    return lookup(columns, {"table_schema": table_exposure}, spread_by=["column_name"])


def audit_roles(policies: DataFrame, grants: DataFrame) -> DataFrame:
    """Report the granted, forbidden and missing privileges of each audited role."""
    # The collected set stays small: a role has only a few privilege types, regardless of table count.
    role_privileges = (
        grants.groupBy(F.col("grantee").alias("rol"))
        .agg(F.collect_set("privilege_type").alias("held"))
        .join(policies, "rol", "left_semi")
    )
    forbidden = F.array_intersect("held", "no_debe_tener")
    missing = F.when(F.array_size("held") > 0, F.array_except("debe_tener", "held"))
    return policies.join(role_privileges, "rol", "left").select(
        "rol",
        F.isnotnull("held").alias("existe"),
        _format_privileges(F.col("held")).alias("permisos"),
        _format_privileges(forbidden).alias("prohibidos"),
        _format_privileges(missing).alias("faltantes"),
        F.zeroifnull(F.array_size(forbidden)).cast("long").alias("alertas"),
    )


def find_forbidden_grants(policies: DataFrame, grants: DataFrame) -> DataFrame:
    """Return the distinct grants that violate their role's policy."""
    rules = {"grantee": policies.selectExpr("rol AS grantee", "no_debe_tener")}
    is_forbidden = F.array_contains("no_debe_tener", F.col("privilege_type"))
    return (
        lookup(grants, rules, spread_by=_TABLE_KEY)
        .filter(is_forbidden)
        .select(*grants.columns)
        .distinct()
    )


def summarize_exposure_by_role(grants: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the sensitive tables and columns each role can read, and the sensitive tables it can modify."""
    sensitive_tables = (
        find_sensitive_columns(catalog)
        .groupBy(*_TABLE_KEY)
        .agg(F.count("*").alias("sensitive"))
    )
    access = grants.groupBy("grantee", *_TABLE_KEY).agg(
        F.bool_or(F.col("privilege_type") == "SELECT").alias("reads"),
        F.bool_or(is_one_of("privilege_type", _WRITE_PRIVILEGES)).alias("writes"),
    )
    return (
        lookup(access, {_TABLE_KEY: sensitive_tables}, spread_by=["grantee"])
        .groupBy("grantee")
        .agg(
            F.expr("count_if(reads AND sensitive > 0) AS tablas_legibles"),
            F.expr(
                "zeroifnull(sum(sensitive) FILTER (WHERE reads)) AS columnas_legibles"
            ),
            F.expr("count_if(writes AND sensitive > 0) AS tablas_modificables"),
        )
    )


def summarize_audit(
    sensitive_columns: DataFrame, pii_columns: DataFrame, roles: DataFrame
) -> DataFrame:
    """Return a single row with the finding counts of the three checks and the overall status."""
    findings = (
        sensitive_columns.selectExpr("'sensitive' AS kind", "0L AS alertas")
        .union(pii_columns.selectExpr("'personal'", "0L"))
        .union(roles.selectExpr("'role'", "alertas"))
    )
    return findings.selectExpr(
        "count_if(kind = 'sensitive') AS columnas_sensibles",
        "count_if(kind = 'personal') AS columnas_personales",
        "count_if(kind = 'role') AS roles_verificados",
        "zeroifnull(sum(alertas)) AS alertas_permisos",
        "IF(sum(alertas) > 0, 'REVISAR ALERTAS ANTERIORES', 'SIN ALERTAS CRÍTICAS') AS estado_general",
    )


def _format_privileges(privileges: Column) -> Column:
    return F.concat_ws(",", F.sort_array(privileges))
