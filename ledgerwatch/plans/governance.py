"""Security audit jobs: sensitive columns, PII in predictions, and role privileges."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.concurrency import run_concurrently
from ledgerwatch.operators import governance
from ledgerwatch.sources.catalog import list_lake_columns
from ledgerwatch.sources.database import AUDIT_TABLES
from ledgerwatch.sources.dataset import DataDir, Dataset, open_lake


def security_audit(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Run all three checks, overwrite the stored report with their findings, and return its summary.

    The report consists of four tables under ``seguridad``. Only a forbidden privilege sets the overall
    status to alert; sensitive and PII columns are counted for review.
    """
    dataset, lake = open_lake(spark, data_dir, output_dir)
    sensitive_columns = governance.find_sensitive_columns(dataset.column_catalog)
    pii_columns = governance.audit_prediction_columns(dataset.column_catalog).filter(
        "dato_personal"
    )
    findings = {
        "columnas_sensibles": sensitive_columns.orderBy(
            "table_schema", "table_name", "column_name"
        ),
        "datos_personales": pii_columns.orderBy("table_schema", "ordinal_position"),
        "roles": governance.audit_roles(dataset.role_policies, dataset.grants),
    }
    published_dfs = run_concurrently(
        spark,
        [
            partial(lake.publish, f"seguridad/{name}", df)
            for name, df in findings.items()
        ],
    )
    return lake.publish("seguridad/resumen", governance.summarize_audit(*published_dfs))


def sensitive_column_scan(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List database columns whose names suggest personal or financial data, with the reason.

    The reason is the first entry in ``domain.SENSITIVE_WORDS`` that is a substring of the name, so
    false positives are possible. System schemas are excluded.
    """
    return governance.find_sensitive_columns(Dataset(spark, data_dir).column_catalog)


def prediction_personal_data_check(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check every column of the prediction tables, which must not contain PII."""
    return governance.audit_prediction_columns(Dataset(spark, data_dir).column_catalog)


def role_policy_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each audited role's privileges with those its policy allows and requires.

    Each forbidden privilege triggers an alert. Missing privileges are informational and are listed
    only for roles with at least one privilege.
    """
    dataset = Dataset(spark, data_dir)
    return governance.audit_roles(dataset.role_policies, dataset.grants)


def forbidden_grants(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the grants to revoke so that every role complies with its policy."""
    dataset = Dataset(spark, data_dir)
    return governance.find_forbidden_grants(dataset.role_policies, dataset.grants)


def sensitive_access_exposure(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize how much sensitive data each database role can read or modify."""
    dataset = Dataset(spark, data_dir)
    return governance.summarize_exposure_by_role(dataset.grants, dataset.column_catalog)


def lake_catalog_scan(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Catalog the audit tables from their actual file schemas and flag sensitive columns."""
    return governance.with_sensitivity(
        list_lake_columns(Dataset(spark, data_dir), AUDIT_TABLES)
    )
