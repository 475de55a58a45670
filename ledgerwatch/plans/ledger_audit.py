"""Integrity audits of the append-only transaction and report tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.operators import ledger
from ledgerwatch.sources.dataset import DataDir, Dataset


def ledger_hash_verify(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the stored transactions that no longer match their source hash.

    ``motivo`` is MD5_ANTIGUO for rows from a legacy loader that hashed only the id, otherwise ALTERADA.
    """
    return ledger.find_hash_mismatches(Dataset(spark, data_dir).transactions)


def ledger_daily_digest(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute one digest per day to detect later changes to that day's transactions.

    Store the digests externally for later comparison. They are computed from each row's content,
    so tampering is detected even if the row's stored hash is also forged.
    """
    return ledger.compute_daily_digests(Dataset(spark, data_dir).transactions)


def compare_with_backup(
    spark: SparkSession, data_dir: DataDir, taken_at: datetime
) -> DataFrame:
    """List the transactions updated, deleted or inserted since the backup made at ``taken_at``.

    ``cambio`` is MODIFICADA (with the changed columns), ELIMINADA, RETROACTIVA (a new row backdated
    to before the backup) or AGREGADA. All but AGREGADA violate the append-only constraint.
    """
    data = Dataset(spark, data_dir)
    return ledger.diff_against_backup(data.backup, data.transactions, taken_at)


def compare_reports_with_backup(
    spark: SparkSession,
    data_dir: DataDir,
    taken_at: datetime,
    backup_path: str | None = None,
) -> DataFrame:
    """List the reports updated, deleted or inserted since the backup made at ``taken_at``.

    ``backup_path`` points to the backup's Parquet files and defaults to ``reportes_respaldo``. See
    ``compare_with_backup`` for the output. Documents are compared by SHA-256 to avoid shuffling
    them, and formatting-only differences count as changes.
    """
    data = Dataset(spark, data_dir)
    backup = spark.read.schema(schemas.WIDE_REPORTS).parquet(
        backup_path or data.path("reportes_respaldo")
    )
    previous, current = (
        reports.to(schemas.WIDE_REPORTS).withColumn(
            "contenido_json", F.sha2("contenido_json", 256)
        )
        for reports in (backup, data.reports)
    )
    return ledger.diff_against_backup(
        previous, current, taken_at, key="reporte_id", stored_at="fecha_generacion"
    )
