"""Privacy jobs: masking and pseudonymisation for non-production use, and client data erasure."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.concurrency import run_concurrently
from ledgerwatch.operators import privacy
from ledgerwatch.operators.joins import anti_join_stored, lookup
from ledgerwatch.sources.dataset import DataDir, open_lake


def masked_client_copy(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the clients table with names, tax ids and emails masked.

    Masking preserves length and punctuation, so the copy is realistic enough for development.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    return lake.publish("clientes_enmascarados", privacy.mask_clients(data.clients))


def export_pseudonymized(
    spark: SparkSession, data_dir: DataDir, secret: str, output_dir: str | None = None
) -> DataFrame:
    """Export pseudonymised transactions, clients and accounts, and join them to show the keys still match.

    Pseudonyms are deterministic for a given ``secret``, which is never persisted. The tables are
    written to ``seudonimos`` without names, tax ids, emails or event hashes.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    exports = [
        partial(
            lake.publish,
            f"seudonimos/{name}",
            privacy.pseudonymize(data.read(name), secret),
        )
        for name in ("transacciones_procesadas", "clientes", "cuentas")
    ]
    transactions, clients, accounts = run_concurrently(spark, exports)
    dimensions = {
        "cliente_id": clients.select("cliente_id", "kyc_status"),
        "cuenta_id": accounts.select("cuenta_id", "tipo_cuenta"),
    }
    return lookup(transactions, dimensions).selectExpr(
        "event_id",
        "cliente_id AS cliente_seudonimo",
        "cuenta_id AS cuenta_seudonimo",
        "monto",
        "estado",
        "kyc_status",
        "tipo_cuenta",
    )


def client_erasure(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Anonymise clients who requested erasure in a copy of the clients table, retaining their transactions.

    Requests are first appended to an erasure log, which is then used to rewrite the copy. This makes
    a failed run safe to retry, and keeps an erasure in effect after its request has been purged.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    erasure_log = lake.table("anonimizaciones", schemas.ERASURES)
    erasure_log.append(
        anti_join_stored(
            erasure_log.read(),
            privacy.get_erasure_requests(data.requests),
            "cliente_id",
        )
    )
    erasures = erasure_log.read()
    anonymized_clients = lake.publish(
        "clientes_anonimizados", privacy.anonymize_clients(data.clients, erasures)
    )
    transaction_counts = data.transactions.groupBy("cliente_id").count()
    return (
        anonymized_clients.join(erasures, "cliente_id", "left")
        .join(transaction_counts, "cliente_id", "left")
        .select(
            "cliente_id",
            "nombre",
            "rut",
            "email",
            "kyc_status",
            F.isnotnull("solicitado_en").alias("anonimizado"),
            "solicitado_en",
            F.zeroifnull("count").alias("transacciones_conservadas"),
        )
    )
