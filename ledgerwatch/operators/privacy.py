"""PII masking, pseudonymization and anonymization for the audit tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ledgerwatch import schemas
from ledgerwatch.functions.privacy import hmac_pads, hmac_sha256, mask
from ledgerwatch.sources.workspace import small_frame

_PII_COLUMNS = ("nombre", "rut", "email")
_ID_COLUMNS = ("cliente_id", "cuenta_id")
_ERASED_NAME = "ANONIMIZADO"


def mask_clients(clients: DataFrame) -> DataFrame:
    """Mask each client's name, tax ID and email while preserving their format."""
    return clients.withColumns({name: mask(name) for name in _PII_COLUMNS})


def pseudonymize(df: DataFrame, secret: str) -> DataFrame:
    """Replace client and account IDs with HMACs and drop the PII columns.

    Also drops the event hash, because the ID space is small enough to brute-force IDs from it.
    """
    if not secret:
        raise ValueError("the pseudonym secret must not be empty")
    # Pass the key as data, since a literal would be exposed in query plans and event logs.
    key_df = small_frame(
        df.sparkSession,
        [hmac_pads(secret)],
        schemas.struct(inner=BinaryType(), outer=BinaryType()),
    )
    pads = [key_df.select(pad).scalar() for pad in key_df.columns]
    pseudonyms = {
        name: hmac_sha256(F.col(name), *pads)
        for name in _ID_COLUMNS
        if name in df.columns
    }
    return df.drop(*_PII_COLUMNS, "hash_evento").withColumns(pseudonyms)


def get_erasure_requests(requests: DataFrame) -> DataFrame:
    """Return each client who requested erasure, with the timestamp of their earliest request."""
    requests_by_client = requests.filter(F.isnotnull("anonimizar")).groupBy(
        F.col("anonimizar").alias("cliente_id")
    )
    return requests_by_client.agg(F.min("recibido_en").alias("solicitado_en"))


def anonymize_clients(clients: DataFrame, erasure_requests: DataFrame) -> DataFrame:
    """Return all clients, with PII irreversibly removed for those who requested erasure."""
    retain_pii = F.isnull("solicitado_en")
    redacted_columns = {name: F.when(retain_pii, F.col(name)) for name in _PII_COLUMNS}
    redacted_columns["nombre"] = redacted_columns["nombre"].otherwise(_ERASED_NAME)
    return (
        clients.join(erasure_requests, "cliente_id", "left")
        .withColumns(redacted_columns)
        .select(*clients.columns)
    )
