"""Validation rules for promoting decoded messages to Silver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch import domain, schemas
from ledgerwatch.functions.costly import with_pushdown_barrier
from ledgerwatch.functions.rules import is_one_of, matching_condition_names
from ledgerwatch.functions.times import processing_time
from ledgerwatch.operators.events import is_blank, recomputed_hash, with_event_time


def _validation_failures() -> dict[str, Column]:
    """Return the failure conditions, keyed by rejection reason. No condition evaluates to null."""
    return {
        "SIN_EVENT_ID": F.isnull("event_id"),
        "SIN_MONTO": F.isnull("monto"),
        "MONTO_NO_POSITIVO": F.expr("monto IS NOT NULL AND monto <= 0"),
        "MONEDA_INVALIDA": ~is_one_of("moneda", domain.CURRENCIES),
        "ESTADO_INVALIDO": ~is_one_of("estado", domain.STATES),
        "SIN_TIMESTAMP": F.isnull("ts_texto"),
    }


def _rejection_reasons(failure_conditions: dict[str, Column]) -> Column:
    return F.when(is_blank(), "VACIO").otherwise(
        matching_condition_names(failure_conditions)
    )


def is_valid() -> Column:
    """Return a predicate that is true when a decoded message passes all Silver validation rules."""
    return ~F.greatest(*_validation_failures().values())


def filter_valid_events(decoded_df: DataFrame) -> DataFrame:
    """Return valid messages with their event time, keeping duplicates and unparseable timestamps."""
    return with_event_time(decoded_df.filter(is_valid())).select(
        *schemas.TYPED_EVENTS.names
    )


def to_silver(decoded_df: DataFrame) -> DataFrame:
    """Convert valid messages to Silver rows, adding the layer name and processing time."""
    return filter_valid_events(decoded_df).withColumns(
        {"capa": F.lit("SILVER"), "procesado_en": processing_time()}
    )


def to_quarantine(decoded_df: DataFrame) -> DataFrame:
    """Return the messages that :func:`to_silver` drops, with their raw text and all rejection reasons."""
    rejected_df = decoded_df.filter(~is_valid()).withColumn(
        "motivos", _rejection_reasons(_validation_failures())
    )
    return rejected_df.select(*schemas.QUARANTINE.names)


def verify_strictly(decoded_df: DataFrame) -> DataFrame:
    """Normalize the currency and add ``ts`` and ``motivos`` (rejection reasons, null for valid messages).

    In addition to the standard rules, a message must have a parseable timestamp and a hash
    that matches its original fields, before normalization.
    """
    normalized_df = with_event_time(decoded_df).withColumns(
        {
            "_intact": F.col("hash_evento") == recomputed_hash(),
            "moneda": F.upper(F.trim("moneda")),
        }
    )
    failure_conditions = _validation_failures() | {
        "TIMESTAMP_ILEGIBLE": F.expr("ts_texto IS NOT NULL AND ts IS NULL"),
        "SIN_HASH": F.isnull("hash_evento"),
        "HASH_ALTERADO": F.expr("_intact IS FALSE"),
    }
    return with_pushdown_barrier(
        normalized_df, "motivos", _rejection_reasons(failure_conditions)
    ).drop("_intact")
