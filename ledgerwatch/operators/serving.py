"""Load Silver into the append-only serving table and reconcile the two."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.concurrency import run_concurrently
from ledgerwatch.functions.rules import cents, matching_condition_names
from ledgerwatch.functions.times import processing_time
from ledgerwatch.operators.dedup import deduplicate_events
from ledgerwatch.operators.joins import (
    anti_join_stored,
    fits_broadcast,
    key_flags,
    lookup,
    prefilter_by_keys,
    split_candidates,
)
from ledgerwatch.sources.tables import AppendOnlyTable
from ledgerwatch.sources.workspace import materialize

_CONTENT_COLUMNS = (
    "cliente_id",
    "cuenta_id",
    "monto",
    "moneda",
    "estado",
    "ts",
    "hash_evento",
)


@dataclass(frozen=True)
class ServingLoader:
    """Appends to the serving table while enforcing its primary key, check and foreign key constraints.

    ``clients`` and ``accounts`` are called for every load, so a long-running job sees
    master data that was added after it started.
    """

    table: AppendOnlyTable
    clients: Callable[[], DataFrame]
    accounts: Callable[[], DataFrame]

    def load(self, events: DataFrame, set_aside: Callable[[DataFrame], None]) -> None:
        """Append the first loadable occurrence of each valid event that is not already in the table.

        Events that violate a constraint are passed to ``set_aside`` with their rejection reasons.
        The table is re-read on every call, so retries are idempotent. Validation and deduplication results
        are materialized in the shared directory, so a backlog of any size uses no executor memory. Large loads
        scan ``events`` several times to avoid shuffling most rows, so materialize it if it is expensive to compute.
        """
        dimensions = {"cliente_id": self.clients(), "cuenta_id": self.accounts()}
        existing_df = self.table.read()
        events = events.select(*schemas.TYPED_EVENTS.names)
        if fits_broadcast(events):
            suspect_df, clean_df = events, events.limit(0)
        else:
            suspect_df, clean_df = _split_suspect_events(
                events, dimensions, existing_df
            )
        validated_df = materialize(_with_rejection_reasons(suspect_df, dimensions))
        _, deduplicated_df = run_concurrently(
            validated_df.sparkSession,
            [
                lambda: set_aside(validated_df.filter(F.isnotnull("motivos"))),
                lambda: materialize(
                    deduplicate_events(validated_df.filter(F.isnull("motivos")))
                ),
            ],
        )
        new_df = anti_join_stored(
            existing_df, deduplicated_df.drop("motivos"), "event_id"
        ).unionByName(clean_df)
        output_df = new_df.withColumns(
            {"monto": cents("monto"), "procesado_en": processing_time()}
        )
        self.table.append(output_df.select(*schemas.TRANSACTIONS.names))


def _split_suspect_events(
    events: DataFrame, dimensions: Mapping[str, DataFrame], existing_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split events into (suspect, clean), shuffling only foreign keys and event ID hashes.

    A clean event passes validation, has no unknown foreign key, has no duplicates and is not yet stored.
    Hash collisions also mark events as suspect; suspect events are later compared by their actual ID.
    """
    id_hash = F.xxhash64("event_id").alias("_id_hash")
    hashes = events.select(id_hash).union(
        prefilter_by_keys(existing_df, events, "event_id").select(id_hash)
    )
    suspect_keys = {
        key: events.select(key)
        .dropna()
        .distinct()
        .join(dim_df.select(key), key, "left_anti")
        for key, dim_df in dimensions.items()
    }
    suspect_keys["_id_hash"] = hashes.groupBy("_id_hash").count().filter("count > 1")
    splits = split_candidates(
        events.select("*", id_hash),
        suspect_keys,
        or_else=F.greatest(*_validation_failures().values()),
    )
    suspect_df, clean_df = (df.drop("_id_hash") for df in splits)
    return materialize(suspect_df), clean_df


def _validation_failures() -> dict[str, Column]:
    """Return the row-level failure conditions, keyed by rejection reason."""
    return {
        "TIMESTAMP_ILEGIBLE": F.isnull("ts"),
        "SIN_HASH": F.isnull("hash_evento"),
        "MONTO_FUERA_DE_RANGO": F.coalesce(cents("monto"), F.lit(0)) <= 0,
    }


def _with_rejection_reasons(
    events: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    flags = {
        key: key_flags(dim_df, key, f"has_{key}") for key, dim_df in dimensions.items()
    }
    failure_conditions = _validation_failures() | {
        "CLIENTE_DESCONOCIDO": F.expr(
            "cliente_id IS NOT NULL AND has_cliente_id IS NULL"
        ),
        "CUENTA_DESCONOCIDA": F.expr("cuenta_id IS NOT NULL AND has_cuenta_id IS NULL"),
    }
    return lookup(events, flags, spread_by=schemas.RECORD_KEY).select(
        *schemas.TYPED_EVENTS.names,
        matching_condition_names(failure_conditions).alias("motivos"),
    )


def reconcile_with_serving(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Classify each valid event as missing, matching or mismatched in the serving table."""
    deduplicated_df = deduplicate_events(
        events, F.count("*").alias("copias")
    ).withColumn("monto", cents("monto"))
    source_df = deduplicated_df.select(
        "event_id", "copias", F.struct(*_CONTENT_COLUMNS).alias("sent")
    )
    target_df = transactions.select(
        "event_id", "procesado_en", F.struct(*_CONTENT_COLUMNS).alias("stored")
    )
    status = (
        F.when(F.isnull("stored"), "NO_CARGADO")
        .when(F.expr("sent <=> stored"), "IGUAL")
        .otherwise("DISTINTO")
    )
    return source_df.join(target_df, "event_id", "left").select(
        "event_id", "copias", status.alias("resultado"), "procesado_en"
    )
