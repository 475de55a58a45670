"""Mergeable gold-layer monthly totals by state and currency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.functions.times import month_of
from ledgerwatch.operators.dedup import deduplicate_events
from ledgerwatch.operators.joins import anti_join_stored
from ledgerwatch.sources.tables import Lake
from ledgerwatch.sources.workspace import cached, materialize

GOLD_KEY = ("periodo", "estado", "moneda")

# The minimal event schema needed to compute the totals.
GOLD_EVENTS = schemas.struct(
    schemas.RECORD,
    event_id=schemas.TEXT,
    monto=schemas.DOUBLE,
    moneda=schemas.TEXT,
    estado=schemas.TEXT,
    ts=schemas.TIME,
)


def compute_monthly_totals(events: DataFrame) -> DataFrame:
    """Compute the monthly count, sum, mean, max and min of monto. A null ts gives a null periodo."""
    amount = F.col("monto").cast("double")
    return events.groupBy(month_of("ts").alias("periodo"), "estado", "moneda").agg(
        F.count("*").alias("total_transacciones"),
        F.sum(amount).alias("total_monto"),
        F.avg(amount).alias("monto_promedio"),
        F.max(amount).alias("monto_maximo"),
        F.min(amount).alias("monto_minimo"),
    )


def merge_totals(totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Merge the totals of two disjoint sets of events; agregadas counts the events in ``new_totals``."""
    increments = new_totals.withColumn("agregadas", F.col("total_transacciones"))
    combined = totals.withColumn("agregadas", F.lit(0)).unionByName(increments)
    return combined.groupBy(*GOLD_KEY).agg(
        F.sum("total_transacciones").alias("total_transacciones"),
        F.sum("total_monto").alias("total_monto"),
        (F.sum("total_monto") / F.sum("total_transacciones")).alias("monto_promedio"),
        F.max("monto_maximo").alias("monto_maximo"),
        F.min("monto_minimo").alias("monto_minimo"),
        F.sum("agregadas").alias("agregadas"),
    )


def filter_matching_periods(totals: DataFrame, reference: DataFrame) -> DataFrame:
    """Return the rows of ``totals`` whose periodo occurs in ``reference``, using a null-safe match."""
    periods = reference.select(F.col("periodo").alias("_periodo"))
    return totals.join(periods, F.expr("periodo <=> _periodo"), "left_semi")


def restate_totals(transactions: DataFrame, events: DataFrame, lake: Lake) -> DataFrame:
    """Merge valid ``events`` missing from the ledger into its monthly totals and return the result.

    The first run initializes the table from the ledger's totals. Merged events are persisted, so
    replaying them is idempotent. Each run derives the totals and the known IDs from the same
    ``transactions``, so an event loaded between runs is counted once, as a transaction. Only the
    monthly partitions whose counts change are overwritten.
    """
    merged_events = lake.table("eventos_agregados", GOLD_EVENTS)
    restated = lake.table("gold_corregido", schemas.MERGED_TOTALS, "periodo")
    closing_totals = lake.publish("gold_cierre", compute_monthly_totals(transactions))
    if not restated.exists():
        restated.overwrite(closing_totals.withColumn("agregadas", F.lit(0)))

    already_merged = merged_events.read()
    deduplicated = deduplicate_events(
        events.filter("ts IS NOT NULL").select(*GOLD_EVENTS.names)
    )
    new_events = deduplicated.join(already_merged, "event_id", "left_anti").withColumn(
        "fresh", F.lit(True)
    )
    all_events = materialize(
        new_events.unionByName(already_merged, allowMissingColumns=True)
    )
    missing_events = materialize(anti_join_stored(transactions, all_events, "event_id"))
    merged_events.append(missing_events.filter("fresh"))
    with cached(
        merge_totals(closing_totals, compute_monthly_totals(missing_events))
    ) as totals:
        changed = totals.join(
            restated.read(),
            [*GOLD_KEY, "total_transacciones", "agregadas"],
            "left_anti",
        )
        restated.replace_partitions(filter_matching_periods(totals, changed))

    change_type = F.expr("""
        CASE agregadas WHEN 0 THEN 'SIN_CAMBIO' WHEN total_transacciones THEN 'NUEVO'
                       ELSE 'CORREGIDO' END
    """)
    return restated.read().withColumn("cambio", change_type)
