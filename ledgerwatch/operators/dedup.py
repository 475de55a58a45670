"""Deduplication by key, using aggregation so that hot keys are reduced before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.schemas import ARRIVAL_ORDER


def deduplicate_events(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Keep the first record per event_id in arrival order, computing ``extra_aggs`` over all its records."""
    return _deduplicate_by_key(events, "event_id", ARRIVAL_ORDER, F.min, extra_aggs)


def get_latest_predictions(predictions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each transaction's latest prediction, keyed by event_id, with ``extra_aggs`` over all its predictions."""
    keyed = predictions.withColumnRenamed("transaction_id", "event_id")
    return _deduplicate_by_key(
        keyed, "event_id", ("timestamp_prediccion", "id"), F.max, extra_aggs
    )


def _deduplicate_by_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    other_columns = [name for name in df.columns if name != key and name not in order]
    deduplicated = df.groupBy(key).agg(
        agg_func(F.struct(*order, *other_columns)).alias("_row"), *extra_aggs
    )
    return deduplicated.select("*", "_row.*").drop("_row")
