"""Distributed row numbers and running totals for groups too large for a single task.

A window function processes each group in one task. These operators instead
range-partition the rows, aggregate each partition independently, and offset every
row by the totals of the preceding partitions. The partitions are materialized first
so that both steps, and any retried task, see the same boundaries.

``partition_by`` is intended for a few large groups, such as calendar months, and its
columns must not be null. The offsets are collected once and broadcast, and have at
most one row per partition plus one per group, regardless of data size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.sources.workspace import materialize, small_frame

# Maximum offset + limit for which a single task merges the top rows of every partition.
_MAX_TOP_ROWS = 10_000


def top_rows(
    df: DataFrame, order: Sequence[Column | str], limit: int, offset: int = 0
) -> DataFrame:
    """Return up to ``limit`` rows after ``offset``, with their row number in ``order`` as posicion."""
    if offset + limit > _MAX_TOP_ROWS:
        page = with_position(df, order).filter(
            F.col("posicion").between(offset + 1, offset + limit)
        )
        return page.select("posicion", *df.columns).orderBy("posicion")
    page = df.orderBy(*order).limit(offset + limit)
    row_number = F.row_number().over(Window.orderBy(*order))
    return page.select(row_number.alias("posicion"), "*").filter(
        F.col("posicion") > offset
    )


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    name: str = "posicion",
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order``, which must have no ties."""
    sort_keys = [*partition_by, *order]
    return with_serial(
        df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        name,
        partition_by,
    )


def with_serial(
    df: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers per group in existing row order. Groups must be contiguous."""
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    partitioned = materialize(df.withColumns(id_columns))
    keys = [*partition_by, "_slice"]
    partition_stats = partitioned.groupBy(*keys).agg(
        F.count("*").alias("size"), F.max("_row").alias("last")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*partition_by).orderBy("_slice")
    )
    partition_offsets = partition_stats.select(
        *keys, (cumulative_count - F.col("last")).alias("_shift")
    )
    row_number = F.col("_row") + F.col("_shift")
    offset_lookup = small_frame(
        df.sparkSession, partition_offsets.collect(), partition_offsets.schema
    )
    return partitioned.join(F.broadcast(offset_lookup), keys).select(
        *df.columns, row_number.alias(name)
    )


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    totals: Mapping[str, str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add running totals, where ``totals`` maps each output name to a non-null input column.

    Rows that tie in ``order`` are included in each other's totals.
    """
    range_partitioned = df.repartitionByRange(*partition_by, *order)
    partitioned = materialize(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    )
    keys = [*partition_by, "_slice"]
    offset_window = Window.partitionBy(*partition_by).orderBy("_slice")
    local_window = Window.partitionBy(*keys).orderBy(*order)
    partition_sums = partitioned.groupBy(*keys).agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    partition_offsets = partition_sums.select(
        *keys,
        *(
            (F.sum(name).over(offset_window) - F.col(name)).alias(f"_before_{name}")
            for name in totals
        ),
    )
    running_totals = [
        (F.sum(column).over(local_window) + F.col(f"_before_{name}")).alias(name)
        for name, column in totals.items()
    ]
    offset_rows = partition_offsets.collect()
    offset_lookup = small_frame(df.sparkSession, offset_rows, partition_offsets.schema)
    # Hash partitioning on _slice would assign several ranges to some tasks and none to others.
    repartitioned = partitioned.repartitionById(
        max((row["_slice"] for row in offset_rows), default=0) + 1, "_slice"
    )
    return repartitioned.join(F.broadcast(offset_lookup), keys).select(
        *df.columns, *running_totals
    )
