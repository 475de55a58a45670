"""Replay historical data as a stream of time-ordered batches."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.times import time_literal
from ledgerwatch.sources.tables import BATCH_COLUMN, BatchTable
from ledgerwatch.sources.workspace import materialize


def replay(
    history_df: DataFrame,
    key: Sequence[str],
    time_col: str,
    landing_table: BatchTable,
    num_batches: int,
) -> Iterator[DataFrame]:
    """Copy ``history_df`` to ``landing_table`` in consecutive ranges of the non-null column ``time_col``.

    Yields the table as a stream after each write, which the stream reads as one micro-batch. File
    streams do not guarantee the order of existing files, so the caller must drain the stream before
    advancing the iterator. If the table already has data, every row whose unique ``key`` is missing
    from it is replayed, regardless of its timestamp.
    """
    next_batch_id = 0
    if landing_table.table.exists():
        last_batch_id = landing_table.table.read().agg(F.max(BATCH_COLUMN)).first()[0]
        if last_batch_id is not None:
            next_batch_id = last_batch_id + 1
            history_df = materialize(
                history_df.join(landing_table.read(), list(key), "left_anti")
            )
            yield landing_table.read_stream()
    for batch_id, batch_df in enumerate(
        split_by_time(history_df, time_col, num_batches), start=next_batch_id
    ):
        landing_table.write(batch_df, batch_id)
        yield landing_table.read_stream()


def split_by_time(
    history_df: DataFrame, time_col: str, num_batches: int
) -> Iterator[DataFrame]:
    """Split rows into ``num_batches`` equal-width ranges of ``time_col``, or one if all timestamps are equal."""
    if num_batches < 1:
        raise ValueError(f"there must be at least one delivery, not {num_batches}")
    min_time, max_time = history_df.agg(F.min(time_col), F.max(time_col)).first()
    for i in range(1, num_batches if min_time != max_time else 1):
        cutoff = time_literal(min_time + (max_time - min_time) * i / num_batches)
        yield history_df.filter(F.col(time_col) <= cutoff)
        history_df = history_df.filter(F.col(time_col) > cutoff)
    yield history_df
