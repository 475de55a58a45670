"""SHA-256 digests of text that spans many rows."""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame


def compute_ordered_digest(parts: DataFrame, key: str) -> DataFrame:
    """Hash ``texto`` in ``parte`` order for each value of the string column ``key``; return (key, sello).

    SHA-256 is sequential, so a single task must process every byte for a key. To keep
    that task light, callers sort and serialize bounded parts in parallel, and the
    task only streams them through the hash in constant memory.
    """
    ordered = (
        parts.repartition(key).sortWithinPartitions(key, "parte").select(key, "texto")
    )
    return ordered.mapInArrow(
        partial(_hash_groups, key=key), f"{key} string, sello string"
    )


def group_by_first_column(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[tuple]]]:
    """Lazily group the rows of sorted batches by their first column."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    return groupby(rows, itemgetter(0))


def _hash_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    for key_value, group in group_by_first_column(batches):
        digest = hashlib.sha256()
        for _, text in group:
            digest.update(text.encode())
        yield pa.record_batch({key: [key_value], "sello": [digest.hexdigest()]})
