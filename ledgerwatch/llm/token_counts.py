"""Exact token counts using a two-tier map-side lookup, with no shuffle.

The first tier is a compact broadcast hash table mapping frequent pre-tokens to their token counts.
The second is a per-worker cache in front of the tokenizer. The contents of either tier affect only
performance, never the counts.

Frequent pre-tokens are computed over all texts. Each task keeps a Misra-Gries summary of bounded size,
and the summaries are merged by tree reduction (Agarwal et al., "Mergeable summaries", 2012).
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerwatch.llm.text import text_or_empty
from ledgerwatch.llm.tokenization import (
    broadcast_tokenizer,
    split_batches,
    string_buffers,
    get_worker_encoder,
)
from ledgerwatch.sources.workspace import materialize

TABLE_ENTRIES = 2**16

_KEY_BYTES = 16
_SUMMARIES_PER_TASK = 32
_COUNTS_SCHEMA = pa.schema({"part": pa.string(), "seen": pa.int64()})
# A summary packs an entire counts table into a single row of list columns.
_SUMMARY_SCHEMA = pa.schema(
    {field.name: pa.list_(field.type) for field in _COUNTS_SCHEMA}
)


class LengthTable:
    """Open-addressing hash table mapping pre-tokens of up to 15 bytes to their token counts.

    Each slot takes 18 bytes and stores the full pre-token, so hash collisions cannot cause false matches.
    """

    def __init__(self, keys: np.ndarray, lengths: np.ndarray):
        self.keys, self.lengths = keys, lengths

    @classmethod
    def build(cls, pretokens: pa.Array, lengths: np.ndarray) -> "LengthTable":
        """Build a table with load factor at most 0.5 from distinct ``pretokens``, skipping any too long for a key."""
        capacity = 1 << max(2 * len(pretokens) - 1, 1).bit_length()
        table = cls(np.zeros((capacity, 2), np.uint64), np.full(capacity, -1, np.int16))
        pending, keys = _pack_inline_keys(pretokens)
        slots = table._home_slots(keys)
        while len(pending):
            inserted = np.zeros(len(pending), bool)
            inserted[np.unique(slots, return_index=True)[1]] = True
            inserted &= table.lengths[slots] < 0
            table.keys[slots[inserted]], table.lengths[slots[inserted]] = (
                keys[inserted],
                lengths[pending[inserted]],
            )
            pending = pending[~inserted]
            keys = keys[~inserted]
            slots = (slots[~inserted] + 1) % capacity
        return table

    def get(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or -1 if it is not in the table."""
        token_counts = np.full(len(pretokens), -1, np.int64)
        pending, keys = _pack_inline_keys(pretokens)
        slots = self._home_slots(keys)
        while len(pending):
            done = (self.lengths[slots] < 0) | (self.keys[slots] == keys).all(axis=1)
            token_counts[pending[done]] = self.lengths[slots[done]]
            pending = pending[~done]
            keys = keys[~done]
            slots = (slots[~done] + 1) % len(self.lengths)
        return token_counts

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        """Return initial probe slots by Fibonacci hashing: multiply by 2^64 / golden ratio and take the top bits."""
        multiplier = np.uint64(0x9E3779B97F4A7C15)
        hashes = (keys[:, 0] ^ keys[:, 0] >> 32 ^ keys[:, 1] * multiplier) * multiplier
        return (hashes >> 65 - len(self.lengths).bit_length()).astype(np.int64)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_entries: int = TABLE_ENTRIES,
    id_col: str = "doc_id",
    text_col: str = "text",
    worded_like: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for the full text of each row.

    ``tokenizer_path`` points to a ``tokenizers`` ``.json`` file or a SentencePiece ``.model``. No
    special tokens are added, and any that appear literally in the text follow the library's behaviour.
    The broadcast table has at most ``table_entries`` entries, about 2 MB by default. Building it takes
    an extra scan of ``docs``, unless a smaller DataFrame of similar texts is passed as ``worded_like``.

    Null text is treated as empty and has zero tokens. Duplicate rows and null ids are preserved,
    and empty input produces empty output.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    length_table = build_length_table(
        docs if worded_like is None else worded_like, tokenizer, table_entries, text_col
    )
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        (length_table.keys, length_table.lengths)
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            encoder = get_worker_encoder(tokenizer)
            pretokens = encoder.cut(batch["text"])
            lengths = LengthTable(*broadcast_table.value).get(pretokens.distinct)
            miss_indices = np.flatnonzero(lengths < 0)
            lengths[miss_indices] = encoder.count(pretokens.distinct.take(miss_indices))
            prefix_sums = np.concatenate([[0], np.cumsum(lengths[pretokens.index])])
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": n_bytes,
                    "n_tokens": np.diff(prefix_sums[pretokens.bounds]),
                }
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        count_partition_tokens, f"doc_id {id_type}, n_bytes long, n_tokens long"
    )


def build_length_table(
    docs: DataFrame, tokenizer: Broadcast, entries: int, text_col: str = "text"
) -> LengthTable:
    """Build the first-tier table, covering every short pre-token with relative frequency over 1 / (``entries`` + 1)."""

    def count_pretokens(batch: pa.RecordBatch) -> pa.Table:
        pretokens = get_worker_encoder(tokenizer).cut(batch["text"])
        frequencies = np.bincount(pretokens.index, minlength=len(pretokens.distinct))
        fits_in_key = pc.less(pc.binary_length(pretokens.distinct), _KEY_BYTES)
        return pa.table(
            [pretokens.distinct, frequencies], schema=_COUNTS_SCHEMA
        ).filter(fits_in_key)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _counts_to_summary(
            _merge_heavy_hitters(map(count_pretokens, split_batches(batches)), entries)
        )

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _counts_to_summary(
            _merge_heavy_hitters(map(_summaries_to_counts, batches), entries)
        )

    def compute_token_lengths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pretokens = _merge_heavy_hitters(map(_summaries_to_counts, batches), entries)[
            "part"
        ].combine_chunks()
        yield pa.record_batch(
            {
                "part": pretokens,
                "tokens": get_worker_encoder(tokenizer).count(pretokens),
            }
        )

    schema = from_arrow_schema(_SUMMARY_SCHEMA)
    summaries = materialize(
        docs.select(text_or_empty(text_col).alias("text")).mapInArrow(
            summarise_partition, schema
        )
    )
    while (num_partitions := math.ceil(summaries.count() / _SUMMARIES_PER_TASK)) > 1:
        summaries = materialize(
            summaries.coalesce(num_partitions).mapInArrow(merge_summaries, schema)
        )
    heavy_hitters = (
        summaries.coalesce(1)
        .mapInArrow(compute_token_lengths, "part string, tokens long")
        .toArrow()
    )
    return LengthTable.build(
        heavy_hitters["part"].combine_chunks(), heavy_hitters["tokens"].to_numpy()
    )


def _merge_heavy_hitters(count_tables: Iterable[pa.Table], entries: int) -> pa.Table:
    """Merge counts (Misra-Gries). Above ``entries`` rows, subtract the (``entries`` + 1)-th largest count from all."""
    merged = _COUNTS_SCHEMA.empty_table()
    for counts in count_tables:
        grouped = pa.concat_tables([merged, counts]).group_by("part", use_threads=False)
        summed = grouped.aggregate([("seen", "sum")])
        frequencies = summed["seen_sum"].to_numpy()
        if len(frequencies) > entries:
            frequencies = (
                frequencies - np.partition(frequencies, -entries - 1)[-entries - 1]
            )
        merged = pa.table([summed["part"], frequencies], schema=_COUNTS_SCHEMA).filter(
            frequencies > 0
        )
    return merged


def _counts_to_summary(counts: pa.Table) -> pa.RecordBatch:
    lists = [
        pa.ListArray.from_arrays([0, len(counts)], column.combine_chunks())
        for column in counts.columns
    ]
    return pa.record_batch(lists, schema=_SUMMARY_SCHEMA)


def _summaries_to_counts(summaries: pa.RecordBatch) -> pa.Table:
    return pa.table(
        [column.flatten() for column in summaries.columns], schema=_COUNTS_SCHEMA
    )


def _pack_inline_keys(pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pre-tokens that fit in a key, and their packed keys (bytes, zero padding, length)."""
    offsets, data = string_buffers(pretokens)
    short_indices = np.flatnonzero(np.diff(offsets) < _KEY_BYTES)
    sizes = np.diff(offsets)[short_indices]
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    keys = np.lib.stride_tricks.sliding_window_view(padded, _KEY_BYTES)[
        offsets[short_indices]
    ]
    keys *= np.arange(_KEY_BYTES) < sizes[:, None]
    keys[:, -1] = sizes
    return short_indices, keys.view(np.uint64)
