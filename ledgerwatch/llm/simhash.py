"""Near-duplicate detection with SimHash, using Golay-code keys to find similar fingerprints.

Texts are scanned once and never shuffled. Fingerprints are deduplicated before the search.
Fingerprints that share a :mod:`ledgerwatch.llm.golay` key are bucketed together and verified,
and each task emits only the edges needed to preserve connectivity. The search is exact.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm import golay
from ledgerwatch.llm.components import connected_components, find_local_roots
from ledgerwatch.llm.frames import ROW_KEY, row_key, split_by_keys
from ledgerwatch.operators.joins import lookup
from ledgerwatch.sources.workspace import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42
# Upper bound on the number of distinct fingerprints that differ only in three given hex digits.
MAX_BUCKET_SIZE = 16**3

_VOTE_BATCH_SIZE = 2**15


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint as a long, by bitwise majority vote over its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null texts and texts without words return 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in texts
            ),
            pa.int64(),
        )

    return F.arrow_udf(compute_fingerprints, "long")(text.cast("binary"))


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = golay.MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Build edges (src, dst) equivalent in connectivity to all distinct fingerprint pairs within ``max_distance``.

    No task receives a bucket of more than ``max_bucket_size`` fingerprints. Fingerprints with a hot key are
    re-keyed once per combination of three masked hex digits, which bounds bucket size without losing edges.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"the keys only cover distances from 0 to {golay.MAX_DISTANCE}"
        )
    keyed = fingerprints.select("fingerprint").mapInArrow(
        _with_fuzzy_keys, "key long, fingerprint long"
    )
    hot_keys = materialize(
        keyed.groupBy("key")
        .count()
        .filter(F.col("count") > max_bucket_size)
        .select("key")
    )
    if hot_keys.isEmpty():
        return _build_verified_edges(keyed, max_distance, golay_keys=True)

    masks = [
        ~sum(0xF << 4 * digit for digit in digits) % 2**64
        for digits in combinations(range(16), 3)
    ]
    mask = F.explode(
        F.from_json(
            F.lit(str(np.array(masks, np.uint64).view(np.int64).tolist())),
            "array<long>",
        )
    )
    hot_fingerprints = materialize(
        keyed.join(hot_keys, "key", "left_semi").select("fingerprint").distinct()
    )
    with_masks = hot_fingerprints.repartition("fingerprint").select(
        "fingerprint", mask.alias("mask")
    )
    masked_key = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    return _build_verified_edges(
        keyed.join(hot_keys, "key", "left_anti"), max_distance, golay_keys=True
    ).union(
        _build_verified_edges(
            with_masks.select(masked_key.alias("key"), "fingerprint"),
            max_distance,
            golay_keys=False,
        )
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents that are transitively connected by fingerprints within Hamming distance ``max_distance``.

    For each row, returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the cluster's
    smallest id) and ``is_first``, which marks the cluster's representative document.

    Null texts and texts without words have fingerprint 0 and are clustered normally. Duplicate rows
    produce duplicate results. Null ids sort last, so ``component_id`` is null only if every id in the
    cluster is null. Ties on id are broken by text hash. Empty input produces empty output.
    """
    fingerprint = simhash(F.col(text_col), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(*row_key(id_col, text_col), fingerprint))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY)
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
    )

    components = connected_components(
        build_fingerprint_edges(distinct, max_distance)
    ).toDF("fingerprint", "component")
    # Most documents are singletons, so only those with duplicates need a lookup.
    duplicates = distinct.join(components, "fingerprint", "left").filter(
        F.isnotnull("component") | (F.col("rows") > 1)
    )
    duplicates = materialize(
        duplicates.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = materialize(
        duplicates.groupBy("component").agg(F.min("first").alias("first"))
    )
    clusters = lookup(
        duplicates.select("fingerprint", "component"),
        {"component": representatives},
        ["fingerprint"],
    )
    labelled = lookup(
        fingerprints, {"fingerprint": materialize(clusters.drop("component"))}, ROW_KEY
    )
    first_key = F.coalesce("first", sort_key)
    return labelled.select(
        *fingerprints.columns,
        first_key["doc_id"].alias("component_id"),
        (first_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, clusters: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the representative row of ``docs``, unchanged, for each :func:`find_near_duplicates` cluster.

    If several rows share the representative's id and text, only one is kept.
    """
    key_counts = clusters.groupBy(*ROW_KEY, "is_first").count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("is_first") | (F.col("count") > 1))
    )
    _, unique_docs = split_by_keys(docs, duplicate_keys, id_col, text_col)
    repeated_representatives = duplicate_keys.filter("is_first")
    if repeated_representatives.isEmpty():
        return unique_docs
    repeated_docs, _ = split_by_keys(docs, repeated_representatives, id_col, text_col)
    return unique_docs.union(repeated_docs.dropDuplicates([id_col, text_col]))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        votes += (
            np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE])
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True
    )


def _with_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, fingerprints = golay.generate_fuzzy_keys(batch["fingerprint"].to_numpy())
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints})


def _build_verified_edges(
    keyed: DataFrame, max_distance: int, golay_keys: bool
) -> DataFrame:
    """Run a sort-merge self-join on ``key``, emitting spanning trees instead of all matching pairs."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, fingerprints in _rebatch_by_key(batches):
            left, right = _find_close_pairs(keys, fingerprints, max_distance)
            if golay_keys:
                is_first_match = golay.is_first_matching_layout(
                    keys[left], fingerprints[left] ^ fingerprints[right]
                )
                left = left[is_first_match]
                right = right[is_first_match]
            nodes, roots = find_local_roots(fingerprints[left], fingerprints[right])
            yield pa.record_batch(
                {"src": roots[nodes != roots], "dst": nodes[nodes != roots]}
            )

    return (
        keyed.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(emit_edges, "src long, dst long")
    )


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch key-sorted input so that no key spans two batches."""
    keys = fingerprints = np.empty(0, np.int64)
    for batch in filter(len, batches):
        keys = np.concatenate([keys, batch["key"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        last_key_start = np.searchsorted(keys, keys[-1])
        yield keys[:last_key_start], fingerprints[:last_key_start]
        keys = keys[last_key_start:]
        fingerprints = fingerprints[last_key_start:]
    yield keys, fingerprints


def _find_close_pairs(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of same-key rows within Hamming distance ``max_distance``, ordered by row offset."""
    bits = fingerprints.view(np.uint64)
    bucket_end = np.searchsorted(keys, keys, side="right")
    rows, offset = np.arange(len(keys)), 1
    left, right = [rows[:0]], [rows[:0]]
    while len(rows := rows[rows + offset < bucket_end[rows]]):
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        left.append(matches)
        right.append(matches + offset)
        offset += 1
    return np.concatenate(left), np.concatenate(right)
