"""Benchmark decontamination: find and remove test passages in training text.

The benchmark's word windows (n-grams) are broadcast as a hash table. Every document window is
looked up with a map-side join, and each match is verified word by word. Only the matches and at most
one small row per document are shuffled, never the text. Only built-in functions are used.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.frames import (
    MAX_BROADCAST_KEYS,
    ROW_KEY,
    join_findings,
    row_key,
    split_by_keys,
)
from ledgerwatch.llm.text import (
    array_sum,
    ascii_lower,
    bind,
    find_all_matches,
    one_based_indices,
    text_or_empty,
)
from ledgerwatch.sources.workspace import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 128 * 2**20

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_LOWERCASE_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find the word spans in each document that match a window of ``benchmark`` (item_id, text).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. ASCII
    case and punctuation are ignored. If the windows total more than ``max_broadcast_bytes``, they are
    broadcast in chunks of about that size, with one scan of the documents per chunk.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``spans`` (zero-based, end-exclusive ranges of
    matched words), ``n_hit`` (the number of matched words) and ``item_ids``, sorted as strings.

    Null text has no words. Every input row produces one output row, including duplicates and rows with
    null ids, and empty input produces empty output. Items without words match nothing, duplicate item
    ids are listed once, and items with a null id can match but are not listed. An empty benchmark
    produces no matches.
    """
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    num_chunks = math.ceil(
        (windows.agg(F.sum("bytes")).first()[0] or 1) / max_broadcast_bytes
    )

    row_id = F.monotonically_increasing_id().alias("row")
    tokenized = docs.select(
        row_id, *row_key(id_col, text_col), _tokenize(text_col).alias("words")
    )
    if num_chunks > 1:
        # Materialize so that the generated row ids are stable across scans.
        tokenized = materialize(tokenized)
    chunks = (
        windows.filter(F.pmod("hash", F.lit(num_chunks)) == chunk_id)
        for chunk_id in range(num_chunks)
    )
    scans = [
        materialize(_find_window_matches(tokenized, chunk, window_words))
        for chunk in chunks
    ]

    matches = reduce(DataFrame.union, scans).filter(F.isnotnull("span"))
    matches_by_doc = matches.groupBy("row").agg(
        bind(F.sort_array(F.collect_set("span")), _merge_spans).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    all_docs = scans[0].filter("stands_for_row").select("row", *ROW_KEY, "n_words")
    non_null_arrays = {
        name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")
    }
    findings = (
        all_docs.join(matches_by_doc, "row", "left")
        .drop("row")
        .withColumns(non_null_arrays)
    )
    return findings.withColumn(
        "n_hit",
        array_sum(F.transform("spans", lambda span: span["end"] - span["start"])),
    )


def drop_contaminated(
    docs: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`find_contamination` found no matches."""
    contaminated = materialize(
        findings.filter(F.col("n_hit") > 0).select(*ROW_KEY).distinct()
    )
    return split_by_keys(docs, contaminated, id_col, text_col)[1]


def remove_contaminated_spans(
    docs: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove matched words and their trailing separators from the text, keeping every row of ``docs``.

    Findings with up to ``MAX_BROADCAST_KEYS`` spans in total are broadcast to avoid shuffling the text.
    """
    contaminated = materialize(
        findings.filter(F.col("n_hit") > 0).select(*ROW_KEY, "spans").distinct()
    )
    can_broadcast = (
        contaminated.select(F.explode("spans")).count() <= MAX_BROADCAST_KEYS
    )
    joined, finding_col = join_findings(
        docs, contaminated, id_col, text_col, broadcast=can_broadcast
    )
    text = F.col(text_col)
    spans = F.col(finding_col)["spans"]

    def drop_matched_words(words: Column) -> Column:
        gap_starts = F.array_prepend(spans["end"], 0)
        gap_ends = F.array_append(spans["start"], F.size(words))
        return F.flatten(
            F.zip_with(
                gap_starts,
                gap_ends,
                lambda start, end: F.slice(words, start + 1, end - start),
            )
        )

    clean_words = bind(
        find_all_matches(text, f"[^{_SEPARATOR_CHARS}]+[{_SEPARATOR_CHARS}]*"),
        drop_matched_words,
    )
    clean_text = F.concat_ws(
        "", F.regexp_extract(text, f"^[{_SEPARATOR_CHARS}]*", 0), clean_words
    )
    return joined.withColumn(
        text_col, F.when(F.isnull(finding_col), text).otherwise(clean_text)
    ).drop(finding_col)


def _tokenize(text_col: str) -> Column:
    return find_all_matches(
        ascii_lower(text_or_empty(text_col)), _LOWERCASE_WORD_PATTERN
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window with its hash, item ids and estimated hash table size in bytes."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _tokenize("text").alias("words")
    )
    width = F.least(F.size("words"), F.lit(window_words))
    starts = items.select(
        "*",
        F.explode(
            one_based_indices(F.size("words") - F.greatest(width, F.lit(1)) + 1)
        ).alias("start"),
    )
    windows = starts.groupBy(
        F.slice("words", F.col("start"), width).alias("window")
    ).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    strings = F.concat("window", "item_ids")
    estimated_bytes = (
        96 + 16 * F.size(strings) + F.octet_length(F.concat_ws("", strings))
    )
    return windows.withColumns({"hash": F.xxhash64("window"), "bytes": estimated_bytes})


def _find_window_matches(
    tokenized: DataFrame, windows: DataFrame, window_words: int
) -> DataFrame:
    """Return the verified matches, always including one row per document flagged ``stands_for_row``.

    The flagged row has a span only if it is also a match. Full-width windows are looked up at every
    word, and shorter ones only where an item of that width starts with the word. All steps run in one
    whole-stage codegen loop, which reads each document's words without copying them.
    """
    short_windows = windows.filter(F.size("window") < window_words)
    first_words = short_windows.groupBy(
        F.xxhash64(F.get("window", 0)).alias("opener")
    ).agg(F.array_append(F.collect_set(F.size("window")), window_words).alias("widths"))
    last_start = F.greatest(F.size("words") - 1, F.lit(0))
    starts = tokenized.withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
    # There are no more first words than windows, so the same size limit covers both broadcasts.
    with_widths = starts.join(
        F.broadcast(first_words),
        F.xxhash64(F.get("words", "start")) == F.col("opener"),
        "left",
    )
    candidates = with_widths.withColumn(
        "width", F.explode(F.coalesce("widths", F.lit([window_words])))
    )
    window = F.slice("words", F.col("start") + 1, F.col("width"))
    joined = candidates.withColumn("hash", F.xxhash64(window)).join(
        F.broadcast(windows), "hash", "left"
    )
    # Check the width too: near the end of a text, slices of different widths truncate to the same words.
    is_match = (F.size("window") == F.col("width")) & (F.col("window") == window)
    is_representative = (F.col("start") == 0) & (F.col("width") == window_words)
    span = F.struct("start", (F.col("start") + F.col("width")).alias("end"))
    return joined.filter(is_representative | F.isnotnull("window") & is_match).select(
        "row",
        *ROW_KEY,
        F.size("words").cast("long").alias("n_words"),
        is_representative.alias("stands_for_row"),
        F.when(is_match, span).alias("span"),
        F.when(is_match, F.col("item_ids")).alias("item_ids"),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or touch. A gap occurs where start ``i + 1`` exceeds sorted end ``i``."""

    def merge(ends: Column) -> Column:
        opening = F.filter(
            spans, lambda span, i: (i == 0) | (span["start"] > F.get(ends, i - 1))
        )
        closing = F.filter(
            ends,
            lambda end, i: F.coalesce(F.get(spans, i + 1)["start"] > end, F.lit(True)),
        )
        return F.zip_with(
            opening,
            closing,
            lambda span, end: F.struct(span["start"].alias("start"), end.alias("end")),
        )

    return bind(F.sort_array(spans["end"]), merge)
