"""Select the words most predictive of a document's label, using grouped aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.text import find_all_matches
from ledgerwatch.sources.workspace import materialize

WORDS_PER_LABEL = 256

_WORD = r"[\p{L}\p{M}]{1,40}"
# A word independent of the label has a 1 in 20 million chance of reaching this G statistic.
_MIN_LLR_SCORE = 30.0
# Bottom-k sketch size: texts whose k smallest word hashes match are treated as duplicates.
_SKETCH_WORDS = 4
# Sentinel word appended to every text, so that its counts are the corpus totals.
_ALL_DOCS_KEY = ""


def select_discriminative_words(
    labelled_docs: DataFrame, label_cols: Sequence[str], most: int = WORDS_PER_LABEL
) -> dict[str, list[str]]:
    """For each label (valued 0 to 1), return the words in ``text`` that indicate its minority class, strongest first.

    Words are ranked by Dunning's log-likelihood ratio, with ties broken alphabetically, and only the top
    ``most`` significant words are collected. Exact duplicates and most near-duplicates count once, as every
    word in a heavily duplicated text would otherwise appear discriminative. Null labels are ignored.

    Majority-class words are common words. Excluding them keeps features sparse: most texts have no matches.
    """
    tokenized = labelled_docs.select(
        *label_cols, F.array_distinct(_extract_words(F.col("text"))).alias("words")
    )
    sketch = F.slice(
        F.sort_array(F.transform("words", lambda word: F.xxhash64(word))),
        1,
        _SKETCH_WORDS,
    )
    deduplicated = tokenized.groupBy(sketch, *label_cols).agg(
        F.min("words").alias("words")
    )
    occurrences = deduplicated.select(
        *label_cols, F.explode(F.array_append("words", _ALL_DOCS_KEY)).alias("word")
    )
    label_aggs = [
        F.struct(F.count(name).alias("n"), F.zeroifnull(F.sum(name)).alias("hits"))
        for name in label_cols
    ]
    word_counts = materialize(
        occurrences.groupBy("word").agg(F.array(*label_aggs).alias("tallies"))
    )
    totals = word_counts.filter(F.col("word") == _ALL_DOCS_KEY).first()

    def get_top_words(label_index: int) -> list[str]:
        n, hits = (F.col("tallies")[label_index][field] for field in ("n", "hits"))
        total_n, total_hits = map(F.lit, totals["tallies"][label_index])
        candidates = word_counts.filter(
            (hits * total_n > total_hits * n) == (2 * total_hits <= total_n)
        )
        alt_log_likelihood = _log_likelihood(hits, n) + _log_likelihood(
            total_hits - hits, total_n - n
        )
        scored = candidates.select(
            "word",
            F.round(
                2 * (alt_log_likelihood - _log_likelihood(total_hits, total_n)), 6
            ).alias("g"),
        )
        return [
            row.word
            for row in scored.filter(F.col("g") >= _MIN_LLR_SCORE)
            .orderBy(F.desc("g"), "word")
            .take(most)
        ]

    return {
        name: get_top_words(label_index) if totals else []
        for label_index, name in enumerate(label_cols)
    }


def extract_vocabulary_words(text: Column, vocabulary: Sequence[str]) -> Column:
    """Return the distinct ``vocabulary`` words found in a non-null text, ignoring the text's case."""
    if not vocabulary:
        return F.array().cast("array<string>")
    return F.array_intersect(_extract_words(text), F.lit(list(vocabulary)))


def _extract_words(text: Column) -> Column:
    return find_all_matches(F.lower(text), _WORD)


def _log_likelihood(hits: Column, n: Column) -> Column:
    """Compute the log-likelihood of ``hits`` successes in ``n`` trials at the maximum-likelihood rate."""

    def x_log_x(count: Column) -> Column:
        return F.when(count > 0, count * F.log(count)).otherwise(0.0)

    return x_log_x(hits) + x_log_x(n - hits) - x_log_x(n)
