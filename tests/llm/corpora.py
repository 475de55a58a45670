"""Small corpora. All texts, names, numbers and credentials here are made up for the tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwatch.sources.workspace import small_frame

_SYLLABLES = "ba ce di fo gu ha ki lo mu ne pa ri so tu ve".split()
_CONFLICTING_COLUMNS = (
    "words n_words hash start window spans finding row rank length piece shard slot size fingerprint component "
    "first key host path features label kept counts cohort file _salt text_hash count offset"
).split()


def generate_prose(num_words: int, seed: int) -> str:
    """Generate prose-like text with no repeated passages."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        pseudoword = "".join(rng.choices(_SYLLABLES, k=3))
        return (
            rng.choice(["the", "of", "and"])
            if position % 4 == 0
            else pseudoword + ".\n" * (position % 30 == 29)
        )

    return " ".join(map(generate_word, range(num_words)))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "ÉCOLE école İstanbul ΟΔΟΣ.Α STRAßE \u212a",
    "no\u00a0break\u2003em\u0085next\x1cfile\x00nul é\u00a0 \u3000x",
    "😀 漢字かな 👩\u200d👩\u200d👧 e\u0301 <\u0338a",
    "it's they'LL we've'd .'s ''t rock'n'roll 12345 a1b2 3.14",
    "before <|endoftext|> after<|startoftext|>x <|ENDOFTEXT|>",
    "a  b   c\n\nd \n e\r\n\tf  ",
    "same line\nsame line\n\n\nsame line\r\nsame line ",
    "ha " * 40,
    "x" * 20_000,
    generate_prose(60, seed=1),
    generate_prose(60, seed=1),
    generate_prose(40, seed=2)
    + " # "
    + generate_prose(40, seed=2)
    + " | <b> & $5 * 100%",
    generate_prose(60_000, seed=3),
]


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from local rows and a DDL schema string."""
    return small_frame(spark, rows, StructType.fromDDL(schema))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a two-partition documents DataFrame from (doc_id, text) pairs."""
    return table(spark, rows, "doc_id long, text string").repartition(2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use, plus one with a dot in its name."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in [*_CONFLICTING_COLUMNS, "a.b"]
            if name not in df.columns
        ),
    )


def index_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
