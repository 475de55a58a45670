"""Threshold-based quality rules, compiled into a single projection of built-in functions.

Nothing is shuffled and no Python runs on the executors.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.text import bind, text_or_empty
from ledgerwatch.llm.text_counts import STOP_WORDS, compute_text_stats


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a count from :func:`compute_text_stats`, or on its ratio to the count ``per``.

    The rule is skipped for texts with fewer than ``from_words`` words.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def is_broken(self, stats: Column) -> Column:
        """Return a boolean column that is true where the rule is violated.

        Uses integer arithmetic, so values exactly on a bound pass and there is no division by zero.
        """
        numerator = stats[self.count]
        denominator = stats[self.per] if self.per else F.lit(1)

        def excess_over(bound: float) -> Column:
            bound_fraction = Fraction(bound).limit_denominator(1_000_000)
            return (
                numerator * bound_fraction.denominator
                - denominator * bound_fraction.numerator
            )

        too_low = (
            F.lit(False) if self.at_least is None else excess_over(self.at_least) < 0
        )
        too_high = (
            F.lit(False) if self.at_most is None else excess_over(self.at_most) > 0
        )
        return (stats["n_words"] >= self.from_words) & (too_low | too_high)


# Rules that apply to any corpus, regardless of language or genre.
BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=20),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", at_most=0.3),
)

PROSE_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=2.5, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("shouting", "n_capitals", per="word_chars", at_most=0.3),
    QualityRule("few_letters", "n_non_letters", per="word_chars", at_most=0.5),
    QualityRule(
        "few_stop_words", "n_stop_words", per="n_words", at_least=0.02, from_words=50
    ),
    QualityRule("echoed_words", "n_echo_words", per="n_words", at_most=0.25),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("short_lines", "n_words", per="n_lines", at_least=2),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.5),
)


def evaluate_quality_rules(
    text: Column, rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    """Evaluate all rules in one expression, returning a struct of ``counts`` and ``broken_rules``."""

    def apply_rules(stats: Column) -> Column:
        violations = F.array(
            *(F.when(rule.is_broken(stats), rule.name) for rule in rules)
        )
        return F.struct(
            stats.alias("counts"),
            F.array_compact(violations.cast("array<string>")).alias("broken_rules"),
        )

    return bind(compute_text_stats(text, stop_words), apply_rules)


def check_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, text statistics, ``broken_rules`` (in rule order) and ``kept`` flag.

    Null text is treated as empty, so all its counts are 0. Long texts are not truncated. Duplicate
    rows and null ids are preserved, and empty input produces empty output.
    """
    evaluation = evaluate_quality_rules(text_or_empty(text_col), rules, stop_words)
    results = docs.select(F.col(id_col).alias("doc_id"), F.inline(F.array(evaluation)))
    return results.select(
        "doc_id",
        "counts.*",
        "broken_rules",
        (F.size("broken_rules") == 0).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Return the input rows that pass :func:`check_quality`, unchanged."""
    return docs.filter(
        F.size(
            evaluate_quality_rules(text_or_empty(text_col), rules, stop_words)[
                "broken_rules"
            ]
        )
        == 0
    )
