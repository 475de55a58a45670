"""Text column expressions that use only built-in Spark functions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(col_name: str) -> Column:
    """Return ``col_name`` as a string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of ``pattern``, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark does not eliminate common subexpressions inside lambda functions, so an array referenced
    by a lambda would otherwise be recomputed for each of its elements.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def one_based_indices(count: Column) -> Column:
    """Return the integers from 1 to ``count``, or an empty array if ``count`` is less than 1."""
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(
        F.array().cast("array<int>")
    )


def array_sum(numbers: Column) -> Column:
    """Sum an array of integers, returning 0 for an empty array."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)
