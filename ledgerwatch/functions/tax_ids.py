"""Normalization and validation of Chilean tax IDs (RUT).

A RUT is a number with optional dot separators, followed by a dash and a check digit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_RUT_PATTERN = r"^(\d{1,9}|\d{1,3}(\.\d{3}){1,2})-[\dkK]\z"

# Modulo 11 checksum weights, from the least to the most significant digit.
_CHECK_DIGIT_WEIGHTS = (2, 3, 4, 5, 6, 7, 2, 3, 4)


def normalized_tax_id(rut_col: str) -> Column:
    """Strip dots and leading zeros from ``rut_col`` and uppercase the K, returning null if malformed."""
    return F.when(
        F.col(rut_col).rlike(_RUT_PATTERN),
        F.upper(F.regexp_replace(rut_col, r"^[0.]+(?=\d)|\.", "")),
    )


def has_valid_check_digit(normalized_col: str) -> Column:
    """Check whether a RUT from :func:`normalized_tax_id` has the correct modulo 11 check digit."""
    number = f"bigint(substring_index({normalized_col}, '-', 1))"
    weighted_digits = [
        f"{number} DIV {10**position} % 10 * {weight}"
        for position, weight in enumerate(_CHECK_DIGIT_WEIGHTS)
    ]
    remainder = f"int(pmod(-({' + '.join(weighted_digits)}), 11))"
    return F.expr(
        f"right({normalized_col}, 1) = substr('0123456789K', {remainder} + 1, 1)"
    )
