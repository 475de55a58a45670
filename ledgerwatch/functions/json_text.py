"""Canonical JSON serialization using built-in Spark functions.

Integrity hashes are computed over text, so the output must be byte-exact. ``to_json``
is unsuitable: it writes ``1.0E7`` for ``10000000.0``, uses uppercase escapes and omits
spaces. Each scalar serializer takes a column name and returns its JSON text.
"""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that must be escaped in standard JSON and in ASCII-only output, respectively.
_UNSAFE_CHAR_PATTERN = r'["\\\x00-\x1f]'
_ASCII_UNSAFE_CHAR_PATTERN = r'["\\]|[^ -~]'

# Characters with a two-character escape; all other unsafe ones become \uXXXX.
_SHORT_ESCAPES_SQL = r"""
    map('"', r'\"', '\\', r'\\', '\b', r'\b', chr(12), r'\f', '\n', r'\n', '\r', r'\r', '\t', r'\t')
"""


def json_string(text_col: str, *, ascii_only: bool = False) -> Column:
    """Serialize a string as JSON. Only values that need escaping are processed character by character."""
    unsafe_pattern = _ASCII_UNSAFE_CHAR_PATTERN if ascii_only else _UNSAFE_CHAR_PATTERN
    return F.expr(rf"""
        CASE
            WHEN {text_col} IS NULL THEN 'null'
            WHEN NOT {text_col} RLIKE r'{unsafe_pattern}' THEN concat('"', {text_col}, '"')
            ELSE concat('"', array_join(transform(
                regexp_extract_all({text_col}, '(?s).', 0),
                c -> IF(c RLIKE r'{unsafe_pattern}', coalesce(
                    try_element_at({_SHORT_ESCAPES_SQL}, c),
                    regexp_replace(
                        translate(hex(encode(c, 'UTF-16BE')), 'ABCDEF', 'abcdef'), '....', r'\\u$0')
                ), c)
            ), ''), '"')
        END
    """)


def json_cents(amount_col: str) -> Column:
    """Serialize a two-decimal amount with the fewest digits, e.g. ``7.0``, ``7.25``, ``2.5e+16``."""
    digits = f"replace(string(abs({amount_col})), '.')"
    return F.expr(f"""
        CASE
            WHEN {amount_col} IS NULL THEN 'null'
            WHEN abs({amount_col}) < 10000000000000000 THEN regexp_replace(string({amount_col}), '0$', '')
            ELSE concat(IF({amount_col} < 0, '-', ''), {_scientific_sql(digits, f"length({digits}) - 3")})
        END
    """)


def json_double(number_col: str) -> Column:
    """Serialize a finite double with the fewest digits that round-trip to the same value."""
    magnitude = f"abs({number_col})"
    return F.expr(rf"""
        CASE
            WHEN {number_col} IS NULL THEN 'null'
            WHEN {magnitude} >= 1e-3 AND {magnitude} < 1e7 OR {magnitude} = 0 THEN string({number_col})
            WHEN {magnitude} >= 1e-4 AND {magnitude} < 1e16 THEN regexp_replace(
                string(try_cast({number_col} AS DECIMAL(38, 20))), r'(\.\d+?)0*$', '$1')
            ELSE concat(IF({number_col} < 0, '-', ''), {_shortest_scientific_sql(magnitude)})
        END
    """)


def json_members(**values: Column) -> Column:
    """Join already serialized values into JSON object members, sorted by key and without braces."""
    parts = []
    for index, key in enumerate(sorted(values)):
        parts += [F.lit(f"{', ' if index else ''}{json.dumps(key)}: "), values[key]]
    return F.concat(*parts)


def json_object(**values: Column) -> Column:
    """Build a JSON object with sorted keys from already serialized values."""
    return F.concat(F.lit("{"), json_members(**values), F.lit("}"))


def _scientific_sql(digits: str, exponent: str) -> str:
    mantissa = (
        rf"trim(TRAILING '.' FROM regexp_replace({digits}, r'^(\d)(\d*?)0*$', '$1.$2'))"
    )
    return f"format_string('%se%+03d', {mantissa}, {exponent})"


def _shortest_scientific_sql(magnitude: str) -> str:
    """Build SQL for the shortest scientific notation that round-trips to ``magnitude``.

    Tries 1 to 17 significant digits, rounding to nearest and then up. The JVM formats some
    large integer-valued doubles with an incorrect last digit, so their digits are computed
    with exact arithmetic on two 32-bit halves instead.
    """
    exact_digits = f"""string(CAST(floor({magnitude} / 4294967296) AS DECIMAL(20)) * 4294967296
                       + bigint({magnitude} % 4294967296))"""
    jvm_formatted = f"format_string('%.17e', {magnitude})"
    is_large_integer = f"{magnitude} BETWEEN 1e16 AND 1e28"
    leading_digits = f"bigint(rpad(IF({is_large_integer}, {exact_digits}, replace({jvm_formatted}, '.')), 18, '0'))"
    exponent = f"IF({is_large_integer}, length({exact_digits}) - 1, int(substring_index({jvm_formatted}, 'e', -1)))"
    candidates = f"""flatten(transform(
        transform(sequence(17, 1), dropped -> bigint(pow(10, dropped))),
        unit -> transform(array(unit DIV 2, unit), up -> string(({leading_digits} + up) DIV unit))))"""
    formatted_candidate = _scientific_sql(
        "digits", f"{exponent} + length(digits) - place DIV 2 - 1"
    )
    return f"""get(filter(transform({candidates}, (digits, place) -> {formatted_candidate}),
                          text -> double(text) = {magnitude}), 0)"""
