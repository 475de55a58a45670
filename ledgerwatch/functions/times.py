"""Parse, format and filter UTC timestamps, and derive monthly periods from them."""

from collections.abc import Iterable
from datetime import date, datetime, timezone
from functools import reduce
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOURS_MINUTES_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_ISO_TIME_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d"
    rf"([T ]{_HOURS_MINUTES_PATTERN}:[0-5]\d(\.\d+)?(Z|[+-]{_HOURS_MINUTES_PATTERN})?)?\z"
)


def parse_time(text_col: str) -> Column:
    """Parse the ISO 8601 strings in ``text_col`` as UTC timestamps, returning null for invalid values.

    A plain cast would accept partial dates and drop the UTC offset instead of applying it.
    """
    return F.expr(f"""
        CASE
            WHEN NOT {text_col} RLIKE r'{_ISO_TIME_PATTERN}' THEN NULL
            WHEN length({text_col}) > 19 AND substr({text_col}, -6, 1) IN ('+', '-')
                THEN try_cast(left({text_col}, length({text_col}) - 6) AS TIMESTAMP_NTZ)
                    - try_cast(right({text_col}, 6) AS INTERVAL HOUR TO MINUTE)
            ELSE try_cast(trim(TRAILING 'Z' FROM {text_col}) AS TIMESTAMP_NTZ)
        END
    """)


def format_time(time_col: str) -> Column:
    """Format ``time_col`` as ISO 8601, with six fractional digits unless all are zero."""
    return F.expr(f"""
        rpad(replace(string({time_col}), ' ', 'T'), IF(length(string({time_col})) > 19, 26, 19), '0')
    """)


def month_of(time_col: str) -> Column:
    """Return the ``YYYY-MM`` period of ``time_col``. Avoids ``date_format``, which uses the session time zone."""
    return F.expr(f"substring_index(string(date({time_col})), '-', 2)")


def months_between(start_date: date, end_date: date) -> list[str]:
    """Return the ``YYYY-MM`` periods from ``start_date`` to ``end_date``, inclusive."""
    first, last = (12 * day.year + day.month - 1 for day in (start_date, end_date))
    return [
        f"{month_index // 12:04d}-{month_index % 12 + 1:02d}"
        for month_index in range(first, last + 1)
    ]


def time_literal(value: date) -> Column:
    """Convert a date or datetime to a ``TIMESTAMP_NTZ`` literal, which allows predicate pushdown."""
    if isinstance(value, datetime):
        value = as_utc(value)
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def in_month(time_col: str, year: int, month: int) -> Column:
    """Check whether ``time_col`` is in the given month, using a range predicate so that scans can skip files."""
    start = date(year, month, 1)
    end = date(year + month // 12, month % 12 + 1, 1)
    return (F.col(time_col) >= time_literal(start)) & (
        F.col(time_col) < time_literal(end)
    )


def in_periods(time_col: str, periods: Iterable[str]) -> Column:
    """Check whether ``time_col`` is in any of the ``YYYY-MM`` periods, merging consecutive months into one range."""

    def month_start(month_index: int) -> Column:
        return F.expr(
            f"TIMESTAMP_NTZ '{month_index // 12:04d}-{month_index % 12 + 1:02d}-01'"
        )

    month_indices = sorted(
        {12 * int(period[:-3]) + int(period[-2:]) - 1 for period in periods}
    )
    runs = (
        [index for _, index in run]
        for _, run in groupby(enumerate(month_indices), lambda pair: pair[1] - pair[0])
    )
    ranges = [
        (F.col(time_col) >= month_start(run[0]))
        & (F.col(time_col) < month_start(run[-1] + 1))
        for run in runs
    ]
    return reduce(lambda acc, predicate: acc | predicate, ranges, F.lit(False))


def to_utc_sql(timestamp_expr: str) -> str:
    """Build SQL that converts a timestamp to UTC ``TIMESTAMP_NTZ``, even in a session time zone's DST overlap."""
    return f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({timestamp_expr}) * INTERVAL 1 MICROSECOND"


def processing_time() -> Column:
    """Return the UTC timestamp of the current query or micro-batch, which is the same for every row."""
    return F.expr(to_utc_sql("current_timestamp()"))


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return (
        timestamp
        if timestamp.tzinfo is None
        else timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return as_utc(datetime.now(timezone.utc))
