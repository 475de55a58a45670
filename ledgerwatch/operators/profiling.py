"""Transaction profiling: null counts, amount statistics and class balance."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.functions.rules import is_suspicious, safe_divide
from ledgerwatch.functions.times import month_of
from ledgerwatch.operators.selection import values_from_histogram
from ledgerwatch.sources.workspace import small_frame

_QUARTILES = {"p25": 0.25, "mediana": 0.5, "p75": 0.75}
_PROFILE_SCHEMA = schemas.struct(
    filas=schemas.LONG,
    **dict.fromkeys(["media", "desviacion", *_QUARTILES], schemas.DOUBLE),
)
_LIMB = 10**9

# The ledger amount in integer cents.
_CENTS = "bigint(monto * 100)"
# Log-scale buckets about 1% wide, so the histogram needs no min/max up front and has a few thousand rows.
_MAGNITUDE = "floor(100 * signum(cents) * log1p(abs(cents)))"

# At this accuracy, the quantile sketch has a rank error of at most 0.01%.
SKETCH_ACCURACY = 10_000


@dataclass(frozen=True)
class AmountMoments:
    """Count, sum, sum of squares, minimum and maximum of amounts in cents.

    All values are integers, so the mean and standard deviation are bit-for-bit
    reproducible regardless of row order or partitioning.
    """

    count: int
    total: int
    squares: int
    smallest: int
    largest: int

    @classmethod
    def of(cls, transactions: DataFrame) -> "AmountMoments":
        """Compute the moments of monto in one pass."""
        return cls.per_bucket(transactions)[0]

    @classmethod
    def per_bucket(
        cls, transactions: DataFrame, *bucket_exprs: str
    ) -> list["AmountMoments"]:
        """Compute moments grouped by SQL expressions over ``cents``.

        Amounts are split into high and low limbs so that summing their squares cannot overflow.
        """
        amounts = transactions.selectExpr(f"{_CENTS} AS cents").filter(
            "cents IS NOT NULL"
        )
        limbs = amounts.selectExpr(
            "cents", f"cents DIV {_LIMB} AS high", f"cents % {_LIMB} AS low"
        )
        terms = ("cents", "high * high", "high * low", "low * low")
        agg_exprs = [
            "count(*)",
            "min(cents)",
            "max(cents)",
            *(f"sum(CAST({term} AS DECIMAL(28)))" for term in terms),
        ]
        moments = []
        for row in (
            limbs.groupBy(*map(F.expr, bucket_exprs))
            .agg(*map(F.expr, agg_exprs))
            .collect()
        ):
            (
                count,
                min_cents,
                max_cents,
                total,
                high_squares,
                cross_products,
                low_squares,
            ) = (int(value or 0) for value in row[len(bucket_exprs) :])
            moments.append(
                cls(
                    count,
                    total,
                    high_squares * _LIMB**2 + 2 * cross_products * _LIMB + low_squares,
                    min_cents,
                    max_cents,
                )
            )
        return moments

    @classmethod
    def combined(cls, partials: Sequence["AmountMoments"]) -> "AmountMoments":
        """Merge the moments of disjoint sets of amounts."""
        return cls(
            sum(partial.count for partial in partials),
            sum(partial.total for partial in partials),
            sum(partial.squares for partial in partials),
            min((partial.smallest for partial in partials), default=0),
            max((partial.largest for partial in partials), default=0),
        )

    def mean(self) -> float | None:
        """Return the mean amount, or None if there are no rows."""
        return self.total / (100 * self.count) if self.count else None

    def deviation(self, *, sample: bool) -> float | None:
        """Return the sample or population standard deviation, or None if there are too few rows."""
        divisor = self.count * (self.count - sample)
        if divisor <= 0:
            return None
        return math.sqrt((self.count * self.squares - self.total**2) / divisor) / 100


def amount_profile(transactions: DataFrame) -> DataFrame:
    """Return one row with the exact count, mean, sample standard deviation and interpolated quartiles of monto."""
    buckets = AmountMoments.per_bucket(transactions, _MAGNITUDE)
    moments = AmountMoments.combined(buckets)
    quartiles = [None] * len(_QUARTILES)
    if moments.count:
        positions = [
            Fraction(quantile) * (moments.count - 1) for quantile in _QUARTILES.values()
        ]
        ranks = [
            round_fn(position)
            for position in positions
            for round_fn in (math.floor, math.ceil)
        ]
        amounts = transactions.selectExpr("0 AS group", f"{_CENTS} AS value")
        rank_values = values_from_histogram(
            amounts,
            ranks,
            ((bucket.smallest, bucket.largest, bucket.count) for bucket in buckets),
        )
        quartiles = [
            float((lower + (upper - lower) * (position % 1)) / 100)
            for position, lower, upper in zip(
                positions, rank_values[::2], rank_values[1::2]
            )
        ]
    row = (moments.count, moments.mean(), moments.deviation(sample=True), *quartiles)
    return small_frame(transactions.sparkSession, [row], _PROFILE_SCHEMA)


def monthly_amount_quartiles(transactions: DataFrame) -> DataFrame:
    """Compute the count, mean and approximate quartiles of monto per month and currency in one pass."""
    approx_quartiles = F.percentile_approx(
        F.col("monto").cast("double"), list(_QUARTILES.values()), SKETCH_ACCURACY
    )
    return transactions.groupBy(month_of("ts").alias("periodo"), "moneda").agg(
        F.count("*").alias("filas"),
        safe_divide(F.sum("monto"), F.count("*")).alias("media"),
        *(approx_quartiles[i].alias(name) for i, name in enumerate(_QUARTILES)),
    )


def count_nulls(df: DataFrame, columns: Sequence[str], weight: str = "1") -> DataFrame:
    """Count nulls in one pass, returning one row per column. Input rows are weighted by ``weight``."""
    agg_exprs = [
        f"""struct('{name}' AS columna, zeroifnull(sum({weight})) AS filas,
                   zeroifnull(sum({weight}) FILTER (WHERE {name} IS NULL)) AS nulos)"""
        for name in columns
    ]
    return df.selectExpr(f"array({', '.join(agg_exprs)}) AS figures").select(
        F.inline("figures")
    )


def class_balance(transactions: DataFrame) -> DataFrame:
    """Return the row count, class size and balanced class weight for each transaction status."""
    status_counts = transactions.groupBy("estado").agg(F.count("*").alias("filas"))
    # The aggregation leaves one row per status, so the windows process at most four rows.
    global_window = Window.partitionBy()
    class_size = F.sum("filas").over(Window.partitionBy("es_sospechosa"))
    num_classes = F.size(F.collect_set("es_sospechosa").over(global_window))
    return status_counts.withColumn("es_sospechosa", is_suspicious()).select(
        F.row_number()
        .over(global_window.orderBy(F.desc("filas"), "estado"))
        .alias("posicion"),
        "estado",
        "filas",
        "es_sospechosa",
        class_size.alias("filas_clase"),
        (F.sum("filas").over(global_window) / (class_size * num_classes)).alias(
            "peso_clase"
        ),
    )
