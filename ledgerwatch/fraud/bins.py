"""Feature binning: candidate split thresholds and per-cell row counts for tree training.

A cell is a combination of one bin per feature. Trees cannot distinguish rows in the same cell, so
training only needs class counts per cell. Only the amount is continuous: real rows occupy at most 32
cells per hour, weekday and category combination, and synthetic rows fall outside those cells only where
the minority class is sparse. The number of cells therefore plateaus as the row count grows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, GroupedData

from ledgerwatch.fraud.features import FEATURES, LABEL
from ledgerwatch.fraud.sampling import RANDOM_RANGE, deterministic_random

# Both values match Spark ML's trees. The sample only determines the thresholds; every row is counted.
MAX_BINS = 32
_QUANTILE_SAMPLE_ROWS = 10_000

BIN_COLUMNS = tuple(f"{name}_bin" for name in FEATURES)


@dataclass(frozen=True)
class Bins:
    """Ascending split thresholds for each feature. A value's bin index is the number of thresholds below it."""

    thresholds: list[list[float]]

    @classmethod
    def fit(cls, examples: DataFrame, row_count: int, seed: int) -> "Bins":
        """Fit thresholds at the approximate quantiles of ``examples``, which has ``row_count`` rows."""
        sample = examples.filter(
            deterministic_random("ticket", seed, "bins") / RANDOM_RANGE
            <= _QUANTILE_SAMPLE_ROWS / row_count
        )
        return cls(
            [
                _compute_bin_thresholds(column.to_numpy())
                for column in sample.select(*FEATURES).toArrow().columns
            ]
        )

    def cells(self, examples: DataFrame, *group_cols: str) -> GroupedData:
        """Bin the examples and group them by ``BIN_COLUMNS``, the label and ``group_cols``."""
        return self._binned(examples).groupBy(*BIN_COLUMNS, LABEL, *group_cols)

    def counts(self, examples: DataFrame) -> DataFrame:
        """Return the ``count`` per :meth:`cells` group. Grouping keys are packed into one byte each for the shuffle."""
        key_cols = (*BIN_COLUMNS, LABEL)
        cols_by_word = {
            f"_word_{start}": key_cols[start : start + 8]
            for start in range(0, len(key_cols), 8)
        }
        pack_exprs, unpack_exprs = [], []
        for word, cols in cols_by_word.items():
            shift_exprs = (
                f"shiftleft(bigint({name}), {8 * i})" for i, name in enumerate(cols)
            )
            pack_exprs.append(f"{' | '.join(shift_exprs)} AS {word}")
            unpack_exprs += [
                f"tinyint(shiftright({word}, {8 * i}) & 255) AS {name}"
                for i, name in enumerate(cols)
            ]
        return (
            self._binned(examples)
            .selectExpr(*pack_exprs)
            .groupBy(*cols_by_word)
            .count()
            .selectExpr(*unpack_exprs, "count")
        )

    def _binned(self, examples: DataFrame) -> DataFrame:
        binned = with_bins(examples, dict(zip(FEATURES, self.thresholds)), BIN_COLUMNS)
        return binned.withColumns(
            {name: binned[name].cast("byte") for name in BIN_COLUMNS}
        )


def with_bins(
    df: DataFrame, thresholds: Mapping[str, Sequence[float]], output_cols: Sequence[str]
) -> DataFrame:
    """Bucketize each column in ``thresholds`` and add the bin indices as ``output_cols``."""
    # Trees send values equal to the threshold left, whereas Bucketizer's upper bounds are exclusive.
    splits = [
        [-np.inf, *np.nextafter(col_thresholds, np.inf).tolist(), np.inf]
        for col_thresholds in thresholds.values()
    ]
    return Bucketizer(
        splitsArray=splits, inputCols=list(thresholds), outputCols=list(output_cols)
    ).transform(df)


def _compute_bin_thresholds(values: np.ndarray) -> list[float]:
    """Return midpoints of adjacent distinct values: all if cardinality is low, else those nearest the quantiles."""
    distinct, counts = np.unique(values.astype(float), return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= MAX_BINS:
        return np.unique(midpoints).tolist() or distinct.tolist()
    quantile_ranks = np.arange(1, MAX_BINS) * len(values) / MAX_BINS
    nearest_indices = np.abs(counts.cumsum()[:-1, None] - quantile_ranks).argmin(axis=0)
    return np.unique(midpoints[nearest_indices]).tolist()
