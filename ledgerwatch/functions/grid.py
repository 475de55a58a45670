"""Pack low-cardinality integer columns into a single key for efficient grouping, sorting and joins."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """A grid defined by zero-based integer columns and their cardinalities."""

    levels: Mapping[str, int]

    @property
    def names(self) -> list[str]:
        """The column names, most significant first."""
        return list(self.levels)

    @property
    def shape(self) -> tuple[int, ...]:
        """The cardinality of each column."""
        return tuple(self.levels.values())

    def cell(self) -> Column:
        """Encode a row's grid column values as a single cell ID."""
        return F.expr(
            " + ".join(
                f"bigint({name}) * {stride}" for name, stride in self._strides().items()
            )
        )

    def coordinates(self, cell_col: str) -> list[str]:
        """Return SQL expressions that decode ``cell_col`` into the original columns."""
        return [
            f"int({cell_col} DIV {stride} % {self.levels[name]}) AS {name}"
            for name, stride in self._strides().items()
        ]

    def _strides(self) -> dict[str, int]:
        return {
            name: math.prod(self.shape[axis + 1 :])
            for axis, name in enumerate(self.levels)
        }
