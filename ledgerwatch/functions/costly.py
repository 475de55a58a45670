"""Predicate pushdown barrier for expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(
    df: DataFrame, output_col: str, expression: Column
) -> DataFrame:
    """Add a column that downstream filters can reference without re-evaluating its expression.

    Spark pushes a filter below the projection that defines its column, inlining the whole
    expression into each predicate. Exploding a single-element array blocks that pushdown.
    """
    return df.withColumn(output_col, expression).withColumn(
        output_col, F.explode(F.array(output_col))
    )
