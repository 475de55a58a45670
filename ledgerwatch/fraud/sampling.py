"""Reproducible stratified random splits with exact class proportions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.fraud.features import LABEL
from ledgerwatch.operators.selection import values_at_ranks

SEED = 42
TEST_FRACTION = 0.2
RANDOM_RANGE = 1 << 62


def deterministic_random(key: str, seed: int, salt: str) -> Column:
    """Return a uniform integer in ``[0, RANDOM_RANGE)`` derived only from the key, seed and salt.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return F.expr(f"shiftrightunsigned(xxhash64({seed}L, '{salt}', {key}), 2)")


def stratified_split_index(
    df: DataFrame, random_value: Column, cumulative_fractions: Sequence[float]
) -> Column:
    """Return each row's zero-based split index, dividing each class at ``cumulative_fractions``.

    Rows are ranked by ``random_value`` without a sort: only the values at the split boundaries
    are looked up. Each split gets its fraction of each class to within one row.
    """

    def get_boundary_ranks(class_size: int) -> list[int]:
        split_ends = [round(fraction * class_size) for fraction in cumulative_fractions]
        return [end - 1 for end in split_ends if end > 0]

    random_values_df = df.select(
        F.col(LABEL).alias("group"), random_value.alias("value")
    )
    split_index = F.lit(0)
    for label, boundaries in values_at_ranks(
        random_values_df, get_boundary_ranks, 0, RANDOM_RANGE - 1, (0, 1)
    ).items():
        num_empty_splits = F.lit(len(cumulative_fractions) - len(boundaries))
        class_split_index = sum(
            ((random_value > boundary).cast("int") for boundary in boundaries),
            num_empty_splits,
        )
        split_index = F.when(F.col(LABEL) == label, class_split_index).otherwise(
            split_index
        )
    return split_index


def split_train_test(
    labeled_df: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``conjunto`` column set to 'test' for ``test_share`` of each class and 'train' for the rest."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must be from 0 to 1, not {test_share}")
    split_index = stratified_split_index(
        labeled_df, deterministic_random("event_id", seed, "split"), [test_share]
    )
    return labeled_df.withColumn(
        "conjunto", F.when(split_index == 0, "test").otherwise("train")
    )
