"""Class balancing by synthetic minority oversampling (SMOTE; Chawla et al., 2002)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.fraud.features import (
    AMOUNT_FEATURE,
    DISCRETE_FEATURES,
    FEATURES,
    LABEL,
)
from ledgerwatch.fraud.sampling import RANDOM_RANGE, SEED, deterministic_random
from ledgerwatch.functions.grid import Grid
from ledgerwatch.operators.neighbors import nearest_neighbors

NUM_NEIGHBORS = 5


@dataclass(frozen=True)
class Minority:
    """The minority class label, its row count, and the extra rows needed to balance the classes."""

    label: int
    size: int
    shortfall: int

    @classmethod
    def of(cls, labeled_df: DataFrame) -> "Minority":
        """Identify the minority class from the label counts. Ties resolve to the suspicious class."""
        total_count, suspicious_count = labeled_df.agg(
            F.count("*"), F.count_if(F.col(LABEL) == 1)
        ).first()
        size = min(suspicious_count, total_count - suspicious_count)
        return cls(
            label=int(size == suspicious_count),
            size=size,
            shortfall=total_count - 2 * size,
        )


def find_minority_neighbors(
    features_df: DataFrame, minority: Minority, slack: float = 0.0
) -> DataFrame:
    """Find each minority row's five nearest neighbors within its class, using all features."""
    minority_df = features_df.filter(F.col(LABEL) == minority.label)
    grid = Grid(DISCRETE_FEATURES)
    return nearest_neighbors(
        minority_df,
        "event_id",
        AMOUNT_FEATURE,
        grid,
        NUM_NEIGHBORS,
        slack,
        count=minority.size,
    )


def generate_synthetic_examples(
    features_df: DataFrame, minority: Minority, seed: int = SEED
) -> DataFrame:
    """Generate enough rows to balance the classes by interpolating between minority rows and their neighbors."""
    neighbor_count = min(NUM_NEIGHBORS, minority.size - 1)
    synthetic_count = minority.shortfall if neighbor_count > 0 else 0
    # Sample a source row and a neighbor rank for each example, then join to fetch that pair.
    samples_df = features_df.sparkSession.range(1, synthetic_count + 1).select(
        F.col("id").alias("sintetico_id"),
        (deterministic_random("id", seed, "origin") % max(minority.size, 1) + 1).alias(
            "posicion"
        ),
        (deterministic_random("id", seed, "neighbor") % max(neighbor_count, 1) + 1)
        .cast("int")
        .alias("rango"),
        (deterministic_random("id", seed, "step") / RANDOM_RANGE).alias("paso"),
    )
    # The samples have only four numeric columns; a shuffle hash join avoids sorting the much wider pairs.
    return (
        samples_df.hint("shuffle_hash")
        .join(find_minority_neighbors(features_df, minority), ["posicion", "rango"])
        .selectExpr(
            "sintetico_id",
            f"{minority.label} AS {LABEL}",
            "event_id AS origen_id",
            "vecino_id",
            "paso",
            *(
                f"origen.{name} + paso * (vecino.{name} - origen.{name}) AS {name}"
                for name in FEATURES
            ),
        )
    )


def build_balanced_dataset(
    features_df: DataFrame, synthetic_df: DataFrame
) -> DataFrame:
    """Union the original rows (keyed by event_id) with the synthetic rows (keyed by sintetico_id)."""
    return features_df.unionByName(synthetic_df, allowMissingColumns=True)
