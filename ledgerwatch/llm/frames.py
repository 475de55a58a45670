"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Keys have a fixed width, so this limit keeps a broadcast to tens of megabytes.
MAX_BROADCAST_KEYS = 500_000

ROW_KEY = ("doc_id", "text_hash")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings from one SQL literal, so that no Python worker is needed."""
    row_type = StructType.fromDDL(schema)
    records = json.dumps([dict(zip(row_type.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records), ArrayType(row_type)))
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Return the ``ROW_KEY`` columns, which distinguish documents even if ids are null or duplicated."""
    return [F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash")]


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    id_col: str,
    text_col: str,
    broadcast: bool = False,
) -> tuple[DataFrame, str]:
    """Left join ``findings``, which must be unique by ``ROW_KEY``, to the documents as a struct column.

    Returns the joined DataFrame and the name of the added column, which is null for unmatched documents.
    """
    finding_col = unique_column_name(docs, "finding")
    struct_df = findings.select(F.struct("*").alias(finding_col))
    condition = F.col(id_col).eqNullSafe(F.col(finding_col).doc_id) & (
        F.xxhash64(text_col) == F.col(finding_col).text_hash
    )
    return (
        docs.join(
            F.broadcast(struct_df) if broadcast else struct_df, condition, "left"
        ),
        finding_col,
    )


def split_by_keys(
    docs: DataFrame, keys: DataFrame, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split documents into (matched, unmatched) by whether their ``ROW_KEY`` is in the materialized ``keys``.

    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast to avoid shuffling the text. Larger key sets
    use a shuffle join on the key, which is evenly distributed.
    """
    can_broadcast = keys.count() <= MAX_BROADCAST_KEYS
    joined, match_col = join_findings(
        docs, keys.select(*ROW_KEY), id_col, text_col, broadcast=can_broadcast
    )
    return joined.filter(F.isnotnull(match_col)).drop(match_col), joined.filter(
        F.isnull(match_col)
    ).drop(match_col)
