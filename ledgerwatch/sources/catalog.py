"""The column catalog of the lake."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ledgerwatch import schemas
from ledgerwatch.sources.dataset import Dataset
from ledgerwatch.sources.workspace import small_frame

_LAKE_CATALOG_SCHEMA = schemas.struct(
    table_name=schemas.TEXT,
    column_name=schemas.TEXT,
    ordinal_position=schemas.INT,
    data_type=schemas.TEXT,
)


def list_lake_columns(dataset: Dataset, tables: Iterable[str]) -> DataFrame:
    """Return one row per column of each table, using the schema merged from all its Parquet footers."""
    rows = []
    for table in tables:
        merged_schema = dataset.spark.read.parquet(
            dataset.path(table), mergeSchema=True
        ).schema
        rows += [
            (table, field.name, position, field.dataType.simpleString())
            for position, field in enumerate(merged_schema, start=1)
        ]
    return small_frame(dataset.spark, rows, _LAKE_CATALOG_SCHEMA)
