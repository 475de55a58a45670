"""Writable tables in the lake."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwatch import schemas
from ledgerwatch.sources.files import LakeTable
from ledgerwatch.sources.layer_table import MonthlyPartitionedTable
from ledgerwatch.sources.workspace import new_scratch_path

BATCH_COLUMN = "lote"

_FORMAT_CONF_KEY = "spark.ledgerwatch.format"


class AppendOnlyTable(Protocol):
    """Interface for a load target, either a lake table or a database table."""

    def read(self) -> DataFrame:
        """Read the current rows."""

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing ones."""


@dataclass(frozen=True)
class BatchTable:
    """A table with one partition per micro-batch, which makes replays idempotent."""

    table: LakeTable

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, overwriting the output of any earlier attempt."""
        self.table.replace_partitions(df.withColumn(BATCH_COLUMN, F.lit(batch_id)))

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self.table.read().drop(BATCH_COLUMN)

    def read_stream(self) -> DataFrame:
        """Stream existing and future batches without splitting any across micro-batches."""
        return self.table.read_stream(batch_bytes=None).drop(BATCH_COLUMN)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per ``key``, upserted one micro-batch at a time.

    To avoid a full table rewrite per batch, each batch writes only its own rows, and
    reads select the latest version of each key. A full snapshot is written every
    ``snapshot_every`` batches, so reads never go further back than the latest
    snapshot and older partitions can be expired.
    """

    table: LakeTable
    key: str
    snapshot_every: int = 32

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Update rows with an existing key and insert the rest. Replaying a batch is idempotent."""
        batch_id_col = F.lit(batch_id)
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            since_last_snapshot = F.col(BATCH_COLUMN).between(
                batch_id - self.snapshot_every, batch_id - 1
            )
            existing_df = self.table.read().filter(since_last_snapshot)
            updates_df = self._newest(
                existing_df.unionByName(
                    updates_df.withColumn(BATCH_COLUMN, batch_id_col)
                )
            )
        self.table.replace_partitions(updates_df.withColumn(BATCH_COLUMN, batch_id_col))

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        versions_df = self.table.read()
        last_batch_id = versions_df.agg(F.max(BATCH_COLUMN)).first()[0] or 0
        return self._newest(
            versions_df.filter(
                F.col(BATCH_COLUMN)
                >= last_batch_id - last_batch_id % self.snapshot_every
            )
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        row_struct = F.struct(
            *(name for name in versions_df.columns if name != BATCH_COLUMN)
        )
        return (
            versions_df.groupBy(self.key)
            .agg(F.max_by(row_struct, BATCH_COLUMN).alias("row"))
            .select("row.*")
        )


@dataclass(frozen=True)
class ShallowClone:
    """A clone of an append-only table that shares the original's files and stores only added rows."""

    original: Callable[[], DataFrame]
    added: LakeTable

    def read(self, flag: str | None = None) -> DataFrame:
        """Read all rows, optionally marking those added to the clone in a boolean column named ``flag``."""
        original_df = self.original()
        added_df = self.added.read()
        if flag is not None:
            original_df = original_df.withColumn(flag, F.lit(False))
            added_df = added_df.withColumn(flag, F.lit(True))
        return original_df.unionByName(added_df)

    def append(self, df: DataFrame) -> None:
        """Append rows to the clone only."""
        self.added.append(df)


@dataclass(frozen=True)
class Lake:
    """A root directory for job output tables and streaming checkpoints."""

    spark: SparkSession
    root: str
    format: str = "parquet"

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Lake":
        """Open the lake at ``root``, defaulting to a new one in the shared checkpoint directory."""
        return cls(
            spark,
            root or new_scratch_path(spark, "lake"),
            spark.conf.get(_FORMAT_CONF_KEY, cls.format),
        )

    def path(self, name: str) -> str:
        """Return the path of the table, export or model ``name``."""
        return f"{self.root}/{name}"

    def progress(self, stream_name: str) -> str:
        """Return the checkpoint location for ``stream_name``."""
        return self.path(f"progreso/{stream_name}")

    def table(self, name: str, schema: StructType, *partition_by: str) -> LakeTable:
        """Return the table ``name``, whether or not it exists yet."""
        return LakeTable(self.spark, self.path(name), schema, partition_by, self.format)

    def batch_table(self, name: str, schema: StructType) -> BatchTable:
        """Return the table ``name``, partitioned by micro-batch."""
        schema = schemas.struct(schema, **{BATCH_COLUMN: schemas.LONG})
        return BatchTable(self.table(name, schema, BATCH_COLUMN))

    def upsert_table(self, name: str, schema: StructType, key: str) -> UpsertTable:
        """Return the table ``name``, which a stream upserts into by ``key``."""
        return UpsertTable(self.batch_table(name, schema).table, key)

    def totals_table(self, name: str) -> LakeTable:
        """Return the monthly totals table ``name``, partitioned by month."""
        return self.table(name, schemas.GOLD, "periodo")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read it back."""
        fields = {field.name: field.dataType for field in df.schema}
        table = self.table(name, schemas.struct(**fields))
        table.overwrite(df)
        return table.read()

    @property
    def bronze(self) -> MonthlyPartitionedTable:
        """All topic records, decoded but unfiltered, partitioned by arrival month."""
        return MonthlyPartitionedTable(
            self.spark,
            self.path("bronze"),
            schemas.BRONZE,
            "kafka_timestamp",
            "llegada",
            self.format,
        )

    @property
    def silver(self) -> MonthlyPartitionedTable:
        """All valid events, typed and partitioned by event month."""
        return MonthlyPartitionedTable(
            self.spark,
            self.path("silver"),
            schemas.SILVER,
            "ts",
            "periodo",
            self.format,
        )

    @property
    def gold(self) -> LakeTable:
        """The monthly totals of Silver by status and currency."""
        return self.totals_table("gold")

    @property
    def report_parts(self) -> LakeTable:
        """Report documents issued from this lake, stored as ordered parts and partitioned by report."""
        return self.table("reportes_partes", schemas.REPORT_PARTS, "reporte_id")
