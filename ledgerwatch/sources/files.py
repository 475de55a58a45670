"""The file-based table abstraction underlying all lake tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from ledgerwatch.sources.workspace import path_exists

# Default maxBytesPerTrigger. This is a soft limit: a micro-batch always reads at least one file.
BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class LakeTable:
    """A file-based table with a fixed schema. A table that does not exist yet reads as empty."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return path_exists(self.spark, self.path)

    def create_if_absent(self) -> None:
        """Create an empty table if none exists, so that readers can start before data arrives."""
        if not self.exists():
            self.append(self._empty())

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        return self._load(self.spark.read) if self.exists() else self._empty()

    def read_stream(self, batch_bytes: int | None = BATCH_BYTES) -> DataFrame:
        """Stream existing and newly appended rows. ``batch_bytes=None`` removes the micro-batch size limit."""
        options = {} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}
        return self._load(self.spark.readStream.options(**options))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._writer(df).save(self.path, mode="append")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table's data and stored schema."""
        self._writer(df).save(
            self.path,
            mode="overwrite",
            partitionOverwriteMode="static",
            overwriteSchema="true",
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._writer(df).save(
            self.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends each row of ``df`` exactly once."""
        writer = df.select(*self.schema.names).writeStream.format(self.format)
        return writer.partitionBy(*self.partition_by).option("path", self.path)

    def _empty(self) -> DataFrame:
        null_columns = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        ]
        return self.spark.range(1).selectExpr(*null_columns).limit(0)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        # Delta stores the schema in its transaction log and rejects a user-specified schema.
        schema = None if self.format == "delta" else self.schema
        return reader.load(self.path, format=self.format, schema=schema).select(
            *self.schema.names
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.to(self.schema).write.format(self.format).partitionBy(*self.partition_by)
        )
