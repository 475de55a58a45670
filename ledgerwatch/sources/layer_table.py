"""A month-partitioned streaming sink table that can be compacted while the stream is running.

Compaction writes merged files to a sibling directory, followed by a manifest of the files it
added and replaced. Readers only use complete manifests, so an interrupted run has no effect.
The sink's own files and metadata log are never modified. Downstream streams keep reading
those, so they never reprocess compacted rows as new data.
"""

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ledgerwatch import schemas
from ledgerwatch.functions.times import month_of
from ledgerwatch.sources.files import BATCH_BYTES, LakeTable
from ledgerwatch.sources.workspace import (
    list_paths,
    materialize,
    uris_to_paths,
    small_frame,
)

TARGET_FILE_BYTES = 256 * 2**20

_MANIFEST_SCHEMA = schemas.struct(archivo=schemas.TEXT, reemplazado=schemas.BOOLEAN)
_COMPACTED_PATH_MARKER = "_compactado/datos/pasada="


@dataclass(frozen=True)
class MonthlyPartitionedTable:
    """A table partitioned by the month of the ``time`` column, in ``<month>=YYYY-MM`` directories."""

    spark: SparkSession
    path: str
    schema: StructType
    time: str
    month: str
    format: str = "parquet"

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._streamed.exists()

    def create_if_absent(self) -> None:
        """Create an empty table if none exists, so that readers can start before data arrives."""
        self._streamed.create_if_absent()

    def read(self, file_column: str | None = None) -> DataFrame:
        """Read the current rows, optionally adding each row's source file path as ``file_column``."""
        file_cols = [F.col("archivo").alias(file_column)] if file_column else []
        return self._current().select(*self.schema.names, *file_cols)

    def read_stream(self, batch_bytes: int | None = BATCH_BYTES) -> DataFrame:
        """Stream existing and newly appended rows, reading about ``batch_bytes`` per micro-batch."""
        return self._streamed.read_stream(batch_bytes).drop(self.month)

    def stream_writer(self, rows: DataFrame) -> DataStreamWriter:
        """Return a writer that appends every row of a stream exactly once."""
        return self._streamed.stream_writer(
            rows.withColumn(self.month, month_of(self.time))
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> tuple[int, int]:
        """Merge each month's files smaller than half of ``target_bytes`` into files of about ``target_bytes``.

        A partition is only rewritten if it has multiple small files, at least one of them added since
        its last compaction. Returns the number of files replaced and the number of files added.
        """
        if self.format == "delta":
            raise ValueError("a Delta table is compacted by its own OPTIMIZE command")
        plan_df = materialize(self._merge_plan(target_bytes))
        replaced_files, num_groups = plan_df.agg(
            F.collect_list("archivo"), F.max("group") + 1
        ).first()
        if not replaced_files:
            return 0, 0
        run_id, replaced_files = uuid.uuid4().hex, uris_to_paths(replaced_files)
        output_dir = f"{self._merged_dir}/pasada=p{run_id}"
        grouped_df = (
            self._load(replaced_files)
            .join(plan_df, "archivo")
            .repartitionById(num_groups, "group")
        )
        writer = (
            grouped_df.select(*self._streamed.schema.names)
            .write.format(self.format)
            .partitionBy(self.month)
        )
        writer.save(output_dir, maxRecordsPerFile=0)
        added_files = list_paths(self.spark, f"{output_dir}/*/part-*")
        entries = [
            *((file, True) for file in replaced_files),
            *((file, False) for file in added_files),
        ]
        small_frame(self.spark, entries, _MANIFEST_SCHEMA).coalesce(1).write.parquet(
            f"{self._manifest_dir}/{run_id}"
        )
        return len(replaced_files), len(added_files)

    @property
    def _streamed(self) -> LakeTable:
        storage_schema = schemas.struct(self.schema, **{self.month: schemas.TEXT})
        return LakeTable(
            self.spark, self.path, storage_schema, (self.month,), self.format
        )

    @property
    def _merged_dir(self) -> str:
        return f"{self.path}_compactado/datos"

    @property
    def _manifest_dir(self) -> str:
        return f"{self.path}_compactado/manifiestos"

    def _current(self) -> DataFrame:
        """Read the current rows with their month, file path and file size. Each manifest is a single file."""
        sink_df = self._streamed.read()
        if not self.exists():
            return sink_df.withColumns({"archivo": F.lit(""), "bytes": F.lit(0)})
        manifests = list_paths(self.spark, f"{self._manifest_dir}/*/part-*")
        if not manifests:
            return _with_file_metadata(sink_df)
        entries = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(*manifests).collect()
        files = {*uris_to_paths(sink_df.inputFiles()), *(file for file, _ in entries)}
        return self._load(
            sorted(files - {file for file, is_replaced in entries if is_replaced})
        )

    def _load(self, files: list[str]) -> DataFrame:
        files_by_base_dir = {}
        for file in files:
            files_by_base_dir.setdefault(
                self._merged_dir if _COMPACTED_PATH_MARKER in file else self.path, []
            ).append(file)
        schema = self._streamed.schema
        dfs = [
            _with_file_metadata(
                self.spark.read.load(
                    paths, self.format, schema, basePath=base_dir
                ).select(*schema.names)
            )
            for base_dir, paths in files_by_base_dir.items()
        ]
        return reduce(DataFrame.union, dfs)

    def _merge_plan(self, target_bytes: int) -> DataFrame:
        """Return one row per file to compact, with the index of its output file."""
        files_df = self._current().select(self.month, "archivo", "bytes")
        small_files_df = files_df.filter(2 * F.col("bytes") < target_bytes).distinct()
        # From here on there is one row per small file.
        month_window = Window.partitionBy(self.month)
        needs_compaction = (F.count("*").over(month_window) > 1) & F.bool_or(
            ~F.col("archivo").contains(_COMPACTED_PATH_MARKER)
        ).over(month_window)
        bytes_before = F.sum("bytes").over(month_window.orderBy("archivo")) - F.col(
            "bytes"
        )
        binned_df = small_files_df.withColumns(
            {"due": needs_compaction, "place": F.floor(bytes_before / target_bytes)}
        ).filter("due")
        return binned_df.select(
            "archivo",
            (F.dense_rank().over(Window.orderBy(self.month, "place")) - 1).alias(
                "group"
            ),
        )


def _with_file_metadata(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*", "_metadata.file_path AS archivo", "_metadata.file_size AS bytes"
    )
