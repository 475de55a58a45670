"""JSON exports of report documents for the regulator, partitioned by period."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.sources.tables import Lake
from ledgerwatch.sources.workspace import file_size, rename_files, small_frame

_DOCUMENTS_SCHEMA = schemas.struct(periodo=schemas.TEXT, contenido_json=schemas.TEXT)
# A column value is backed by a single JVM array, so the maximum array length limits its size.
_MAX_VALUE_BYTES = 2**31 - 2**20


@dataclass(frozen=True)
class ReportExports:
    """A folder of UTF-8 documents, each stored as ``periodo=YYYY-MM/reporte_YYYY_MM.json``."""

    spark: SparkSession
    path: str

    @classmethod
    def of(cls, lake: Lake) -> "ReportExports":
        """Return the report exports stored in ``lake``."""
        return cls(lake.spark, lake.path("exportaciones"))

    def write(self, parts: DataFrame) -> None:
        """Export documents from (periodo, parte, texto) rows, overwriting existing exports for those periods.

        All parts of a period must be in one partition. Each part becomes one line of the period's
        file, so a document of any size can be written without being held in memory.
        """
        (
            parts.sortWithinPartitions("periodo", "parte")
            .select("periodo", "texto")
            .write.partitionBy("periodo")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", 0)
            .option("compression", "none")
            .mode("overwrite")
            .text(self.path)
        )
        rename_files(
            self.spark, f"{self.path}/periodo=*/part-*.txt", _build_report_file_name
        )

    def read(self, periods: Sequence[str]) -> DataFrame:
        """Read each period's export as one (periodo, contenido_json) row, raising if a file is too large."""
        if not periods:
            return small_frame(self.spark, [], _DOCUMENTS_SCHEMA)
        for path in self._files(periods):
            if file_size(self.spark, path) > _MAX_VALUE_BYTES:
                raise OverflowError(
                    f"{path} is complete, but too long for a table cell; issue it in parts"
                )
        return (
            self._text(periods, whole=True)
            .select("periodo", "value")
            .toDF(*_DOCUMENTS_SCHEMA.names)
        )

    def read_parts(self, periods: Sequence[str]) -> DataFrame:
        """Read one or more exports in parallel, returning one (periodo, parte, texto) row per line.

        parte is the file split's byte offset plus the line number within it, so it increases but has gaps.
        """
        split_start = F.col("_metadata.file_block_start").alias("start")
        row_id = F.monotonically_increasing_id().alias("row")
        lines = self._text(periods, whole=False).select(
            "periodo", split_start, row_id, F.col("value").alias("texto")
        )
        part_number = F.col("start") + F.row_number().over(
            Window.partitionBy("periodo", "start").orderBy("row")
        )
        return lines.select("periodo", part_number.alias("parte"), "texto")

    def _files(self, periods: Sequence[str]) -> list[str]:
        return [
            f"{self.path}/periodo={period}/{_build_report_file_name(period)}"
            for period in periods
        ]

    def _text(self, periods: Sequence[str], whole: bool) -> DataFrame:
        reader = self.spark.read.schema("value string, periodo string").option(
            "basePath", self.path
        )
        return reader.text(self._files(periods), wholetext=whole)


def _build_report_file_name(folder: str) -> str:
    return f"reporte_{folder.removeprefix('periodo=').replace('-', '_')}.json"
