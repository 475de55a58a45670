"""Scratch space for intermediate results, on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerwatch.session import is_local

_CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

# Materializes a DataFrame and returns the stored result.
Stage = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_CONF_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerwatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_dir(spark: SparkSession) -> Iterator[str]:
    """Create a scratch directory under the shared checkpoint directory and delete it on exit."""
    scratch_path = new_scratch_path(spark, "scratch")
    file_system, hadoop_path = _get_filesystem_and_path(spark, scratch_path)
    file_system.mkdirs(hadoop_path)
    try:
        yield scratch_path
    finally:
        file_system.delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path or glob matches anything, on any file system that Spark can read."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path) or bool(file_system.globStatus(hadoop_path))


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the fully qualified paths matching the glob ``pattern``."""
    file_system, hadoop_pattern = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_pattern) or ()
    ]


def uris_to_paths(uris: Iterable[str]) -> list[str]:
    """Convert file URIs reported by Spark to the path format used by its readers and :func:`list_paths`."""
    return [unquote(uri).replace(":///", ":/", 1) for uri in uris]


def rename_files(
    spark: SparkSession, pattern: str, name_in: Callable[[str], str]
) -> None:
    """Rename each file matching the glob ``pattern`` to ``name_in(parent directory name)``."""
    file_system, hadoop_pattern = _get_filesystem_and_path(spark, pattern)
    for status in file_system.globStatus(hadoop_pattern):
        file = status.getPath()
        parent_dir = file.getParent()
        if not file_system.rename(
            file, parent_dir.suffix(f"/{name_in(parent_dir.getName())}")
        ):
            raise OSError(f"could not rename {file}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a staging table and read it back, so that it is computed only once.

    The result survives executor loss, and the planner knows its actual size.
    The staging directory is created here and deleted when the application exits.
    """
    spark = rows.sparkSession
    staging_dir = new_scratch_path(spark, "staging")
    staged_df = _staged_in(staging_dir, rows)
    file_system, hadoop_path = _get_filesystem_and_path(spark, staging_dir)
    file_system.deleteOnExit(hadoop_path)
    return staged_df


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a :func:`materialize` variant for long-running jobs, whose tables are deleted after the block."""
    with scratch_dir(spark) as staging_dir:
        yield lambda rows: _staged_in(f"{staging_dir}/{uuid.uuid4().hex}", rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions in a block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so that reading it needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _staged_in(folder: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
