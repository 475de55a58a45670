"""Tables of a relational database, read and written in parallel over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.errors.exceptions.captured import CapturedException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerwatch.sources.workspace import small_frame

_DEFAULT_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}
# SQLSTATE codes for "table not found" in PostgreSQL, Derby and ODBC/MySQL, respectively.
_TABLE_NOT_FOUND_SQL_STATES = ("42P01", "42X05", "42S02")


@dataclass(frozen=True)
class JdbcTable:
    """A database table or parenthesised subquery, conformed to one of the library's schemas.

    ``options``, including credentials, are passed through to Spark's JDBC source.
    ``stored_names`` maps schema column names to database column names. If ``split_by``
    names a timestamp column, reads are range-partitioned on it. ``connections`` caps
    concurrent connections for both reads and writes. An ``optional`` table reads as
    empty until the first append creates it.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str
    schema: StructType
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    stored_names: Mapping[str, str] = field(default_factory=dict)
    split_by: str | None = None
    connections: int = 8
    optional: bool = False

    def exists(self) -> bool:
        """Return whether the table exists. Errors other than "table not found" are re-raised."""
        try:
            self._load(self.table)
        except (Py4JJavaError, CapturedException) as error:
            if self._sql_state(error) not in _TABLE_NOT_FOUND_SQL_STATES:
                raise
            return False
        return True

    def read(self) -> DataFrame:
        """Read the table, with predicate pushdown and column pruning."""
        if self.optional and not self.exists():
            return small_frame(self.spark, [], self.schema)
        df = self._load(self.table, self._spans() if self.split_by else None)
        column_renames = {
            stored_name: name for name, stored_name in self.stored_names.items()
        }
        return df.withColumnsRenamed(column_renames).to(self.schema)

    def append(self, df: DataFrame) -> None:
        """Insert rows in batches, one transaction per connection."""
        renamed_df = df.to(self.schema).withColumnsRenamed(dict(self.stored_names))
        # Use repartition because coalesce would also reduce upstream parallelism.
        renamed_df.repartition(self.connections).write.jdbc(
            self.url, self.table, "append", self._properties()
        )

    def _spans(self) -> list[str] | None:
        """Return partition predicates that match each row exactly once, or None for a single-partition read."""
        column = f'"{self.stored_names.get(self.split_by, self.split_by)}"'
        bounds_query = f"(SELECT min({column}) AS earliest, max({column}) AS latest FROM {self.table}) extent"
        min_ts, max_ts = self._load(bounds_query).first()
        if min_ts == max_ts or self.connections == 1:
            return None
        split_points = (
            min_ts + (max_ts - min_ts) * n / self.connections
            for n in range(1, self.connections)
        )
        boundaries = [f"{{ts '{split_point}'}}" for split_point in split_points]
        range_predicates = [
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(boundaries)
        ]
        return [
            f"{column} < {boundaries[0]} OR {column} IS NULL",
            *range_predicates,
            f"{column} >= {boundaries[-1]}",
        ]

    def _load(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._properties()
        )

    def _sql_state(self, error: Py4JJavaError | CapturedException) -> str | None:
        cause = (
            error.java_exception if isinstance(error, Py4JJavaError) else error._origin
        )
        while cause is not None and not is_instance_of(
            self.spark._sc._gateway, cause, "java.sql.SQLException"
        ):
            cause = cause.getCause()
        return None if cause is None else cause.getSQLState()

    def _properties(self) -> dict[str, str]:
        return {**_DEFAULT_OPTIONS, **self.options}
