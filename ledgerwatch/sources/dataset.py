"""Access to the audit system's tables: a folder of ``<table>.parquet`` plus rows loaded later."""

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch import schemas
from ledgerwatch.schemas import SOURCE_TABLES
from ledgerwatch.sources.database import AUDIT_TABLES, Database
from ledgerwatch.sources.files import LakeTable
from ledgerwatch.sources.tables import AppendOnlyTable, Lake, ShallowClone
from ledgerwatch.sources.topics import FolderTopic
from ledgerwatch.sources.workspace import path_exists

_COPY_SCHEMAS = SOURCE_TABLES | {"reportes_regulatorios": schemas.WIDE_REPORTS}
# The only table that may be missing until a job first writes to it.
_PREDICTION_TABLE = "predicciones_modelo"


@dataclass(frozen=True)
class Stores:
    """A source data folder and the lake or database that jobs load rows into.

    Any job accepts this in place of the folder path. If a database is set, the five audit tables are
    read from it. Otherwise each is the union of the folder's rows and those appended in the lake.
    """

    folder: str
    lake_dir: str | None = None
    database_url: str | None = field(default=None, repr=False)


DataDir = str | Stores


def _table_property(name: str) -> property:
    return property(lambda dataset: dataset.read(name), doc=f"The table ``{name}``.")


class Dataset:
    """A job's input tables. Each table in the data folder is a Parquet file or a directory of Parquet files."""

    transactions = _table_property("transacciones_procesadas")
    backup = _table_property("transacciones_respaldo")
    messages = _table_property("mensajes")
    source_events = _table_property("eventos_origen")
    clients = _table_property("clientes")
    accounts = _table_property("cuentas")
    requests = _table_property("solicitudes")
    predictions = _table_property(_PREDICTION_TABLE)
    reports = _table_property("reportes_regulatorios")
    column_catalog = _table_property("catalogo_columnas")
    grants = _table_property("permisos_roles")
    role_policies = _table_property("politica_roles")

    def __init__(self, spark: SparkSession, data_dir: DataDir):
        self.spark = spark
        self.stores = data_dir if isinstance(data_dir, Stores) else Stores(data_dir)
        self.folder = self.stores.folder

    @property
    def topic(self) -> FolderTopic:
        """The archived messages as a topic."""
        return FolderTopic(self.spark, self._stream_path("mensajes"))

    def path(self, name: str) -> str:
        """Return the path of table ``name`` in the data folder."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the current contents of table ``name`` with its fixed schema."""
        if self._is_in_database(name):
            return Database(self.spark, self.stores.database_url).table(name).read()
        base_df = self._read_folder(name)
        lake_table = self._additions(name)
        return (
            base_df.unionByName(lake_table.read())
            if lake_table and lake_table.exists()
            else base_df
        )

    def read_stream(self, name: str) -> DataFrame:
        """Stream existing and newly appended rows of table ``name`` from both the data folder and the lake."""
        stream = LakeTable(
            self.spark, self._stream_path(name), SOURCE_TABLES[name]
        ).read_stream()
        if lake_table := self._additions(name):
            lake_table.create_if_absent()
            stream = stream.unionByName(lake_table.read_stream())
        return stream

    def sql_name(self, name: str) -> str:
        """Return a SQL table reference that reads the table's current rows each time a query runs."""
        if self._is_in_database(name):
            self.read(name).createOrReplaceTempView(name)
            return name
        base_ref = _sql_file_reference("parquet", self.path(name))
        if lake_table := self._additions(name):
            lake_table.create_if_absent()
            select = f"SELECT {', '.join(lake_table.schema.names)} FROM"
            return f"({select} {base_ref} UNION ALL {select} {_sql_file_reference(lake_table.format, lake_table.path)})"
        return base_ref

    def copy_in(self, lake: Lake, name: str) -> ShallowClone:
        """Return a shallow clone of the folder's table ``name`` that stores appended rows in ``lake``."""
        return ShallowClone(
            partial(self._read_folder, name), lake.table(name, _COPY_SCHEMAS[name])
        )

    def writable(self, name: str, lake: Lake) -> AppendOnlyTable:
        """Return the append target for table ``name``: the database table if configured, or a shallow clone."""
        if self._is_in_database(name):
            return Database(self.spark, self.stores.database_url).table(name)
        return self.copy_in(lake, name)

    def _is_in_database(self, name: str) -> bool:
        return bool(self.stores.database_url) and name in AUDIT_TABLES

    def _additions(self, name: str) -> LakeTable | None:
        if self.stores.lake_dir is None or name not in AUDIT_TABLES:
            return None
        return self.copy_in(Lake.at(self.spark, self.stores.lake_dir), name).added

    def _read_folder(self, name: str) -> DataFrame:
        if name == _PREDICTION_TABLE and path_exists(self.spark, self.folder):
            return LakeTable(self.spark, self.path(name), SOURCE_TABLES[name]).read()
        return self.spark.read.schema(SOURCE_TABLES[name]).parquet(self.path(name))

    def _stream_path(self, name: str) -> str:
        # The file stream source only accepts a single file if its path is a glob pattern.
        return self.path(f"{{{name}}}")


def open_lake(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None,
    database_url: str | None = None,
) -> tuple[Dataset, Lake]:
    """Return a job's dataset and output lake. The dataset includes rows loaded by earlier jobs."""
    config = Dataset(spark, data_dir).stores
    if output_dir and config.lake_dir not in (None, output_dir):
        raise ValueError(
            f"a job works on one lake, not on both {config.lake_dir} and {output_dir}"
        )
    lake = Lake.at(spark, output_dir or config.lake_dir)
    return (
        Dataset(
            spark, Stores(config.folder, lake.root, database_url or config.database_url)
        ),
        lake,
    )


def _sql_file_reference(file_format: str, path: str) -> str:
    return f"{file_format}.`{path.replace('`', '``')}`"
