"""Access to the audit database: its five tables, column catalog and grants."""

from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from ledgerwatch.schemas import SOURCE_TABLES
from ledgerwatch.sources.jdbc import JdbcTable

_SETTINGS_PREFIX = "spark.ledgerwatch.jdbc."

# Maps each audit table to the timestamp column used to partition parallel reads.
AUDIT_TABLES = {
    "clientes": "fecha_registro",
    "cuentas": "fecha_apertura",
    "transacciones_procesadas": "ts",
    "reportes_regulatorios": "fecha_generacion",
    "predicciones_modelo": "timestamp_prediccion",
}

# PostgreSQL system catalog sources. A role without grants gets one row with null grant columns.
CATALOG_TABLES = {
    "catalogo_columnas": "information_schema.columns",
    "permisos_roles": """(
        SELECT account.rolname AS grantee, held.table_schema, held.table_name, held.privilege_type
        FROM pg_roles account
        LEFT JOIN information_schema.role_table_grants held ON held.grantee = account.rolname
    ) roles_with_grants""",
}


@dataclass(frozen=True)
class Database:
    """A database accessed through a JDBC ``url``.

    Other configuration comes from session settings under ``spark.ledgerwatch.jdbc.``, which keeps
    credentials out of job arguments: ``namespace`` is the database schema of the audit tables,
    ``connections`` caps concurrent connections to limit server load, and any other setting,
    such as ``user`` or ``password``, is passed through as a JDBC option.
    """

    spark: SparkSession
    url: str = field(repr=False)

    def table(self, name: str) -> JdbcTable:
        """Return the audit or catalog table ``name`` with its fixed schema."""
        options = {
            key.removeprefix(_SETTINGS_PREFIX): value
            for key, value in self.spark.conf.getAll.items()
            if key.startswith(_SETTINGS_PREFIX)
        }
        namespace = options.pop("namespace", "auditoria")
        connections = int(options.pop("connections", JdbcTable.connections))
        return JdbcTable(
            self.spark,
            self.url,
            table=CATALOG_TABLES.get(name, f"{namespace}.{name}"),
            schema=SOURCE_TABLES[name],
            # Send strings untyped so PostgreSQL can cast report documents to JSONB on insert.
            options={"stringtype": "unspecified", **options},
            stored_names={"ts": "timestamp"},
            split_by=AUDIT_TABLES.get(name),
            connections=connections,
            optional=name == "predicciones_modelo",
        )
