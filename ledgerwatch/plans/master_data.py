"""Client and account loads, and constraint checks for all audit tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators import constraints
from ledgerwatch.operators.events import decode_messages
from ledgerwatch.operators.master_data import load_accounts, load_clients
from ledgerwatch.sources.dataset import DataDir, Dataset, open_lake

# Each entry is (child table, foreign key column, parent table, parent key column).
_FOREIGN_KEYS = (
    ("cuentas", "cliente_id", "clientes", "cliente_id"),
    ("transacciones_procesadas", "cliente_id", "clientes", "cliente_id"),
    ("transacciones_procesadas", "cuenta_id", "cuentas", "cuenta_id"),
    ("predicciones_modelo", "transaction_id", "transacciones_procesadas", "event_id"),
)


def client_load(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Insert the requested clients into a copy of the clients table; return each request's outcome.

    Requests are applied in id order, and only a successful insert reserves its client id and tax id.
    ``resultado`` is INSERTADA, INVALIDA, ID_EXISTENTE or RUT_EXISTENTE.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    return load_clients(data.requests, data.copy_in(lake, "clientes"))


def account_load(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Insert the requested clients and then their accounts; return each account request's outcome.

    Clients are loaded first so that a new account can reference a new client. ``resultado`` is
    INSERTADA, INVALIDA, SIN_CLIENTE or ID_EXISTENTE.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    clients = data.copy_in(lake, "clientes")
    load_clients(data.requests, clients)
    return load_accounts(data.requests, data.copy_in(lake, "cuentas"), clients.read())


def constraint_violations(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming rows against their table's constraints, and count the violations per rule.

    Run this before a load to preview what would be rejected. Rules with no violations are listed
    too. The offending rows are written to ``infracciones``.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    inputs = {
        "evento": (decode_messages(data.messages), constraints.EVENT_RULES),
        "cliente": (
            constraints.extract_request_fields(data.requests, "cliente"),
            constraints.CLIENT_RULES,
        ),
        "cuenta": (
            constraints.extract_request_fields(data.requests, "cuenta"),
            constraints.ACCOUNT_RULES,
        ),
    }
    violations = _union_with_labels(
        "origen",
        {name: constraints.find_violations(*args) for name, args in inputs.items()},
    )
    keys = ["origen", "campo", "regla"]
    stored_violations = lake.publish("infracciones", violations)
    violation_counts = stored_violations.groupBy(*keys).agg(
        F.count("*").alias("infracciones")
    )
    # Count the raw messages to avoid decoding them again.
    count_inputs = inputs | {"evento": (data.messages, constraints.EVENT_RULES)}
    row_counts = _union_with_labels(
        "origen",
        {
            name: constraints.count_evaluated_rows(*args)
            for name, args in count_inputs.items()
        },
    )
    return row_counts.join(violation_counts, keys, "left").fillna(0)


def duplicate_keys(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List duplicate ids and tax ids across stored rows and pending requests.

    Invalid requests are included, and values are compared without normalisation.
    """
    data = Dataset(spark, data_dir)
    clients, accounts = (
        constraints.extract_request_fields(data.requests, kind)
        for kind in ("cliente", "cuenta")
    )
    return constraints.find_duplicate_keys(
        data.clients, clients, ["cliente_id", "rut"]
    ).union(constraints.find_duplicate_keys(data.accounts, accounts, ["cuenta_id"]))


def foreign_key_orphans(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the foreign key values in the audit tables that have no matching parent row.

    Returns one row per foreign key and orphaned value, with the number of referencing rows. Null
    foreign keys are allowed.
    """
    data = Dataset(spark, data_dir)
    orphans = {
        f"{child}.{column}": constraints.find_orphan_keys(
            data.read(child), column, data.read(parent), key
        )
        for child, column, parent, key in _FOREIGN_KEYS
    }
    return _union_with_labels("relacion", orphans)


def _union_with_labels(
    label_column: str, dfs_by_label: dict[str, DataFrame]
) -> DataFrame:
    labelled = [
        df.select(F.lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(DataFrame.union, labelled)
