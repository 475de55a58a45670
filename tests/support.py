"""Helpers for building small test tables and comparing results."""

import hashlib
import io
import json
import math
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerwatch.plans import sql
from ledgerwatch.schemas import SOURCE_TABLES, struct

NOON = datetime(2025, 3, 10, 12)

# Disable auto-broadcast joins and AQE partition coalescing so small inputs get the same plans as large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_df(spark, rows, schema):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_dataset(data_dir, **tables):
    """Write all source tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCE_TABLES.items():
        table = pa.Table.from_pylist(tables.pop(name, []), to_arrow_schema(schema))
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    assert not tables
    return str(data_dir)


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def run_duckdb_query(data_dir, query):
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(query)
        columns = [column[0] for column in cursor.description]
        return [dict(zip(columns, row)) for row in cursor.fetchall()]


def run_reference_sql(data_dir, statement_name):
    return run_duckdb_query(data_dir, sql.load_statement(statement_name))


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring order: floats to nine significant digits, other values exactly."""

    def sort_key(row):
        exact_values = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return exact_values, [
            value for value in row.values() if isinstance(value, float)
        ]

    actual, expected = (
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        for name, value in expected_row.items():
            if isinstance(value, float) and actual_row[name] is not None:
                assert math.isclose(
                    actual_row[name], value, rel_tol=1e-9, abs_tol=1e-12
                ), (name, actual_row, expected_row)
            else:
                assert actual_row[name] == value, (name, actual_row, expected_row)


def collect_by_key(result, key):
    rows = result if isinstance(result, list) else collect_rows(result)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def evaluate_expression(spark, values, data_type, expression):
    """Evaluate ``expression`` on a column ``x`` containing ``values`` and return the results in order."""
    df = create_df(spark, [{"x": value} for value in values], struct(x=data_type))
    # Without coalesce, Spark would evaluate the local relation during planning and bypass codegen.
    return [result for (result,) in df.coalesce(1).select(expression).collect()]


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def delete_last_commit(lake, stream_name):
    """Delete the latest checkpoint commit to simulate a crash, so the stream replays that batch on restart."""
    commits_dir = Path(lake.progress(stream_name), "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def list_data_files(directory):
    return set(Path(directory).rglob("part-*"))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_event_hash(fields):
    field_names = (
        "event_id",
        "cliente_id",
        "cuenta_id",
        "monto",
        "moneda",
        "estado",
        "timestamp",
    )
    payload = {name: fields.get(name) for name in field_names}
    return sha256(json.dumps(payload, sort_keys=True, ensure_ascii=False))


def compute_integrity_hash(document):
    payload = {
        key: value for key, value in document.items() if key != "hash_integridad"
    }
    return sha256(json.dumps(payload, sort_keys=True))


# All people, accounts and payments built by the factories below are synthetic test data.


def event(event_id="e1", **changes):
    fields = {
        "event_id": event_id,
        "cliente_id": "c1",
        "cuenta_id": "a1",
        "monto": 100.0,
        "moneda": "CLP",
        "estado": "APPROVED",
        "timestamp": NOON.isoformat(),
        **changes,
    }
    return {"hash_evento": compute_event_hash(fields), **fields}


def messages(*payloads, first_offset=0):
    """Build Kafka records from event dicts or raw text, with timestamps one second apart."""
    return [
        {
            "kafka_partition": offset % 2,
            "kafka_offset": offset,
            "kafka_timestamp": NOON + timedelta(seconds=offset),
            "kafka_value": (
                json.dumps(payload) if isinstance(payload, dict) else payload
            ),
        }
        for offset, payload in enumerate(payloads, start=first_offset)
    ]


def transaction(event_id="e1", monto="100", **changes):
    row = {
        "event_id": event_id,
        "cliente_id": "c1",
        "cuenta_id": "a1",
        "monto": Decimal(monto),
        "moneda": "CLP",
        "estado": "APPROVED",
        "ts": NOON,
        "procesado_en": NOON,
        **changes,
    }
    event_payload = {
        **row,
        "monto": float(row["monto"]),
        "timestamp": row["ts"].isoformat(),
    }
    return {"hash_evento": compute_event_hash(event_payload), **row}


def client(cliente_id="c1", **changes):
    row = {
        "nombre": "Nadie Inventado",
        "kyc_status": "VERIFIED",
        "fecha_registro": NOON,
    }
    return {"cliente_id": cliente_id, **row, **changes}


def account(cuenta_id="a1", **changes):
    row = {
        "cliente_id": "c1",
        "tipo_cuenta": "vista",
        "saldo": Decimal(5),
        "fecha_apertura": NOON,
    }
    return {"cuenta_id": cuenta_id, **row, **changes}


def make_request(solicitud_id, **payload):
    return {
        "solicitud_id": solicitud_id,
        "recibido_en": NOON + timedelta(minutes=solicitud_id),
        **payload,
    }


def prediction(prediction_id, transaction_id="e1", score=0.5, flagged=0, at=NOON):
    return {
        "id": prediction_id,
        "transaction_id": transaction_id,
        "probabilidad_sospechosa": score,
        "prediccion_binaria": flagged,
        "timestamp_prediccion": at,
    }


def report(reporte_id="r1", **changes):
    row = {
        "periodo": "2025-03",
        "total_transacciones": 1,
        "total_monto_clp": Decimal(100),
        "total_alertas": 0,
        "hash_integridad": "0" * 64,
        "fecha_generacion": NOON,
    }
    return {"reporte_id": reporte_id, **row, **changes}
