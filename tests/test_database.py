"""Tests for JDBC reads and writes, using Spark's bundled in-memory Derby engine. No server is required."""

import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerwatch.fraud.training import append_predictions
from ledgerwatch.plans import live, lookups
from ledgerwatch.plans.regulatory import issue_monthly_report
from ledgerwatch.session import with_settings
from ledgerwatch.sources.database import AUDIT_TABLES, Database
from ledgerwatch.sources.dataset import Dataset, Stores
from tests.support import (
    account,
    assert_same_rows,
    client,
    event,
    collect_by_key,
    messages,
    prediction,
    report,
    run_reference_sql,
    read_stored_rows,
    transaction,
    write_dataset,
)

RUN_TIME = datetime(2025, 7, 1)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a dataset without null strings, which Spark's Derby dialect cannot write to a VARCHAR column."""
    return write_dataset(
        tmp_path_factory.mktemp("database"),
        clientes=[client(rut="1-9", email="nadie@example.test")],
        cuentas=[account()],
        transacciones_procesadas=[
            transaction(f"e{day}", ts=datetime(2025, 3, day)) for day in range(1, 8)
        ],
        reportes_regulatorios=[report(contenido_json='{"generado_por": "Oficina Ñ"}')],
        predicciones_modelo=[prediction(10)],
        mensajes=messages(
            event("e1"),
            event("new"),
            event("new"),
            event("orphan", cuenta_id="unknown"),
        ),
    )


@pytest.fixture
def database(spark, folder):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    dataset = Dataset(spark, folder)
    for name in AUDIT_TABLES:
        df = dataset.read(name).withColumnRenamed("ts", "timestamp")
        column_types = ", ".join(
            f"{column} VARCHAR(9000)"
            for column, dtype in df.dtypes
            if dtype == "string"
        )
        df.write.option("createTableColumnTypes", column_types).jdbc(
            url, f"audit.{name}"
        )
    settings = {
        "spark.ledgerwatch.jdbc.namespace": "audit",
        "spark.ledgerwatch.jdbc.connections": "3",
    }
    with with_settings(spark, settings):
        yield Database(spark, url)


def test_snapshot_matches_database(spark, folder, database, tmp_path):
    counts = dict(
        live.snapshot_database(
            spark, str(tmp_path), database.url, with_catalog=False
        ).collect()
    )
    for name in AUDIT_TABLES:
        expected = read_stored_rows(folder, name)
        assert counts[name] == len(expected)
        assert_same_rows(Dataset(spark, str(tmp_path)).read(name), expected)


def test_jdbc_read_uses_multiple_partitions(database):
    df = database.table("transacciones_procesadas").read()
    assert df.select(F.spark_partition_id()).distinct().count() > 1


def test_lakehouse_database_load_is_idempotent(spark, folder, database, tmp_path):
    source = Dataset(spark, folder).topic.path
    for lake_root in (str(tmp_path / "first"), str(tmp_path / "second")):
        live.run_lakehouse(
            spark,
            folder,
            source,
            lake_root,
            database.url,
            batch_seconds=0.1,
            until_idle=True,
        )
    expected = run_reference_sql(folder, "serving_load")
    for row in expected:
        del row["nueva"]
    assert_same_rows(
        database.table("transacciones_procesadas").read().drop("procesado_en"), expected
    )


def test_report_insert_is_idempotent(spark, folder, database, lake):
    for _ in range(2):
        issued = issue_monthly_report(
            spark, folder, lake.root, 2025, 3, RUN_TIME, database.url
        ).first()
    stored = collect_by_key(
        database.table("reportes_regulatorios").read(), "reporte_id"
    )
    assert stored[issued.reporte_id]["contenido_json"] == issued.contenido_json


def test_prediction_ids_continue_from_max_stored_id(spark, database):
    scored_df = spark.sql(
        "SELECT 'e1' AS event_id, 0.75D AS probabilidad_sospechosa, 1 AS prediccion_binaria"
    )
    appended_df = append_predictions(
        scored_df, database.table("predicciones_modelo"), RUN_TIME
    )
    assert appended_df.collect() == [(11, "e1", 0.75, 1, RUN_TIME)]


def test_missing_predictions_table_reads_as_empty_and_is_created_on_append(
    spark, database
):
    spark.range(1).write.jdbc(database.url, "fresh.other")
    scored_df = spark.sql(
        "SELECT 'e1' AS event_id, 0.75D AS probabilidad_sospechosa, 1 AS prediccion_binaria"
    )
    with with_settings(spark, {"spark.ledgerwatch.jdbc.namespace": "fresh"}):
        table = database.table("predicciones_modelo")
    assert table.read().isEmpty()
    assert append_predictions(scored_df, table, RUN_TIME).collect() == [
        (1, "e1", 0.75, 1, RUN_TIME)
    ]


def test_job_reads_database_via_storage_config(spark, database, empty_dir):
    storage = Stores(empty_dir, database_url=database.url)
    assert (
        lookups.account_statistics(spark, storage, "a1").first().total_transacciones
        == 7
    )


def test_credentials_come_from_session_config_and_are_hidden_from_repr(spark):
    # Dummy password, used only in this test.
    with with_settings(spark, {"spark.ledgerwatch.jdbc.password": "made-up"}):
        table = Database(
            spark, "jdbc:postgresql://db.test/audit?password=made-up"
        ).table("clientes")
    assert table.options["password"] == "made-up"
    assert "made-up" not in repr(table)
