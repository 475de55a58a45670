"""Masks, pseudonyms, erasure and the security audit. The secrets are made up for the tests."""

import hmac

import pytest

from ledgerwatch import schemas
from ledgerwatch.functions.privacy import hmac_pads, mask
from ledgerwatch.operators.privacy import pseudonymize
from ledgerwatch.plans.governance import lake_catalog_scan, security_audit
from ledgerwatch.plans.privacy import client_erasure, export_pseudonymized
from ledgerwatch.sources.database import AUDIT_TABLES
from ledgerwatch.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    evaluate_expression,
    collect_by_key,
    get_query_plan,
    collect_rows,
    run_reference_sql,
    read_stored_rows,
    write_dataset,
)


def test_mask_handles_unicode_letters_and_digits(spark):
    expected = {
        "900.111.222-K": "nnn.nnn.nnn-X",
        "Ñu ǅ蘭𝒜٣²_n": "Xx xxXn²_x",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, expected, schemas.TEXT, mask("x")) == list(
        expected.values()
    )


@pytest.mark.parametrize(
    ("dataset", "secret"), [("data_dir", "short"), ("odd_dir", "over a block" * 9)]
)
def test_pseudonyms_are_hmacs_usable_as_join_keys(
    request, spark, dataset, secret, lake
):
    def compute_hmac(plaintext):
        return (
            None
            if plaintext is None
            else hmac.new(secret.encode(), plaintext.encode(), "sha256").hexdigest()
        )

    folder = request.getfixturevalue(dataset)
    passthrough_cols = ("monto", "estado", "kyc_status", "tipo_cuenta")
    expected = [
        (
            row["event_id"],
            compute_hmac(row["cliente_id"]),
            compute_hmac(row["cuenta_id"]),
            *map(row.get, passthrough_cols),
        )
        for row in run_reference_sql(folder, "transaction_details")
    ]
    assert sorted(
        export_pseudonymized(spark, folder, secret, lake.root).collect()
    ) == sorted(expected)
    for name in ("transacciones_procesadas", "clientes", "cuentas"):
        exported_rows = collect_rows(
            spark.read.parquet(lake.path(f"seudonimos/{name}"))
        )
        assert (
            exported_rows[0]
            .keys()
            .isdisjoint({"nombre", "rut", "email", "hash_evento"})
        )
        expected_client_ids = {
            compute_hmac(row["cliente_id"]) for row in read_stored_rows(folder, name)
        }
        assert {row["cliente_id"] for row in exported_rows} == expected_client_ids


def test_secret_is_required_and_not_leaked_in_query_plan(spark, odd_dir):
    clients_df = Dataset(spark, odd_dir).clients
    secret = "made-up-secret"
    plan = get_query_plan(pseudonymize(clients_df, secret)).lower()
    assert not any(
        key_material in plan
        for key_material in (secret, *(pad.hex()[:16] for pad in hmac_pads(secret)))
    )
    with pytest.raises(ValueError, match="secret"):
        pseudonymize(clients_df, "")


def test_erasure_persists_after_request_is_purged(spark, odd_dir, tmp_path, lake):
    client_erasure(spark, odd_dir, lake.root)
    retained_tables = {
        name: read_stored_rows(odd_dir, name)
        for name in ("clientes", "transacciones_procesadas")
    }
    purged_dir = write_dataset(tmp_path / "purged", **retained_tables)
    assert_same_rows(
        client_erasure(spark, purged_dir, lake.root),
        run_reference_sql(odd_dir, "client_erasure"),
    )
    erased_client = collect_by_key(
        spark.read.parquet(lake.path("clientes_anonimizados")), "cliente_id"
    )["blocked"]
    assert (erased_client["nombre"], erased_client["rut"], erased_client["email"]) == (
        "ANONIMIZADO",
        None,
        None,
    )


def test_security_audit_overwrites_previous_report(spark, data_dir, odd_dir, lake):
    security_audit(spark, data_dir, lake.root)
    security_audit(spark, odd_dir, lake.root)
    expected = {
        "columnas_sensibles": run_reference_sql(odd_dir, "sensitive_column_scan"),
        "datos_personales": [
            row
            for row in run_reference_sql(odd_dir, "prediction_personal_data_check")
            if row["dato_personal"]
        ],
        "roles": run_reference_sql(odd_dir, "role_policy_audit"),
        "resumen": run_reference_sql(odd_dir, "security_audit"),
    }
    for name, rows in expected.items():
        assert_same_rows(spark.read.parquet(lake.path(f"seguridad/{name}")), rows)


def test_lake_catalog_scan_merges_schemas_across_files(spark, odd_dir, tmp_path):
    original = Dataset(spark, odd_dir)
    evolved = Dataset(spark, str(tmp_path))
    for name in AUDIT_TABLES:
        original.read(name).write.parquet(evolved.path(name))
    original.clients.selectExpr("*", "7 AS Telefono_Rut").write.parquet(
        evolved.path("clientes"), mode="append"
    )
    before, after = (
        set(lake_catalog_scan(spark, data.folder).collect())
        for data in (original, evolved)
    )
    assert len(before) == sum(len(schemas.SOURCE_TABLES[name]) for name in AUDIT_TABLES)
    assert ("cuentas", "saldo", 4, "decimal(18,2)", "saldo") in before
    assert ("transacciones_procesadas", "ts", 7, "timestamp_ntz", None) in before
    assert after ^ before == {("clientes", "Telefono_Rut", 7, "int", "rut")}
