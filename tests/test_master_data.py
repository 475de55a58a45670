"""Tests for client and account loads, checked against sequential processing of the requests."""

import random

import pytest

from ledgerwatch import schemas
from ledgerwatch.operators.claims import resolve_key_conflicts
from ledgerwatch.plans.master_data import (
    account_load,
    client_load,
    constraint_violations,
)
from ledgerwatch.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    create_df,
    collect_by_key,
    make_request,
    collect_rows,
    read_stored_rows,
)

_CLAIMS_SCHEMA = schemas.struct(turn=schemas.LONG, a=schemas.INT, b=schemas.INT)
_RNG = random.Random(4)
_CASES = {
    "one long chain": [(n // 2, (n + 1) // 2) for n in range(300)],
    "tangled": [
        (_RNG.randrange(90), _RNG.choice([None, *range(90)])) for _ in range(300)
    ],
    "hot key behind a refusal": [(0, 0), (0, 1), *((n, 1) for n in range(1, 300))],
}


@pytest.mark.parametrize("case", _CASES)
@pytest.mark.parametrize("slice_rows", [100, 1000])
def test_key_conflict_resolution_matches_sequential_inserts(spark, case, slice_rows):
    rows = [{"turn": i, "a": a, "b": b} for i, (a, b) in enumerate(_CASES[case])]
    expected, used_keys = [], set()
    for row in rows:
        row_keys = {(key, row[key]) for key in "ab" if row[key] is not None}
        if used_keys.isdisjoint(row_keys):
            used_keys |= row_keys
            expected.append(row)
    assert_same_rows(
        resolve_key_conflicts(
            create_df(spark, rows, _CLAIMS_SCHEMA), "turn", ["a", "b"], slice_rows
        ),
        expected,
    )


def test_load_keeps_keys_unique_and_is_idempotent(spark, odd_dir, lake):
    dataset = Dataset(spark, odd_dir)
    account_load(spark, odd_dir, lake.root)
    for job in (account_load, client_load):
        assert (
            job(spark, odd_dir, lake.root).filter("resultado = 'INSERTADA'").isEmpty()
        )

    clients = collect_by_key(dataset.copy_in(lake, "clientes").read(), "cliente_id")
    collect_by_key(
        [client for client in clients.values() if client["rut"] is not None], "rut"
    )
    assert all(
        clients[row["cliente_id"]] == row
        for row in read_stored_rows(odd_dir, "clientes")
    )
    assert clients["new"]["fecha_registro"] == make_request(3)["recibido_en"]
    assert collect_by_key(dataset.copy_in(lake, "cuentas").read(), "cuenta_id")[
        "a9"
    ] == {
        "cuenta_id": "a9",
        "cliente_id": "",
        "tipo_cuenta": "corriente",
        "saldo": 0,
        "fecha_apertura": make_request(3)["recibido_en"],
    }


def test_violations_are_stored_with_source_row(spark, odd_dir, lake):
    violation_counts = collect_rows(constraint_violations(spark, odd_dir, lake.root))
    violations = collect_rows(spark.read.parquet(lake.path("infracciones")))
    assert len(violations) == sum(rule["infracciones"] for rule in violation_counts)
    (kyc_violation,) = (row for row in violations if row["campo"] == "kyc_status")
    assert '"solicitud_id":1,' in kyc_violation["fila"]
