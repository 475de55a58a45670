"""Boundary tests for each rule, with manually calculated expected results. All rows are synthetic."""

import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest

from ledgerwatch.plans import (
    compliance,
    governance,
    model_quality,
    model_training,
    report_audit,
    topic_audit,
)
from tests.support import (
    NOON,
    account,
    client,
    event,
    messages,
    prediction,
    report,
    transaction,
    write_dataset,
)

ONE_MICROSECOND = timedelta(microseconds=1)
MIDNIGHT = datetime(2025, 3, 11)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables and collects its rows as sorted tuples."""
    return lambda job, **tables: sorted(
        map(tuple, job(spark, write_dataset(tmp_path, **tables)).collect()), key=str
    )


def test_split_payment_alerts(run):
    def make_payment_pair(client_id, first_amount, second_amount, **changes):
        make_payment = partial(transaction, cliente_id=client_id)
        return [
            make_payment(f"{client_id}1", first_amount),
            make_payment(f"{client_id}2", second_amount, **changes),
        ]

    payments = [
        *make_payment_pair(
            "exact",
            "9999999.99",
            "0.01",
            ts=MIDNIGHT - ONE_MICROSECOND,
            estado="PENDING",
        ),
        *make_payment_pair("under", "9999999.98", "0.01"),
        *make_payment_pair("next-day", "6000000", "6000000", ts=MIDNIGHT),
        *make_payment_pair("dollars", "6000000", "6000000", moneda="USD"),
        *make_payment_pair("reversed", "6000000", "6000000", estado="REVERSED"),
        *make_payment_pair("reported", "10000000", "1"),
        *make_payment_pair(None, "6000000", "6000000"),
    ]
    assert run(compliance.split_payment_alerts, transacciones_procesadas=payments) == [
        (
            "exact",
            date(2025, 3, 10),
            "CLP",
            2,
            10_000_000,
            NOON,
            MIDNIGHT - ONE_MICROSECOND,
        )
    ]


def test_account_ownership_check_flags_non_owners(run):
    payments = [
        transaction("owner"),
        transaction("other1", "10", cliente_id="c2"),
        transaction("other2", "5.5", cliente_id="c2", ts=MIDNIGHT),
        transaction("nobody", cliente_id=None),
        transaction("unknown", cliente_id="c2", cuenta_id="a9"),
    ]
    assert run(
        compliance.account_ownership_check,
        transacciones_procesadas=payments,
        cuentas=[account()],
    ) == [("a1", "c2", 2, Decimal("15.5"), NOON, MIDNIGHT, "c1")]


def test_tax_id_validation(run):
    # 12345678 has weighted sum 138, so its check digit is 11 - 138 mod 11 = 5. RUT 6 gives 10 (K); 14 gives 11 (0).
    ruts = [
        "12.345.678-5",
        "012345678-5",
        "12345678-4",
        "6-k",
        "14-0",
        "11.111.111-1",
        "1234.5678-5",
        None,
    ]
    assert run(
        compliance.tax_id_check,
        clientes=[client(f"c{n}", rut=rut) for n, rut in enumerate(ruts)],
    ) == [
        ("c0", "COMPARTIDO", "c0"),
        ("c1", "COMPARTIDO", "c0"),
        ("c2", "DIGITO_INCORRECTO", None),
        ("c6", "FORMATO_INVALIDO", None),
        ("c7", "SIN_RUT", None),
    ]


def test_calibration_and_auc(run):
    outcomes = [
        (0.099, "APPROVED"),
        (0.1, "APPROVED"),
        (0.1, "REVERSED"),
        (0.9, "APPROVED"),
        (1.0, "REJECTED"),
    ]
    run_with_scores = partial(
        run,
        transacciones_procesadas=[
            transaction(f"e{n}", estado=state) for n, (_, state) in enumerate(outcomes)
        ],
        predicciones_modelo=[
            prediction(99, "e0", 0.55, at=NOON - ONE_MICROSECOND),
            *(prediction(n, f"e{n}", score) for n, (score, _) in enumerate(outcomes)),
        ],
    )
    expected = [
        (0, 1, 0, 0.099, 0, 0.009801),
        (1, 2, 1, 0.1, 0.5, 0.41),
        (9, 2, 1, 0.95, 0.5, 0.405),
    ]
    assert run_with_scores(model_quality.score_calibration) == [
        pytest.approx(row) for row in expected
    ]
    # Of six positive-negative pairs, the positive at 1.0 ranks higher in three; the one at 0.1 in one, with one tie.
    assert run_with_scores(model_quality.auc_gini) == [(2, 3, 0.75, 0.5)]


def test_score_drift(run):
    # With five scores and additive smoothing of 0.5 per bin, a bin with n scores has proportion (2n + 1) / 20.
    low_score_counts = {1: 5, 2: 5, 3: 4, 5: 0}
    predictions = [
        prediction(
            10 * month + n,
            score=0.05 if n < low_count else 0.95,
            at=datetime(2025, month, 1),
        )
        for month, low_count in low_score_counts.items()
        for n in range(5)
    ]
    assert run(model_quality.score_drift_monthly, predicciones_modelo=predictions) == [
        ("2025-01", None, 5, None, None),
        ("2025-02", "2025-01", 5, 0, "ESTABLE"),
        (
            "2025-03",
            "2025-02",
            5,
            pytest.approx(0.1 * math.log(11 / 9) + 0.1 * math.log(3)),
            "VIGILAR",
        ),
        (
            "2025-05",
            "2025-03",
            5,
            pytest.approx(0.4 * math.log(9) + 0.4 * math.log(11 / 3)),
            "CAMBIO",
        ),
    ]


def test_model_vs_rules(run):
    payments = [
        transaction("threshold", "10000000", cliente_id="blocked"),
        transaction("blocked", "9999999.99", cliente_id="blocked", estado="REJECTED"),
        transaction("rejected", "1000000", estado="REJECTED"),
        transaction("small", "999999.99", estado="REJECTED"),
        transaction("reversed", "1000000.01", estado="REVERSED"),
    ]
    predictions = [
        prediction(1, "threshold", flagged=1),
        prediction(2, "threshold"),
        prediction(3, "rejected", flagged=1),
    ]
    clients = [client("blocked", kyc_status="BLOCKED")]
    tables = {
        "transacciones_procesadas": payments,
        "predicciones_modelo": predictions,
        "clientes": clients,
    }
    assert run(model_quality.model_vs_rules, **tables) == [
        ("CLIENTE_BLOQUEADO", "SIN_PREDICCION", 1, 1, Decimal("9999999.99")),
        ("NINGUNA", "SIN_PREDICCION", 2, 2, 2_000_000),
        ("RECHAZO_ALTO_MONTO", "SOSPECHOSA", 1, 1, 1_000_000),
        ("UMBRAL_CMF", "LEGITIMA", 1, 0, 10_000_000),
    ]


def test_late_postings_and_unreported_alerts(run):
    report_json = json.dumps({"alertas_regulatorias": [{"event_id": "listed"}]})
    run_with_march_reports = partial(
        run,
        reportes_regulatorios=[
            report("first", fecha_generacion=NOON - ONE_MICROSECOND),
            report("last", contenido_json=report_json),
        ],
        transacciones_procesadas=[
            transaction("listed", "10000000", procesado_en=NOON - ONE_MICROSECOND),
            transaction("at-once", "20000000"),
            transaction("after", "10000000", procesado_en=NOON + ONE_MICROSECOND),
            transaction("small", "9999999.99", procesado_en=MIDNIGHT),
            transaction(
                "april",
                "40000000",
                ts=datetime(2025, 4, 1),
                procesado_en=datetime(2025, 4, 1),
            ),
        ],
    )
    assert run_with_march_reports(report_audit.late_postings) == [
        ("first", "2025-03", NOON - ONE_MICROSECOND, 3, Decimal("39999999.99"), 2),
        ("last", "2025-03", NOON, 2, Decimal("19999999.99"), 1),
    ]
    assert run_with_march_reports(report_audit.unreported_alerts) == [
        ("2025-03", "last", "after", 10_000_000, "UMBRAL_CMF", "CARGA_TARDIA"),
        ("2025-03", "last", "at-once", 20_000_000, "UMBRAL_CMF", "OMITIDA"),
        ("2025-04", None, "april", 40_000_000, "UMBRAL_CMF", "SIN_REPORTE"),
    ]


def test_report_reconciliation(run):
    reports = [
        report(
            "outdated",
            periodo="2025-01",
            total_transacciones=7,
            fecha_generacion=NOON - ONE_MICROSECOND,
        ),
        report("a-tied", periodo="2025-01"),
        report("b-tied", periodo="2025-01", total_transacciones=8),
        report("cent", periodo="2025-02", total_monto_clp=Decimal("99.99")),
        report("alert", total_alertas=1),
        report("emptied", periodo="2025-05"),
    ]
    payments = [
        transaction(f"e{month}", ts=datetime(2025, month, 1)) for month in range(1, 5)
    ]
    tables = {"reportes_regulatorios": reports, "transacciones_procesadas": payments}
    assert run(report_audit.report_reconciliation, **tables) == [
        ("2025-01", "a-tied", 0, 0, 0, "CUADRA"),
        ("2025-02", "cent", 0, Decimal("0.01"), 0, "DIFIERE"),
        ("2025-03", "alert", 0, 0, -1, "DIFIERE"),
        ("2025-04", None, None, None, None, "SIN_REPORTE"),
        ("2025-05", "emptied", -1, -100, 0, "DIFIERE"),
    ]


def test_offset_gaps(run):
    offsets = [(0, 5), (0, 6), (0, 8), (0, 4095), (0, 4096), (0, 2**40), (1, 7)]
    timestamps = [NOON + timedelta(seconds=n) for n in range(len(offsets))]
    records = [
        {
            "kafka_partition": partition,
            "kafka_offset": offset,
            "kafka_timestamp": timestamp,
        }
        for (partition, offset), timestamp in zip(offsets, timestamps)
    ]
    assert sorted(run(topic_audit.topic_offset_gaps, mensajes=records)) == [
        (0, 7, 7, 1, timestamps[1], timestamps[2]),
        (0, 9, 4094, 4086, timestamps[2], timestamps[3]),
        (0, 4097, 2**40 - 1, 2**40 - 4097, timestamps[4], timestamps[5]),
    ]


def test_daily_balance(run):
    day1_records = messages(
        event("stored"),
        event("stored"),
        event("new"),
        event("mended", monto=0),
        "not json",
    )
    day2_records = messages(event("new"), event("mended"), first_offset=9)
    records = day1_records + [
        {**record, "kafka_timestamp": MIDNIGHT} for record in day2_records
    ]
    assert run(
        topic_audit.layer_daily_balance,
        mensajes=records,
        transacciones_procesadas=[transaction("stored")],
    ) == [
        (date(2025, 3, 10), 5, 2, 1, 1, 1),
        (date(2025, 3, 11), 2, 0, 1, 0, 1),
    ]


def test_access_to_sensitive_columns(run):
    columns = [("a", "people", "RUT"), ("a", "people", "email"), ("a", "people", "age")]
    columns += [("b", "people", "age"), ("pg_catalog", "users", "password")]
    grants = [
        ("reader", "a", "people", "SELECT"),
        ("reader", "a", "people", "SELECT"),
        ("reader", "b", "people", "UPDATE"),
        ("reader", "pg_catalog", "users", "SELECT"),
        ("writer", "a", "people", "TRUNCATE"),
        ("idle", None, None, None),
    ]
    assert run(
        governance.sensitive_access_exposure,
        catalogo_columnas=[
            dict(zip(("table_schema", "table_name", "column_name"), row))
            for row in columns
        ],
        permisos_roles=[
            dict(zip(("grantee", "table_schema", "table_name", "privilege_type"), row))
            for row in grants
        ],
    ) == [("idle", 0, 0, 0), ("reader", 1, 2, 0), ("writer", 0, 0, 1)]


def test_amount_profile(run):
    payments = [
        transaction(f"e{n}", amount)
        for n, amount in enumerate(["1000", "1000.02", "1000.04", "1000.10"])
    ]
    (profile,) = run(model_training.amount_profile, transacciones_procesadas=payments)
    assert profile == pytest.approx(
        (4, 1000.04, math.sqrt(0.0056 / 3), 1000.015, 1000.03, 1000.055), abs=1e-9
    )
