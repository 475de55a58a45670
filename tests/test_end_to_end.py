"""End-to-end tests that data loaded from the topic reaches the reports, the model and the dashboard."""

import json
from datetime import datetime

import pytest

from ledgerwatch import cli
from ledgerwatch.fraud.model import ForestSettings
from ledgerwatch.plans import (
    dashboard,
    end_to_end,
    lakehouse,
    lookups,
    regulatory,
    report_audit,
)
from ledgerwatch.sources.dataset import Stores
from tests.support import (
    NOON,
    account,
    client,
    event,
    collect_by_key,
    messages,
    prediction,
    report,
    collect_rows,
    transaction,
    write_dataset,
)

RUN_TIME = datetime(2026, 1, 1, 8, 30)


@pytest.fixture
def folder(tmp_path):
    states = ["REJECTED"] * 5 + ["APPROVED"] * 11
    events = [
        event("old"),
        event("big", monto=2e7),
        event("small"),
        event("april", timestamp="2025-04-01"),
    ]
    return write_dataset(
        tmp_path / "data",
        clientes=[client()],
        cuentas=[account()],
        transacciones_procesadas=[
            transaction("old", "10000000"),
            *(
                transaction(f"e{n}", ts=datetime(2025, 1, 1), estado=state)
                for n, state in enumerate(states)
            ),
        ],
        mensajes=messages(*events),
        reportes_regulatorios=[
            report("RPT-2025-04-083000", periodo="2025-04", hash_integridad="short")
        ],
        predicciones_modelo=[prediction(40, flagged=1)],
    )


def test_loaded_transaction_is_visible_downstream(spark, folder, lake, capsys):
    storage = Stores(folder, lake.root)
    session = spark.newSession()
    dashboard.dashboard_views_publish(session, storage)
    lakehouse.serving_load(spark, folder, lake.root)
    assert lookups.transaction_details(spark, folder, "big").isEmpty()
    assert (
        lookups.transaction_details(spark, storage, "big").first().monto == 20_000_000
    )
    assert (
        lookups.account_statistics(spark, storage, "a1").first().total_transacciones
        == 20
    )
    cli.main(["alerts_top", folder, "--lake", lake.root, "--limit", "1"])
    assert "big" in capsys.readouterr().out

    issued = regulatory.issue_monthly_report(
        spark, folder, lake.root, 2025, 3, RUN_TIME
    ).first()
    assert [
        alert["event_id"]
        for alert in json.loads(issued.contenido_json)["alertas_regulatorias"]
    ] == ["big", "old"]
    assert (
        report_audit.report_seal_verify(spark, storage, issued.reporte_id)
        .first()
        .estado
        == "ÍNTEGRO ✓"
    )
    latest_report = session.table("panel_integridad_reportes").first()
    assert (latest_report["Reporte"], latest_report["Integridad"]) == (
        issued.reporte_id,
        "OK ✓",
    )


def test_close_months_is_idempotent(spark, folder, lake):
    march = [
        "2025-03",
        "RPT-2025-03-083000",
        2,
        True,
        3,
        30_000_100,
        2,
        1,
        "ÍNTEGRO ✓",
        "OK ✓",
    ]
    april = [
        "2025-04",
        "RPT-2025-04-083000",
        1,
        False,
        1,
        100,
        0,
        0,
        "SIN CONTENIDO",
        "ALERTA ✗",
    ]
    for _ in range(2):
        closed_df = end_to_end.close_months(spark, folder, lake.root, RUN_TIME)
        assert sorted(map(list, closed_df.collect())) == [march, april]
        march[3] = False
    assert lookups.reports_latest(spark, Stores(folder, lake.root)).count() == 2


def test_close_months_handles_empty_dataset(spark, empty_dir):
    assert end_to_end.close_months(spark, empty_dir, run_time=NOON).isEmpty()


def test_model_retraining_updates_dashboard(spark, folder, lake):
    rows = collect_rows(
        end_to_end.model_retrain_end_to_end(
            spark, folder, lake.root, forest=ForestSettings(trees=5)
        )
    )
    assert {
        key for key, row in collect_by_key(rows, "event_id").items() if row["nueva"]
    } == {"big", "small", "april"}
    test_rows = [row for row in rows if row["conjunto"] == "test"]
    assert sorted(row["id"] or 0 for row in rows) == [0] * 16 + [41, 42, 43, 44]
    expected_counts = (1 + 4, 1 + sum(row["prediccion_binaria"] for row in test_rows))
    assert {(row["panel_evaluadas"], row["panel_alertas"]) for row in rows} == {
        expected_counts
    }
    summary = dashboard.dashboard_panel(spark, Stores(folder, lake.root)).first()
    assert (
        summary["Total transacciones evaluadas"],
        summary["Total alertas generadas"],
    ) == expected_counts


def test_missing_predictions_table_reads_as_empty(spark, tmp_path):
    assert dashboard.model_summary(spark, str(tmp_path)).first().total_evaluadas == 0
