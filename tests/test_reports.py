"""Test regulatory reports against reference documents built and hashed in plain Python."""

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest

from ledgerwatch import schemas
from ledgerwatch.functions.times import in_periods, utc_now
from ledgerwatch.operators.report_audit import (
    find_inconsistent_columns,
    trace_alerts,
    verify_report_hashes,
)
from ledgerwatch.operators.report_parts import audit_parts, verify_hashes_from_parts
from ledgerwatch.plans.ledger_audit import compare_reports_with_backup
from ledgerwatch.plans.regulatory import (
    issue_missing_reports,
    issue_monthly_report,
    issue_reports_in_parts,
)
from ledgerwatch.plans.report_audit import (
    report_export_reload,
    report_parts_audit,
    report_seal_verify,
)
from ledgerwatch.session import with_settings
from ledgerwatch.sources import exports
from ledgerwatch.sources.dataset import Dataset, Stores
from ledgerwatch.sources.exports import ReportExports
from tests.support import (
    assert_same_rows,
    list_data_files,
    create_df,
    collect_by_key,
    get_query_plan,
    report,
    collect_rows,
    compute_integrity_hash,
    sha256,
    run_reference_sql,
    read_stored_rows,
    transaction,
    write_dataset,
)

RUN_TIME = datetime(2025, 7, 1, 8, 30)
parametrize_datasets = pytest.mark.parametrize(
    "dataset", ["data_dir", "odd_dir", "empty_dir"]
)


def _build_expected_document(folder, period):
    period_rows = [
        row
        for row in run_reference_sql(folder, "classified_transactions")
        if row["periodo"] == period
    ]
    alerts = [
        {
            name: row[name]
            for name in ("event_id", "cliente_id", "moneda", "estado", "tipo_alerta")
        }
        | {"monto": float(row["monto"]), "timestamp": row["ts"].isoformat()}
        for row in sorted(period_rows, key=lambda row: (-row["monto"], row["event_id"]))
        if row["tipo_alerta"]
    ]
    total = float(sum(row["monto"] for row in period_rows))
    statuses = [row["estado"] for row in period_rows]
    document = {
        "reporte_id": f"RPT-{period}-083000",
        "periodo": period,
        "generado_en": "2025-07-01T08:30:00",
        "generado_por": "ledgerwatch",
        "normativa": ["CMF Chile", "Ley 19.913", "Ley 19.628", "Ley 21.719"],
        "estadisticas": {
            "total_transacciones": len(period_rows),
            "total_monto_clp": total,
            "monto_promedio": total / max(len(period_rows), 1),
            "aprobadas": statuses.count("APPROVED"),
            "rechazadas": statuses.count("REJECTED"),
            "revertidas": statuses.count("REVERSED"),
            "en_usd": sum(row["moneda"] == "USD" for row in period_rows),
            "sobre_umbral_cmf": sum(row["monto"] >= 10_000_000 for row in period_rows),
        },
        "total_alertas_regulatorias": len(alerts),
        "alertas_regulatorias": alerts,
    }
    return {**document, "hash_integridad": compute_integrity_hash(document)}


def _build_passing_audit_row(document):
    identifiers = (
        document[name] for name in ("reporte_id", "periodo", "hash_integridad")
    )
    return (*identifiers, "ÍNTEGRO ✓", document["total_alertas_regulatorias"], 0, 0)


def _read_exported_documents(lake):
    documents = {}
    for path in Path(ReportExports.of(lake).path).glob("*/[!.]*"):
        period = path.parent.name.removeprefix("periodo=")
        assert path.name == f"reporte_{period[:4]}_{period[5:]}.json"
        documents[period] = json.loads(path.read_bytes())
    return documents


def _read_report_documents(folder):
    """Yield (row, document) for each stored report. The document is None unless it is a JSON object."""
    for row in read_stored_rows(folder, "reportes_regulatorios"):
        document = json.loads(row["contenido_json"] or "null")
        yield row, document if isinstance(document, dict) else None


@parametrize_datasets
def test_monthly_report_is_hashed_stored_and_exported(request, spark, dataset, lake):
    folder = request.getfixturevalue(dataset)
    expected = _build_expected_document(folder, "2025-03")
    (row,) = collect_rows(
        issue_monthly_report(spark, folder, lake.root, 2025, 3, RUN_TIME)
    )
    assert json.loads(row["contenido_json"]) == expected
    assert row["hash_integridad"] == expected["hash_integridad"]
    assert row["total_alertas"] == expected["total_alertas_regulatorias"]
    assert {name: float(row[name]) for name in expected["estadisticas"]} == expected[
        "estadisticas"
    ]
    assert _read_exported_documents(lake) == {"2025-03": expected}

    data = Dataset(spark, folder)
    inserted_df = data.copy_in(lake, "reportes_regulatorios").added.read()
    assert [row.estado for row in verify_report_hashes(inserted_df).collect()] == [
        "ÍNTEGRO ✓"
    ]
    assert find_inconsistent_columns(inserted_df).isEmpty()
    assert (
        trace_alerts(inserted_df, data.transactions)
        .filter("resultado != 'IGUAL'")
        .isEmpty()
    )


def test_period_defaults_to_current_month(spark, empty_dir):
    start_time = utc_now()
    period = issue_monthly_report(spark, empty_dir).first().periodo
    assert period in (f"{start_time:%Y-%m}", f"{utc_now():%Y-%m}")


def test_timezone_aware_run_time_is_converted_to_utc(spark, empty_dir):
    run_time = datetime.fromisoformat("2025-03-31T22:30:00-03:00")
    report_row = issue_monthly_report(spark, empty_dir, run_time=run_time).first()
    assert report_row.reporte_id == "RPT-2025-04-013000"


def test_existing_report_id_is_not_reinserted(spark, tmp_path, lake):
    existing_report = report("RPT-2025-03-083000", total_transacciones=99)
    folder = write_dataset(
        tmp_path / "data",
        transacciones_procesadas=[
            transaction(),
            transaction("e2", ts=datetime(2025, 4, 1)),
        ],
        reportes_regulatorios=[existing_report],
    )
    assert (
        issue_monthly_report(spark, folder, lake.root, 2025, 3, RUN_TIME)
        .first()
        .total_transacciones
        == 1
    )
    issued_df = issue_missing_reports(spark, folder, lake.root, RUN_TIME).orderBy(
        "periodo"
    )
    assert issued_df.select("total_transacciones", "insertado").collect() == [
        (99, False),
        (1, True),
    ]


@parametrize_datasets
def test_backfill_covers_every_month_and_is_idempotent(
    request, spark, like_a_cluster, dataset, lake
):
    folder = request.getfixturevalue(dataset)
    months = {
        f"{row['ts']:%Y-%m}"
        for row in read_stored_rows(folder, "transacciones_procesadas")
    }
    expected = {period: _build_expected_document(folder, period) for period in months}
    first_run = collect_by_key(
        issue_missing_reports(spark, folder, lake.root, RUN_TIME), "periodo"
    )
    assert _read_exported_documents(lake) == expected
    assert {
        period: (row["hash_integridad"], row["insertado"])
        for period, row in first_run.items()
    } == {
        period: (document["hash_integridad"], True)
        for period, document in expected.items()
    }
    files_before = list_data_files(lake.root)
    second_run = collect_by_key(
        issue_missing_reports(spark, folder, lake.root, RUN_TIME), "periodo"
    )
    assert second_run == {
        period: {**row, "insertado": False} for period, row in first_run.items()
    }
    assert list_data_files(lake.root) == files_before


def test_multipart_report_is_stored_in_full_and_traces_every_alert(
    spark, like_a_cluster, tmp_path, lake
):
    rows = [transaction(f"e{n}", f"{10_000_000 + n % 7}") for n in range(5000)]
    folder = write_dataset(tmp_path / "data", transacciones_procesadas=rows)
    issue_monthly_report(spark, folder, lake.root, 2025, 3, RUN_TIME)
    data = Dataset(spark, Stores(folder, lake.root))
    expected = _build_expected_document(folder, "2025-03")
    assert json.loads(data.reports.first().contenido_json) == expected
    assert _read_exported_documents(lake) == {"2025-03": expected}
    assert verify_report_hashes(data.reports).first().estado == "ÍNTEGRO ✓"
    assert trace_alerts(data.reports, data.transactions).groupBy(
        "resultado"
    ).count().collect() == [("IGUAL", 5000)]
    assert report_parts_audit(spark, data.stores).collect() == [
        _build_passing_audit_row(expected)
    ]


def test_oversized_document_is_exported_without_storing_an_empty_report(
    spark, odd_dir, lake, monkeypatch
):
    monkeypatch.setattr(exports, "file_size", lambda *_: 2**31)
    with pytest.raises(OverflowError):
        issue_monthly_report(spark, odd_dir, lake.root, 2025, 3, RUN_TIME)
    assert _read_exported_documents(lake) == {
        "2025-03": _build_expected_document(odd_dir, "2025-03")
    }
    assert (
        not Dataset(spark, odd_dir)
        .copy_in(lake, "reportes_regulatorios")
        .added.exists()
    )
    assert _build_passing_audit_row(_build_expected_document(odd_dir, "2025-03")) in (
        issue_reports_in_parts(spark, odd_dir, lake.root, RUN_TIME).collect()
    )


@pytest.mark.parametrize("dataset", ["small_dir", "empty_dir"])
def test_multipart_reports_are_complete_regardless_of_input_splits(
    request, spark, dataset, lake
):
    folder = request.getfixturevalue(dataset)
    months = sorted(
        {
            f"{row['ts']:%Y-%m}"
            for row in read_stored_rows(folder, "transacciones_procesadas")
        }
    )
    expected = [_build_expected_document(folder, period) for period in months]
    with with_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        issued_df = issue_reports_in_parts(spark, folder, lake.root, RUN_TIME)
    assert sorted(issued_df.collect()) == list(map(_build_passing_audit_row, expected))
    parts = sorted(lake.report_parts.read().collect())
    assert [
        json.loads("".join(part.texto for part in parts if part.periodo == period))
        for period in months
    ] == expected


def test_multipart_report_is_not_overwritten_and_corruption_is_detected(
    spark, tmp_path, lake
):
    rows = [transaction(f"e{n}", "10000000") for n in range(600)]
    folder = write_dataset(tmp_path / "data", transacciones_procesadas=rows)
    issue_reports_in_parts(spark, folder, lake.root, RUN_TIME)
    files_before = list_data_files(lake.report_parts.path)
    next_day = RUN_TIME.replace(day=2)
    issue_reports_in_parts(spark, folder, lake.root, next_day)
    issue_monthly_report(spark, folder, lake.root, 2025, 3, next_day)
    assert list_data_files(lake.report_parts.path) == files_before

    first, second, *rest = texts = [
        part.texto for part in sorted(lake.report_parts.read().collect())
    ]
    # All documents except the first are deliberately corrupted for the test.
    documents = {
        "intact": texts,
        "changed": [first, second.replace("CLP", "USD", 1), *rest],
        "lost": [first, *rest],
        "emptied": [first, None, *rest],
        "repeated": [first, second, second, *rest],
        "moved": [second, first, *rest],
        "cut off": texts[:-1],
        "unlike its row": texts,
    }
    parts = [
        {"reporte_id": report_id, "parte": part_idx, "texto": text}
        for report_id, lines in documents.items()
        for part_idx, text in enumerate(lines)
    ]
    reports_df = create_df(spark, [report("unlike its row")], schemas.REPORTS)
    verified_df = verify_hashes_from_parts(
        create_df(spark, parts, schemas.REPORT_PARTS), reports_df
    )
    statuses = {row.reporte_id: row.estado for row in verified_df.collect()}
    assert statuses == dict.fromkeys(documents, "COMPROMETIDO ✗") | {
        "intact": "ÍNTEGRO ✓"
    }

    current_transactions_df = create_df(
        spark, [transaction("e0", "10000001"), *rows[3:]], schemas.TRANSACTIONS
    )
    assert audit_parts(
        lake.report_parts.read(), reports_df, current_transactions_df
    ).first()[3:] == ("ÍNTEGRO ✓", 600, 1, 2)


def test_backfill_period_filter_is_pushed_down(spark, odd_dir):
    filtered_df = Dataset(spark, odd_dir).transactions.filter(
        in_periods("ts", ["2025-01", "2024-12", "2025-03"])
    )
    (pushed_filters,) = (
        line
        for line in get_query_plan(filtered_df).splitlines()
        if "PushedFilters" in line
    )
    assert re.findall(r"\d{4}-\d\d", pushed_filters) == [
        "2024-12",
        "2025-02",
        "2025-03",
        "2025-04",
    ]


@pytest.mark.parametrize("depth", [3, 1200, 20_000])
def test_hash_verification_handles_any_nesting_depth(spark, depth):
    # Synthetic test documents; all but the first two are deliberately malformed.
    canonical = (
        '{"a": [' * depth + '1.50, "\\u00f1]"' + '], "b": -0, "hash": 1E3}' * depth
    )
    stored = (
        '{"hash_integridad":[],'
        + ('{"hash":1E3,"b":-0,"a":[' * depth)[1:]
        + '1.50,"ñ]"'
        + "]}" * depth
    )
    texts = [
        stored,
        stored.replace("1.50", "1.5"),
        stored[:-1],
        stored + "]",
        stored.replace("1.50", "{[]:1}"),
    ]
    texts += [stored.replace("1.50", "NaN"), f"[{stored}]"]
    rows = [
        report(f"r{n}", contenido_json=text, hash_integridad=sha256(canonical))
        for n, text in enumerate(texts)
    ]
    statuses = [
        row.estado
        for row in sorted(
            verify_report_hashes(create_df(spark, rows, schemas.REPORTS)).collect()
        )
    ]
    assert statuses == ["ÍNTEGRO ✓", "COMPROMETIDO ✗", *["SIN CONTENIDO"] * 5]


@parametrize_datasets
def test_hash_verification_recomputes_every_stored_hash(request, spark, dataset):
    folder = request.getfixturevalue(dataset)
    expected = []
    for row, document in _read_report_documents(folder):
        stored_hash = row["hash_integridad"].rstrip(" ")
        computed_hash = None if document is None else compute_integrity_hash(document)
        status = (
            "SIN CONTENIDO"
            if computed_hash is None
            else "ÍNTEGRO ✓" if computed_hash == stored_hash else "COMPROMETIDO ✗"
        )
        mismatched_hash = None if computed_hash == stored_hash else computed_hash
        expected.append(
            (
                row["reporte_id"],
                row["periodo"],
                len(stored_hash) == 64,
                status,
                mismatched_hash,
            )
        )
    assert sorted(report_seal_verify(spark, folder).collect()) == sorted(expected)


def test_hash_verification_filters_by_report_id(spark, odd_dir):
    assert [
        row.estado for row in report_seal_verify(spark, odd_dir, "r4").collect()
    ] == ["SIN CONTENIDO"]
    assert report_seal_verify(spark, odd_dir, "unknown").isEmpty()


@pytest.mark.parametrize("dataset", ["data_dir", "empty_dir"])
def test_exports_round_trip(request, spark, dataset, lake):
    folder = request.getfixturevalue(dataset)
    latest_by_period = {}
    sorted_by_id = sorted(
        _read_report_documents(folder), key=lambda pair: pair[0]["reporte_id"]
    )
    for row, document in sorted(
        sorted_by_id, key=lambda pair: pair[0]["fecha_generacion"], reverse=True
    ):
        if document is not None:
            latest_by_period.setdefault(row["periodo"], document)
    expected = [
        {
            "periodo": period,
            "reporte_id": document["reporte_id"],
            "generado_por": document["generado_por"],
            "alertas_listadas": len(document["alertas_regulatorias"]),
            "monto_alertas": sum(
                Decimal(repr(alert["monto"])).quantize(Decimal("0.01"), ROUND_HALF_UP)
                for alert in document["alertas_regulatorias"]
            ),
            "sello_valido": compute_integrity_hash(document)
            == document.get("hash_integridad"),
        }
        for period, document in latest_by_period.items()
    ]
    assert_same_rows(report_export_reload(spark, folder, lake.root), expected)
    assert _read_exported_documents(lake) == latest_by_period


def test_export_overwrites_only_its_own_period(spark, odd_dir, tmp_path, lake):
    assert sorted(report_export_reload(spark, odd_dir, lake.root).collect()) == [
        ("2020-01", None, None, 0, 0, False),
        ("2025-03", "r1", "Oficina Ñ", 5, 300, False),
    ]
    documents_before = _read_exported_documents(lake)
    folder = write_dataset(
        tmp_path / "data", reportes_regulatorios=[report(contenido_json='{"n": "ñ"}')]
    )
    exported_df = report_export_reload(spark, folder, lake.root)
    assert exported_df.collect() == [("2025-03", None, None, None, None, False)]
    assert _read_exported_documents(lake) == {**documents_before, "2025-03": {"n": "ñ"}}


def test_backup_comparison_detects_report_changes(spark, tmp_path):
    backup_reports = [
        report("kept"),
        report("changed", contenido_json="{}"),
        report("gone"),
        report("gone"),
    ]
    create_df(spark, backup_reports, schemas.REPORTS).write.parquet(
        str(tmp_path / "backup")
    )
    changed_report = report("changed", total_alertas=9, contenido_json="{ }")
    current_reports = [
        report("kept"),
        changed_report,
        report("old"),
        report("new", fecha_generacion=RUN_TIME),
    ]
    folder = write_dataset(tmp_path / "data", reportes_regulatorios=current_reports)
    changes_df = compare_reports_with_backup(
        spark, folder, RUN_TIME, str(tmp_path / "backup")
    )
    assert sorted(changes_df.collect()) == [
        ("changed", "MODIFICADA", "contenido_json,total_alertas", True),
        ("gone", "ELIMINADA", None, True),
        ("new", "AGREGADA", None, False),
        ("old", "RETROACTIVA", None, True),
    ]
