"""Tests for lookup queries, limit validation, predicate pushdown and column pruning."""

from datetime import date

import pytest

from ledgerwatch.functions.times import in_month
from ledgerwatch.plans import dashboard, examples, lookups
from ledgerwatch.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_query_plan,
    collect_rows,
    run_reference_sql,
    read_stored_rows,
)


def test_pagination_has_no_overlaps_or_gaps(spark, odd_dir):
    sorted_by_id = sorted(
        read_stored_rows(odd_dir, "transacciones_procesadas"),
        key=lambda row: row["event_id"],
    )
    expected = [
        row["event_id"]
        for row in sorted(sorted_by_id, key=lambda row: row["ts"], reverse=True)
    ]
    pages = [
        lookups.list_transactions(spark, odd_dir, limit=15, offset=offset)
        for offset in (0, 15, 30, 45)
    ]
    actual = [(row.posicion, row.event_id) for page in pages for row in page.collect()]
    assert actual == list(enumerate(expected, start=1))


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({"state": "Reversed"}, {"reversed"}),
        ({"account_id": "a2"}, {"reversed", "clock-change"}),
        ({"account_id": "a2' OR '' = '"}, set()),
        ({"first_day": date(2025, 4, 1)}, {"month-start", "page-0", "page-1"}),
        (
            {
                "account_id": "a1",
                "first_day": date(2025, 3, 31),
                "last_day": date(2025, 3, 31),
            },
            {"month-end"},
        ),
    ],
)
def test_filters_apply_independently(spark, odd_dir, filters, expected):
    assert (
        collect_by_key(
            lookups.list_transactions(spark, odd_dir, **filters), "event_id"
        ).keys()
        == expected
    )


@pytest.mark.parametrize(
    ("job", "largest"),
    [
        (lookups.list_transactions, 500),
        (lookups.alerts_top, 200),
        (lookups.predictions_top, 200),
        (lookups.reports_latest, 50),
    ],
)
def test_rejects_out_of_range_limit(spark, odd_dir, job, largest):
    assert not job(spark, odd_dir, limit=largest).isEmpty()
    for limit in (0, largest + 1):
        with pytest.raises(ValueError, match="limit"):
            job(spark, odd_dir, limit=limit)


def test_rejects_negative_offset(spark, odd_dir):
    with pytest.raises(ValueError, match="offset"):
        lookups.list_transactions(spark, odd_dir, offset=-1)


@pytest.mark.parametrize("limit", [1, 4])
def test_alert_limit_returns_top_ranked_rows(spark, odd_dir, limit):
    expected = [
        row
        for row in run_reference_sql(odd_dir, "alerts_top")
        if row["posicion"] <= limit
    ]
    assert_same_rows(lookups.alerts_top(spark, odd_dir, limit), expected)


def test_suspicious_only_filters_predictions(spark, odd_dir):
    top_df = lookups.predictions_top(spark, odd_dir, limit=2, suspicious_only=True)
    assert [row.id for row in top_df.collect()] == [4, 1]


@pytest.mark.parametrize(
    ("job", "key", "values"),
    [
        (lookups.transaction_details, "event_id", ["e1", "below", "tied-a", "missing"]),
        (lookups.account_statistics, "cuenta_id", ["a1", "a3", "unknown"]),
    ],
)
def test_lookup_by_id_matches_row_in_full_listing(spark, odd_dir, job, key, values):
    all_rows = run_reference_sql(odd_dir, job.__name__)
    for value in values:
        assert_same_rows(
            job(spark, odd_dir, value), [row for row in all_rows if row[key] == value]
        )


def test_stored_report_is_returned_unchanged(spark, odd_dir):
    stored = collect_by_key(
        read_stored_rows(odd_dir, "reportes_regulatorios"), "reporte_id"
    )
    assert collect_rows(lookups.stored_report(spark, odd_dir, "r1")) == [stored["r1"]]
    assert lookups.stored_report(spark, odd_dir, "unknown").isEmpty()


def test_filters_are_pushed_down_to_scan(spark, odd_dir):
    page_plan = get_query_plan(examples.transactions_page(spark, odd_dir))
    for predicate in (
        "EqualTo(cuenta_id,CTA-000000001)",
        "EqualTo(estado,APPROVED)",
        "LessThan(ts,2025-04-01",
    ):
        assert predicate in page_plan
    assert "TakeOrderedAndProject" in page_plan
    december_plan = get_query_plan(
        Dataset(spark, odd_dir).transactions.filter(in_month("ts", 2024, 12))
    )
    assert (
        "GreaterThanOrEqual(ts,2024-12-01T00:00), LessThan(ts,2025-01-01T00:00)"
        in december_plan
    )


@pytest.mark.parametrize(
    "job", [lookups.reports_latest, dashboard.report_integrity_panel]
)
def test_report_listings_prune_json_content_column(spark, odd_dir, job):
    (read_schema,) = (
        line
        for line in get_query_plan(job(spark, odd_dir)).splitlines()
        if line.startswith("ReadSchema")
    )
    assert "contenido_json" not in read_schema
