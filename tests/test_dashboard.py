"""Tests for the published dashboard views."""

from ledgerwatch import schemas
from ledgerwatch.operators import dashboard
from ledgerwatch.plans.dashboard import dashboard_views_publish
from ledgerwatch.plans.replays import dashboard_refresh_stream
from ledgerwatch.sources.dataset import Dataset
from ledgerwatch.streaming.statistics import dashboard_rollup_table
from tests.support import assert_same_rows, create_df, prediction, run_reference_sql


def test_views_reflect_appended_rows_and_publish_failures_are_isolated(spark, tmp_path):
    session = spark.newSession()
    path = Dataset(session, str(tmp_path)).path("predicciones_modelo")
    create_df(session, [prediction(1)], schemas.PREDICTIONS).write.parquet(path)
    dashboard_views_publish(session, str(tmp_path))
    missing_panels = [
        panel
        for panel in dashboard.PANELS
        if not session.catalog.tableExists(panel.view)
    ]
    assert missing_panels == [dashboard.INTEGRITY]

    create_df(session, [prediction(2, flagged=1)], schemas.PREDICTIONS).write.parquet(
        path, mode="append"
    )
    assert session.table("vista_resumen_modelo").first()[:4] == (2, 1, 50.0, 50.0)


def test_database_views_persist_across_sessions(spark, odd_dir):
    spark.sql("CREATE DATABASE panels")
    for _ in range(2):
        metrics_df = dashboard_views_publish(spark, odd_dir, database="panels")
    assert_same_rows(metrics_df, run_reference_sql(odd_dir, "dashboard_views_publish"))
    trend_df = spark.newSession().table("panels.vista_tendencia_mensual")
    assert_same_rows(trend_df, run_reference_sql(odd_dir, "alert_trend_monthly"))


def test_every_panel_has_readable_titles(spark, data_dir):
    dashboard_views_publish(spark, data_dir)
    for panel in dashboard.PANELS:
        display_df = panel.titled(spark.table(panel.view))
        assert all(
            title[0].isupper() and "_" not in title for title in display_df.columns
        )
        assert 0 < display_df.count() <= 30


def test_prediction_panels_from_streaming_rollup_match_reference_sql(
    spark, odd_dir, lake
):
    dashboard_refresh_stream(spark, odd_dir, lake.root)
    statement_names = (
        "model_summary",
        "predictions_daily",
        "alerts_by_risk_band",
        "alert_trend_monthly",
    )
    for panel, statement_name in zip(dashboard.PANELS, statement_names):
        assert_same_rows(
            panel.of(dashboard_rollup_table(lake).read()),
            run_reference_sql(odd_dir, statement_name),
        )


def test_rates_round_half_up(spark):
    predictions_df = spark.range(20_000).selectExpr(
        "int(id < 201) AS prediccion_binaria",
        "0.1235D AS probabilidad_sospechosa",
        "TIMESTAMP_NTZ '2025-01-01' AS timestamp_prediccion",
    )
    rollup_df = dashboard.aggregate_predictions(predictions_df)
    assert dashboard.SUMMARY.of(rollup_df).first().tasa_alerta_pct == 1.01
    assert dashboard.RISK_BANDS.of(rollup_df).first().prob_promedio_pct == 12.4
