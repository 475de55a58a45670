"""End-to-end pipelines in which each step reads the previous step's output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.fraud import training
from ledgerwatch.fraud.features import LABEL
from ledgerwatch.fraud.model import FOREST, SCORE_COLUMNS, ForestSettings
from ledgerwatch.functions.times import as_utc, month_of, utc_now
from ledgerwatch.operators import dashboard, report_audit, reporting
from ledgerwatch.plans.dashboard import report_integrity_panel
from ledgerwatch.plans.lakehouse import serving_load
from ledgerwatch.sources.dataset import DataDir, Dataset, open_lake
from ledgerwatch.sources.tables import Lake
from ledgerwatch.sources.workspace import small_frame


def close_months(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load new events, issue a report for each affected month, verify the hashes and query the dashboard.

    Returns one row per month with transactions loaded into this lake, so a run that failed after the load
    can be retried safely. ``cargadas`` counts those transactions, and ``alertas_nuevas`` those listed in the report.
    If a report ID already exists, that report is left unchanged and ``insertado`` is false. ``estado_sello`` is the
    hash verification result, and ``estado_panel`` is the report's status in the integrity panel, if it appears there.
    """
    dataset, lake, ledger = _run_serving_load(spark, data_dir, output_dir)
    new_transactions = ledger.filter("nueva").drop("nueva")
    run_time = as_utc(run_time or utc_now())
    monthly_counts = new_transactions.groupBy(month_of("ts").alias("periodo")).agg(
        F.count("*").alias("cargadas")
    )
    # Safe to collect: one row per calendar month, regardless of transaction volume.
    month_rows = monthly_counts.collect()
    reports_table = dataset.writable("reportes_regulatorios", lake)
    inserted_by_id = reporting.issue_absent_reports(
        dataset.transactions,
        dataset.clients,
        [row.periodo for row in month_rows],
        run_time,
        reports_table,
        lake,
    )

    reports_df = dataset.reports.filter(F.col("reporte_id").isin(list(inserted_by_id)))
    new_alerts = report_audit.extract_reported_events(reports_df).join(
        new_transactions, "event_id", "left_semi"
    )
    detail_dfs = [
        reports_df.select(
            "reporte_id", "total_transacciones", "total_monto_clp", "total_alertas"
        ),
        new_alerts.groupBy("reporte_id").agg(F.count("*").alias("alertas_nuevas")),
        report_audit.verify_report_hashes(reports_df).selectExpr(
            "reporte_id", "estado AS estado_sello"
        ),
        report_integrity_panel(spark, dataset.stores).selectExpr(
            "reporte_id", "estado_integridad AS estado_panel"
        ),
    ]
    summary_df = small_frame(spark, month_rows, monthly_counts.schema).withColumn(
        "reporte_id", reporting.report_id(run_time)
    )
    for detail_df in detail_dfs:
        summary_df = summary_df.join(detail_df, "reporte_id", "left")
    return summary_df.select(
        "periodo",
        "reporte_id",
        "cargadas",
        F.col("reporte_id")
        .isin([report_id for report_id, is_new in inserted_by_id.items() if is_new])
        .alias("insertado"),
        F.col("total_transacciones").cast("long"),
        "total_monto_clp",
        F.col("total_alertas").cast("long"),
        F.zeroifnull("alertas_nuevas").alias("alertas_nuevas"),
        "estado_sello",
        "estado_panel",
    )


def model_retrain_end_to_end(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    version: str | None = None,
    forest: ForestSettings = FOREST,
) -> DataFrame:
    """Load new events, retrain the fraud model on the updated ledger, and refresh the dashboard.

    Returns one row per transaction; ``nueva`` flags those loaded into this lake. Test rows include
    their newly appended prediction. The four prediction panels are written with column display names to
    ``paneles``. ``panel_evaluadas`` and ``panel_alertas`` come from the refreshed summary panel.
    """
    dataset, lake, ledger = _run_serving_load(spark, data_dir, output_dir)
    training_data = training.TrainingData.prepare(
        ledger, dataset.clients, dataset.accounts, seed=forest.seed, keep=["nueva"]
    )
    predictions_table = dataset.writable("predicciones_modelo", lake)
    _, new_predictions = training.run_training(
        training_data, forest, training.get_run_folder(lake, version), predictions_table
    )

    rollup = lake.publish(
        "paneles/base", dashboard.aggregate_predictions(dataset.predictions)
    )
    published_panels = {
        panel.name: lake.publish(
            f"paneles/{panel.name}", panel.titled(panel.of(rollup))
        )
        for panel in dashboard.PREDICTION_PANELS
    }
    summary = published_panels[dashboard.SUMMARY.name].first()
    scores = new_predictions.withColumnRenamed("transaction_id", "event_id")
    scored_test_df = training_data.inputs.filter("conjunto = 'test'").join(
        scores, "event_id", "left"
    )
    return scored_test_df.unionByName(
        training_data.inputs.filter("conjunto = 'train'"), allowMissingColumns=True
    ).select(
        "event_id",
        "nueva",
        LABEL,
        "conjunto",
        "id",
        *SCORE_COLUMNS,
        F.lit(summary["Total transacciones evaluadas"])
        .cast("long")
        .alias("panel_evaluadas"),
        F.lit(summary["Total alertas generadas"] or 0)
        .cast("long")
        .alias("panel_alertas"),
    )


def _run_serving_load(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None
) -> tuple[Dataset, Lake, DataFrame]:
    """Run the serving load and return the dataset, lake and ledger. ``nueva`` flags ledger rows from the lake."""
    dataset, lake = open_lake(spark, data_dir, output_dir)
    if dataset.stores.database_url:
        raise ValueError(
            "this job works on the lake; load a database with run_lakehouse"
        )
    return dataset, lake, serving_load(spark, dataset.stores)
