"""Summary tables maintained by streaming aggregations. Late rows are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from ledgerwatch import schemas
from ledgerwatch.operators.dashboard import aggregate_predictions
from ledgerwatch.operators.lookups import compute_account_totals
from ledgerwatch.schemas import DATE, DOUBLE, LONG, MONEY, TEXT, TIME, TOTAL_MONEY
from ledgerwatch.session import SHUFFLE_PARTITIONS
from ledgerwatch.sources.files import LakeTable
from ledgerwatch.sources.tables import Lake, UpsertTable
from ledgerwatch.streaming.runtime import BATCH_SECONDS, start

_ACCOUNT_STATISTICS_SCHEMA = schemas.struct(
    cuenta_id=TEXT,
    total_transacciones=LONG,
    monto_total=TOTAL_MONEY,
    monto_promedio=DOUBLE,
    monto_maximo=MONEY,
    aprobadas=LONG,
    rechazadas=LONG,
    revertidas=LONG,
    primera_transaccion=TIME,
    ultima_transaccion=TIME,
)
_DASHBOARD_ROLLUP_SCHEMA = schemas.struct(
    fecha=DATE,
    rango_riesgo=TEXT,
    total=LONG,
    sospechosas=LONG,
    casi_alertas=LONG,
    suma_prob_sospechosas=DecimalType(28, 17),
    primera_prediccion=TIME,
    ultima_prediccion=TIME,
)


def account_statistics_table(lake: Lake) -> UpsertTable:
    """Return the table of current statistics per account."""
    return lake.upsert_table(
        "estadisticas_cuentas", _ACCOUNT_STATISTICS_SCHEMA, "cuenta_id"
    )


def dashboard_rollup_table(lake: Lake) -> LakeTable:
    """Return the rollup table that can serve all four prediction panels."""
    return lake.table("resumen_predicciones", _DASHBOARD_ROLLUP_SCHEMA)


def start_account_statistics(
    transactions: DataFrame, lake: Lake, interval: float | None = BATCH_SECONDS
) -> StreamingQuery:
    """After each batch, upsert the updated totals of the affected accounts."""
    writer = compute_account_totals(transactions).writeStream.outputMode("update")
    upsert_writer = writer.foreachBatch(account_statistics_table(lake).upsert)
    return start(upsert_writer, lake, "estadisticas_cuentas", interval)


def start_dashboard_rollup(
    predictions: DataFrame, lake: Lake, interval: float | None = BATCH_SECONDS
) -> StreamingQuery:
    """After each batch, overwrite the rollup, which has at most four rows per day."""
    writer = aggregate_predictions(predictions).writeStream.outputMode("complete")
    overwrite_writer = writer.foreachBatch(
        lambda rollup_df, _: dashboard_rollup_table(lake).overwrite(rollup_df)
    )
    # Use few state partitions: each one writes files in every batch, however few rows it has.
    return start(
        overwrite_writer,
        lake,
        "resumen_predicciones",
        interval,
        {SHUFFLE_PARTITIONS: "4"},
    )
