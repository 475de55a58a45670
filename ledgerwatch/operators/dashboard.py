"""Definitions of the five dashboard panels.

Panels are written in SQL so that one definition serves as both a DataFrame and a
published view. The four prediction panels read a small rollup by day and risk
band, which can be computed in batch or maintained by a streaming query.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.functions.hashing import HASH_LENGTH_CHECK_SQL
from ledgerwatch.functions.rules import NEAR_MISS_SQL, RISK_BAND_SQL

log = logging.getLogger(__name__)

# Sum scores as decimals so that a mean on a rounding boundary does not depend on row order.
_ROLLUP_SQL = f"""
    SELECT
        date(timestamp_prediccion) AS fecha,
        {RISK_BAND_SQL} AS rango_riesgo,
        count(*) AS total,
        count_if(prediccion_binaria = 1) AS sospechosas,
        count_if({NEAR_MISS_SQL}) AS casi_alertas,
        sum(IF(prediccion_binaria = 1, CAST(probabilidad_sospechosa AS DECIMAL(18, 17)), 0BD))
            AS suma_prob_sospechosas,
        min(timestamp_prediccion) AS primera_prediccion,
        max(timestamp_prediccion) AS ultima_prediccion
    FROM {{predictions}}
    GROUP BY ALL
"""


def _percent_of_total(column: str) -> str:
    """Return SQL for a percentage of the total, rounded half up to two decimals with integer arithmetic."""
    return f"(20000 * sum({column}) + sum(total)) DIV (2 * sum(total)) / 100"


@dataclass(frozen=True)
class Panel:
    """A dashboard view over ``{source}``, with its column display names, key and main metrics."""

    view: str
    query: str
    titles: Mapping[str, str]
    figures: tuple[str, str, str, str]
    shown: str = "true"

    @property
    def name(self) -> str:
        """The panel name, also used as the name of its display view."""
        return self.view.replace("vista_", "panel_")

    @property
    def _titled_columns(self) -> list[str]:
        return [f"{column} AS `{title}`" for column, title in self.titles.items()]

    def of(self, source: DataFrame) -> DataFrame:
        """Run the panel query against the ``source`` DataFrame."""
        return source.sparkSession.sql(self.query, source=source)

    def titled(self, df: DataFrame) -> DataFrame:
        """Filter the view's rows for display and alias the columns to their display names."""
        return df.filter(self.shown).selectExpr(*self._titled_columns)

    def titled_query(self, view: str) -> str:
        """Return the SQL equivalent of :meth:`titled` over the published ``view``."""
        return (
            f"SELECT {', '.join(self._titled_columns)} FROM {view} WHERE {self.shown}"
        )

    def main_figures(self, df: DataFrame) -> DataFrame:
        """Project the view's rows onto a common metrics schema so that panels can be compared."""
        key, total, alerts, percent = self.figures
        return df.selectExpr(
            f"'{self.view}' AS vista",
            f"string({key}) AS clave",
            f"bigint({total}) AS total",
            f"bigint({alerts}) AS alertas",
            f"double({percent}) AS porcentaje",
        )


SUMMARY = Panel(
    view="vista_resumen_modelo",
    query=f"""
        SELECT
            zeroifnull(sum(total)) AS total_evaluadas,
            sum(sospechosas) AS total_alertas,
            {_percent_of_total("sospechosas")} AS tasa_alerta_pct,
            {_percent_of_total("casi_alertas")} AS tasa_falso_positivo_pct,
            min(primera_prediccion) AS primera_prediccion,
            max(ultima_prediccion) AS ultima_prediccion
        FROM {{source}}
    """,
    titles={
        "total_evaluadas": "Total transacciones evaluadas",
        "total_alertas": "Total alertas generadas",
        "tasa_alerta_pct": "Tasa de alerta (%)",
        "tasa_falso_positivo_pct": "Tasa de falso positivo (%)",
    },
    figures=("'TOTAL'", "total_evaluadas", "total_alertas", "tasa_alerta_pct"),
)

DAILY = Panel(
    view="vista_distribucion_diaria",
    query="""
        SELECT
            fecha,
            sum(sospechosas) AS sospechosas,
            sum(total - sospechosas) AS legitimas,
            sum(total) AS total,
            row_number() OVER (ORDER BY fecha DESC) <= 30 AS en_panel
        FROM {source}
        GROUP BY fecha
        ORDER BY fecha DESC
    """,
    titles={
        "fecha": "Fecha",
        "sospechosas": "Sospechosas",
        "legitimas": "Legítimas",
        "total": "Total",
    },
    figures=("fecha", "total", "sospechosas", "NULL"),
    shown="en_panel",
)

RISK_BANDS = Panel(
    view="vista_alertas_por_rango",
    query="""
        SELECT
            row_number() OVER (ORDER BY rango_riesgo DESC) AS posicion,
            rango_riesgo,
            sum(sospechosas) AS cantidad,
            sum(2000 * suma_prob_sospechosas + sospechosas) DIV (2 * sum(sospechosas)) / 10
                AS prob_promedio_pct
        FROM {source}
        WHERE sospechosas > 0
        GROUP BY rango_riesgo
        ORDER BY posicion
    """,
    titles={
        "rango_riesgo": "Rango de riesgo",
        "cantidad": "Cantidad",
        "prob_promedio_pct": "Probabilidad promedio (%)",
    },
    figures=("rango_riesgo", "cantidad", "cantidad", "prob_promedio_pct"),
)

MONTHLY = Panel(
    view="vista_tendencia_mensual",
    query=f"""
        SELECT
            row_number() OVER (ORDER BY mes DESC) AS posicion,
            mes,
            sum(total) AS total_evaluadas,
            sum(sospechosas) AS alertas,
            {_percent_of_total("sospechosas")} AS tasa_alerta_pct
        FROM (SELECT substring_index(string(fecha), '-', 2) AS mes, * FROM {{source}})
        GROUP BY mes
        ORDER BY posicion
    """,
    titles={
        "mes": "Mes",
        "total_evaluadas": "Total evaluadas",
        "alertas": "Alertas",
        "tasa_alerta_pct": "Tasa de alerta (%)",
    },
    figures=("mes", "total_evaluadas", "alertas", "tasa_alerta_pct"),
)

INTEGRITY = Panel(
    view="vista_integridad_reportes",
    query=f"""
        SELECT
            reporte_id,
            periodo,
            fecha_generacion,
            rtrim(hash_integridad) AS hash_integridad,
            IF({HASH_LENGTH_CHECK_SQL}, 'OK ✓', 'ALERTA ✗') AS estado_integridad
        FROM {{source}}
        ORDER BY fecha_generacion DESC, reporte_id
        LIMIT 12
    """,
    titles={
        "reporte_id": "Reporte",
        "periodo": "Período",
        "fecha_generacion": "Fecha de generación",
        "estado_integridad": "Integridad",
    },
    figures=("reporte_id", "1", "estado_integridad = 'ALERTA ✗'", "NULL"),
)

PREDICTION_PANELS = (SUMMARY, DAILY, RISK_BANDS, MONTHLY)
PANELS = (*PREDICTION_PANELS, INTEGRITY)


def aggregate_predictions(predictions: DataFrame) -> DataFrame:
    """Aggregate predictions by day and risk band. Also supports streaming DataFrames."""
    return predictions.sparkSession.sql(_ROLLUP_SQL, predictions=predictions)


def publish_views(
    spark: SparkSession,
    predictions_table: str,
    reports_table: str,
    database: str | None = None,
) -> dict[str, Panel]:
    """Create or replace the five views and return the published panels, keyed by view name.

    ``predictions_table`` and ``reports_table`` are resolved on every query, so the views
    include rows added later. The views are permanent if ``database`` is given and temporary
    otherwise. A failure is logged and does not stop the remaining views. Each view also gets
    a display view, named after the panel, with readable column names.
    """
    rollup = f"({_ROLLUP_SQL.format(predictions=predictions_table)})"
    view_type, prefix = ("VIEW", f"{database}.") if database else ("TEMPORARY VIEW", "")
    published = {}
    for panel in PANELS:
        name = prefix + panel.view
        query = panel.query.format(
            source=reports_table if panel is INTEGRITY else rollup
        )
        try:
            spark.sql(f"CREATE OR REPLACE {view_type} {name} AS {query}")
            spark.sql(
                f"CREATE OR REPLACE {view_type} {prefix}{panel.name} AS {panel.titled_query(name)}"
            )
        except (PySparkException, Py4JJavaError):
            log.exception("could not publish the view %s", name)
        else:
            published[name] = panel
    return published
