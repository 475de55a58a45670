"""Derive the model's label and fifteen numeric features from transactions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ledgerwatch import domain, schemas
from ledgerwatch.concurrency import run_concurrently
from ledgerwatch.functions.rules import is_suspicious
from ledgerwatch.operators.joins import lookup
from ledgerwatch.operators.profiling import AmountMoments, count_nulls
from ledgerwatch.sources.workspace import Stage, small_frame

LABEL = "es_sospechosa"
INPUT_COLUMNS = (
    "event_id",
    "monto",
    "moneda",
    "estado",
    "ts",
    "kyc_status",
    "tipo_cuenta",
)

_CATEGORIES = {
    "moneda": domain.CURRENCIES,
    "kyc_status": domain.KYC_STATUSES,
    "tipo_cuenta": domain.ACCOUNT_TYPES,
}
_ONE_HOT_FEATURES = {
    f"{field}_{level.lower()}": (field, level)
    for field, levels in _CATEGORIES.items()
    for level in sorted(levels)
}

# The only continuous feature, followed by the discrete features and their cardinalities.
AMOUNT_FEATURE = "monto_norm"
DISCRETE_FEATURES = {
    "hora_del_dia": 24,
    "dia_semana": 7,
    "es_fin_semana": 2,
    **dict.fromkeys(_ONE_HOT_FEATURES, 2),
}
FEATURES = (AMOUNT_FEATURE, *DISCRETE_FEATURES)

_ENCODING_SCHEMA = schemas.struct(
    media=schemas.DOUBLE,
    desviacion=schemas.DOUBLE,
    tipo_cuenta=schemas.TEXT,
    variables=ArrayType(schemas.TEXT),
)


def with_label(df: DataFrame) -> DataFrame:
    """Add the label column, derived from estado."""
    return df.withColumn(LABEL, is_suspicious())


def build_model_inputs(
    transactions: DataFrame,
    clients: DataFrame,
    accounts: DataFrame,
    spread_by: Sequence[str] = ("event_id",),
    stage: Stage | None = None,
) -> DataFrame:
    """Replace the client and account ids with kyc_status and tipo_cuenta, null where unknown.

    ``stage`` materializes transactions that are expensive to compute if they have to be read twice.
    """
    dimensions = {
        "cliente_id": clients.select("cliente_id", "kyc_status"),
        "cuenta_id": accounts.select("cuenta_id", "tipo_cuenta"),
    }
    return lookup(transactions, dimensions, spread_by, narrow=True, stage=stage).drop(
        *dimensions
    )


def count_null_inputs(
    transactions: DataFrame, clients: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Count the nulls in each input column. Rows are pre-aggregated so that only the counts are joined."""
    join_keys = ["cliente_id", "cuenta_id"]
    transaction_cols = [name for name in INPUT_COLUMNS if name in transactions.columns]
    grouped = transactions.groupBy(
        *join_keys,
        *(F.when(F.isnotnull(name), True).alias(name) for name in transaction_cols),
    )
    inputs = build_model_inputs(
        grouped.agg(F.count("*").alias("copies")),
        clients,
        accounts,
        spread_by=join_keys,
    )
    return count_nulls(inputs, INPUT_COLUMNS, weight="copies")


def get_most_common_account_type(
    transactions: DataFrame, accounts: DataFrame
) -> str | None:
    """Return the account type with the most transactions, breaking ties alphabetically; None if there is none."""
    per_account = transactions.groupBy("cuenta_id").count().join(accounts, "cuenta_id")
    return _get_most_common_type(
        per_account.groupBy("tipo_cuenta").agg(F.sum("count").alias("count"))
    )


def _get_most_common_type(type_counts: DataFrame) -> str | None:
    most_common = type_counts.orderBy(F.desc("count"), "tipo_cuenta").first()
    return most_common.tipo_cuenta if most_common else None


def build_imputed_inputs(
    transactions: DataFrame, clients: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build labelled model inputs, imputing missing account types with the mode and flagging them as imputado."""
    fill_value = F.lit(get_most_common_account_type(transactions, accounts))
    inputs = build_model_inputs(transactions, clients, accounts).select(*INPUT_COLUMNS)
    return with_label(
        inputs.withColumns(
            {
                "tipo_cuenta": F.coalesce("tipo_cuenta", fill_value),
                "imputado": F.isnull("tipo_cuenta"),
            }
        )
    )


@dataclass(frozen=True)
class FeatureEncoding:
    """Scaling and imputation parameters that are fitted on the training data and must be reused for scoring."""

    mean: float
    deviation: float
    account_type: str | None

    @classmethod
    def fit(cls, transactions: DataFrame, accounts: DataFrame) -> "FeatureEncoding":
        """Compute the amount's mean and population standard deviation, and the most common account type."""
        return cls._fit(
            transactions, lambda: get_most_common_account_type(transactions, accounts)
        )

    @classmethod
    def of_inputs(cls, inputs: DataFrame) -> "FeatureEncoding":
        """Like :meth:`fit`, but for materialized :func:`build_model_inputs` output, already joined to accounts."""
        type_counts = (
            inputs.filter(F.isnotnull("tipo_cuenta")).groupBy("tipo_cuenta").count()
        )
        return cls._fit(inputs, lambda: _get_most_common_type(type_counts))

    @classmethod
    def _fit(
        cls, df: DataFrame, get_account_type: Callable[[], str | None]
    ) -> "FeatureEncoding":
        moments, account_type = run_concurrently(
            df.sparkSession, [lambda: AmountMoments.of(df), get_account_type]
        )
        return cls(
            moments.mean() or 0.0, moments.deviation(sample=False) or 0.0, account_type
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> "FeatureEncoding":
        """Deserialize an encoding from the output of :meth:`to_frame`."""
        mean, stddev, account_type, features = df.select(
            *_ENCODING_SCHEMA.names
        ).first()
        if tuple(features) != FEATURES:
            raise ValueError(f"the stored encoding is for other features: {features}")
        return cls(mean, stddev, account_type)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the encoding and the feature order to a single-row DataFrame."""
        row = (self.mean, self.deviation, self.account_type, FEATURES)
        return small_frame(spark, [row], _ENCODING_SCHEMA)

    def expressions(self) -> list[str]:
        """Return one SQL expression per feature, in order, over the columns of :func:`build_model_inputs`."""
        scaled_amount = (
            f"(double(monto) - {self.mean!r}D) / {self.deviation!r}D"
            if self.deviation
            else "0D"
        )
        imputed_category = ("tipo_cuenta", self.account_type)
        one_hot_exprs = [
            f"int(coalesce({field} = '{level}', {(field, level) == imputed_category}))"
            for field, level in _ONE_HOT_FEATURES.values()
        ]
        feature_exprs = [
            scaled_amount,
            "hour(ts)",
            "weekday(ts)",
            "int(weekday(ts) >= 5)",
            *one_hot_exprs,
        ]
        return [
            f"{expr} AS {name}"
            for expr, name in zip(feature_exprs, FEATURES, strict=True)
        ]

    def encode(self, inputs: DataFrame) -> DataFrame:
        """Return the event_id, label and features for each row from :func:`build_model_inputs`."""
        return with_label(inputs).selectExpr("event_id", LABEL, *self.expressions())
