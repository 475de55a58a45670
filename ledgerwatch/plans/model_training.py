"""Data preparation, training and scoring jobs for the fraud model."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.concurrency import run_concurrently
from ledgerwatch.fraud import features, oversampling, training
from ledgerwatch.fraud.features import INPUT_COLUMNS
from ledgerwatch.fraud.learning_curve import compute_learning_curve
from ledgerwatch.fraud.model import FOREST, ForestSettings, FraudModel
from ledgerwatch.fraud.sampling import SEED, TEST_FRACTION, split_train_test
from ledgerwatch.functions.times import time_literal, utc_now
from ledgerwatch.operators import profiling
from ledgerwatch.operators.events import decode_messages
from ledgerwatch.operators.lookups import filter_transactions
from ledgerwatch.sources.dataset import DataDir, Dataset, open_lake
from ledgerwatch.sources.workspace import materialize
from ledgerwatch.streaming.runtime import await_termination
from ledgerwatch.streaming.scoring import start_scoring, streaming_scores_table


def training_set(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the labelled model input, imputing missing account types with the mode."""
    data = Dataset(spark, data_dir)
    return features.build_imputed_inputs(data.transactions, data.clients, data.accounts)


def training_null_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the nulls in each model input column before imputation."""
    data = Dataset(spark, data_dir)
    return features.count_null_inputs(data.transactions, data.clients, data.accounts)


def amount_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the exact mean, standard deviation and quartiles of all transaction amounts."""
    return profiling.amount_profile(Dataset(spark, data_dir).transactions)


def amount_quantiles_approx(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the quartiles of the amounts per month and currency in a single pass."""
    return profiling.monthly_amount_quartiles(Dataset(spark, data_dir).transactions)


def class_balance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the status and class distributions, and the weights that would balance them."""
    return profiling.class_balance(Dataset(spark, data_dir).transactions)


def feature_matrix(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Encode every transaction as a label and features, and save the fitted encoding for reuse.

    The features are the standardised amount, the hour, the weekday (Monday = 0), a weekend flag,
    and the one-hot encoded currency, client status and account type.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    encoding = features.FeatureEncoding.fit(data.transactions, data.accounts)
    lake.publish("codificacion", encoding.to_frame(spark))
    return encoding.encode(
        features.build_model_inputs(data.transactions, data.clients, data.accounts)
    )


def stratified_split(
    spark: SparkSession,
    data_dir: DataDir,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign every transaction to train or test with a reproducible random split, stratified by label."""
    labelled = features.with_label(Dataset(spark, data_dir).transactions)
    return split_train_test(
        labelled.select("event_id", features.LABEL), test_share, seed
    )


def minority_neighbors(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the exact five nearest neighbours of each transaction within the minority class.

    Uses Euclidean distance over the features of ``feature_matrix``. Oversampling interpolates
    between these pairs.
    """
    return minority_neighbors_approx(spark, data_dir, slack=0.0)


def minority_neighbors_approx(
    spark: SparkSession, data_dir: DataDir, slack: float = 0.05
) -> DataFrame:
    """Find five approximate nearest minority-class neighbours, with distance error at most ``slack``."""
    encoded, minority = _encode_with_minority(Dataset(spark, data_dir))
    neighbors = oversampling.find_minority_neighbors(encoded, minority, slack)
    return neighbors.select("event_id", "rango", "vecino_id", "distancia")


def minority_oversampling(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Write a training set balanced with SMOTE, and return the synthetic examples.

    Each example is interpolated between a minority row and one of its five neighbours, with ``paso``
    as the interpolation factor. The ``balanceado`` table holds all real and synthetic rows.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    encoded, minority = _encode_with_minority(data)
    synthetic = oversampling.generate_synthetic_examples(encoded, minority, seed)
    balanced = lake.publish(
        "balanceado", oversampling.build_balanced_dataset(encoded, synthetic)
    )
    return balanced.filter(F.isnotnull("sintetico_id")).select(*synthetic.columns)


def fraud_model_training(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    version: str | None = None,
    database_url: str | None = None,
    forest: ForestSettings = FOREST,
) -> DataFrame:
    """Train, evaluate and save the fraud model; return every transaction's split and test score.

    The model and its report are saved to ``entrenamientos/<version>``, where ``version`` defaults to
    the run timestamp. Test scores are appended to the predictions table in the database, or in the
    lake if no database is given. The table is created if it does not exist.
    """
    data, lake = open_lake(spark, data_dir, output_dir, database_url)
    training_data = _prepare_training_data(data, forest)
    predictions = data.writable("predicciones_modelo", lake)
    test_df, _ = training.run_training(
        training_data, forest, training.get_run_folder(lake, version), predictions
    )
    train_df = training_data.inputs.filter("conjunto = 'train'").select(
        "event_id", features.LABEL, "conjunto"
    )
    return test_df.unionByName(train_df, allowMissingColumns=True)


def feature_importance_top15(
    spark: SparkSession, data_dir: DataDir, forest: ForestSettings = FOREST
) -> DataFrame:
    """Fit the fraud model and return its top 15 features by importance."""
    return (
        _prepare_training_data(Dataset(spark, data_dir), forest)
        .fit(forest)
        .importances(spark)
    )


def learning_curve(
    spark: SparkSession,
    data_dir: DataDir,
    steps: int = 8,
    folds: int = 3,
    forest: ForestSettings = FOREST,
) -> DataFrame:
    """Compute cross-validated F1 at increasing training sizes to show whether more data would help.

    Fits ``steps * folds`` forests on the balanced training set. That set includes synthetic rows, so
    the F1 is higher than on real traffic and should only be used to compare sizes.
    """
    return compute_learning_curve(
        _prepare_training_data(Dataset(spark, data_dir), forest), forest, steps, folds
    )


def score_new_transactions(
    spark: SparkSession,
    data_dir: DataDir,
    first_day: date,
    output_dir: str | None = None,
    model_dir: str | None = None,
    run_time: datetime | None = None,
    database_url: str | None = None,
    forest: ForestSettings = FOREST,
) -> DataFrame:
    """Score the transactions on or after ``first_day``, and append the scores to the predictions table.

    Without a ``model_dir``, a model is first trained on the earlier transactions and saved.
    Without a database, the scores go to a copy of the predictions table.
    """
    data, lake = open_lake(spark, data_dir, output_dir, database_url)
    new_df = filter_transactions(data.transactions, first_day=first_day)
    # Prepare the training data first to avoid broadcasting clients and accounts for two joins at once.
    training_data = (
        _prepare_training_data(data, forest, before=first_day)
        if model_dir is None
        else None
    )

    def train_and_save() -> str:
        return training.save_model(
            training_data.fit(forest), training.get_run_folder(lake)
        )

    model, inputs = run_concurrently(
        spark,
        [
            lambda: FraudModel.load(
                train_and_save() if model_dir is None else model_dir
            ),
            lambda: materialize(
                features.build_model_inputs(new_df, data.clients, data.accounts).select(
                    *INPUT_COLUMNS
                )
            ),
        ],
    )
    scored = model.score(inputs)
    return training.append_predictions(
        scored, data.writable("predicciones_modelo", lake), run_time or utc_now()
    )


def fraud_scoring_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    model_dir: str | None = None,
    forest: ForestSettings = FOREST,
) -> DataFrame:
    """Score the topic's events as a stream. Without a ``model_dir``, a model is trained and saved first."""
    data, lake = open_lake(spark, data_dir, output_dir)
    if model_dir is None:
        model_dir = training.save_model(
            _prepare_training_data(data, forest).fit(forest),
            training.get_run_folder(lake),
        )
    decoded = decode_messages(data.topic.read_stream())
    read_clients = partial(data.read, "clientes")
    read_accounts = partial(data.read, "cuentas")
    await_termination(
        start_scoring(
            decoded, model_dir, read_clients, read_accounts, lake, interval=None
        )
    )
    return streaming_scores_table(lake).read()


def _encode_with_minority(data: Dataset) -> tuple[DataFrame, oversampling.Minority]:
    transactions = data.transactions
    accounts = data.accounts
    encoding, minority, inputs = run_concurrently(
        data.spark,
        [
            lambda: features.FeatureEncoding.fit(transactions, accounts),
            lambda: oversampling.Minority.of(features.with_label(transactions)),
            lambda: features.build_model_inputs(transactions, data.clients, accounts),
        ],
    )
    return encoding.encode(inputs), minority


def _prepare_training_data(
    data: Dataset, forest: ForestSettings, before: date | None = None
) -> training.TrainingData:
    transactions = data.transactions
    if before is not None:
        transactions = transactions.filter(F.col("ts") < time_literal(before))
    return training.TrainingData.prepare(
        transactions, data.clients, data.accounts, seed=forest.seed
    )
