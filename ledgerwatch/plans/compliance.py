"""Compliance checks that go beyond individual transactions."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import compliance
from ledgerwatch.sources.dataset import DataDir, Dataset


def split_payment_alerts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Detect structuring: clients whose payments are each below the reporting threshold but together exceed it within a day."""
    return compliance.find_split_payments(Dataset(spark, data_dir).transactions)


def account_ownership_check(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find clients who pay from accounts they do not own, which neither foreign key prevents."""
    dataset = Dataset(spark, data_dir)
    return compliance.find_third_party_account_activity(
        dataset.transactions, dataset.accounts
    )


def tax_id_check(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find clients whose tax ID is invalid or duplicates another client's in a different format."""
    return compliance.find_invalid_tax_ids(Dataset(spark, data_dir).clients)
