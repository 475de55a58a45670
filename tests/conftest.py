"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from ledgerwatch.session import build_session, with_settings
from ledgerwatch.sources.tables import Lake
from tests.odd_rows import build_edge_case_tables
from tests.support import CLUSTER_LIKE_CONF, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Test data is too small for the JVM's optimising compiler to pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def like_a_cluster(spark):
    with with_settings(spark, CLUSTER_LIKE_CONF):
        yield
