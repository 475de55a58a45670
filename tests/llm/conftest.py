"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def stored_texts(data_dir):
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
