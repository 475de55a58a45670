"""Check that corpus jobs with a SQL equivalent return the same rows as that SQL in DuckDB."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerwatch.llm import queries, sql
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose

STATEMENTS = {
    queries.contamination_report: sql.CONTAMINATION_REPORT,
    queries.quality_rule_report: sql.QUALITY_RULE_REPORT,
}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    # Synthetic benchmark items.
    items = [None, "?!", "two words", "ha", generate_prose(30, seed=2)]
    pq.write_table(
        pa.table({"doc_id": range(len(EDGE_CASE_TEXTS)), "text": EDGE_CASE_TEXTS}),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": range(7, 12), "text": items}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


@pytest.mark.parametrize("dataset", ["data_dir", "odd_corpus"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(request, spark, dataset, job):
    corpus_dir = request.getfixturevalue(dataset)
    result = job(spark, corpus_dir)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        cursor = connection.execute(STATEMENTS[job])
        assert result.columns == [column[0] for column in cursor.description]
        assert sorted(map(tuple, result.collect())) == sorted(cursor.fetchall())
