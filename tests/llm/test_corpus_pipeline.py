"""Tests for the corpus pipeline. The documents, benchmark item and email address are synthetic."""

import pytest

import corpus_pipeline
from ledgerwatch.sources.workspace import materialize
from tests.llm.corpora import generate_prose, table, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_prose(25, seed=100)
TEXTS = [
    (1, generate_prose(20_000, seed=1)),
    (2, generate_prose(20_000, seed=1) + " again"),
    (3, "too short"),
    (4, None),
    (5, f"{generate_prose(80, seed=2)} {QUESTION}"),
    (6, f"{generate_prose(80, seed=3)} pat@mail.test"),
    (7, generate_prose(80, seed=4)),
    (7, generate_prose(80, seed=4)),
    (None, generate_prose(80, seed=5)),
]


def write_corpus(spark, corpus_dir, texts):
    rows = [(doc_id, text, None, "web", text and len(text)) for doc_id, text in texts]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, [(0, QUESTION)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, TEXTS)
    docs = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    columns, ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.columns == columns
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert ids_by_stage == [
        [0, 1, 2, 5, 6, 7, 7],
        [0, 1, 5, 6, 7],
        [0, 1, 6, 7],
        [0, 1, 6, 7],
    ]
    expected = {**dict(TEXTS), 6: f"{generate_prose(80, seed=3)} [EMAIL]"}
    assert all(
        (row.text, row.n_chars) == (expected[row.doc_id], len(row.text))
        for row in docs.collect()
    )

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()
    assert {row.doc_id for row in packed} == {None, 1, 6, 7}
    assert sorted(corpus_pipeline.run(spark, corpus_dir).collect(), key=str) == sorted(
        packed, key=str
    )


@pytest.mark.parametrize("texts", [[], [(1, None)]], ids=["no rows", "none kept"])
def test_empty_or_fully_filtered_corpus_returns_no_rows(spark, tmp_path, texts):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts)).count() == 0
