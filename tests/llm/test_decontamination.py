import hashlib

import pyarrow.parquet as pq
import pytest

from ledgerwatch.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from ledgerwatch.llm.queries import contamination_report
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
    create_documents_df,
)

# Synthetic benchmark items.
QUESTION = "Which of the nine moons of the red giant rises first in winter?"
ITEMS = [
    (9, QUESTION),
    (10, QUESTION.upper()),
    (10, "two words"),
    (11, "École"),
    (12, None),
    (13, " ?! "),
    (None, "ha ha ha"),
    (14, "of the red"),
    (15, generate_prose(60_000, seed=3)[-200:]),
]


def benchmark(spark, items=ITEMS):
    return table(spark, items, "item_id long, text string")


@pytest.mark.parametrize(
    "max_broadcast_bytes", [2**20, 5000], ids=["one broadcast", "in blocks"]
)
def test_findings_match_brute_force(spark, max_broadcast_bytes):
    near_miss = " ".join(QUESTION.split()[:9]).replace("red", "blue")
    texts = [
        *EDGE_CASE_TEXTS,
        QUESTION,
        f"x {QUESTION.replace(' ', '_')} y {QUESTION}{QUESTION}",
        near_miss,
        "two",
        "école",
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    findings = find_contamination(
        docs, benchmark(spark), max_broadcast_bytes=max_broadcast_bytes
    )
    rows = index_by_id(findings.select("doc_id", "n_words", "n_hit", "item_ids"))
    assert {
        doc_id: row[1:] for doc_id, row in rows.items()
    } == brute_force.compute_contamination(dict(enumerate(texts)), ITEMS)
    assert rows[len(EDGE_CASE_TEXTS)][1:] == (13, 13, ["10", "14", "9"])


def test_report_matches_brute_force(spark, data_dir, stored_texts):
    items = [
        (item["item_id"], item["text"])
        for item in pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    ]
    expected = {
        doc_id: (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, ids) in brute_force.compute_contamination(
            stored_texts, items
        ).items()
    }
    assert index_by_id(contamination_report(spark, data_dir)) == expected
    assert any(row[-1] for row in expected.values())


def test_removes_contaminated_documents_or_spans(spark):
    rows = [
        (1, f"« Intro. {QUESTION} Then TWO, words; end"),
        (1, "Clean"),
        (None, QUESTION),
        (None, "b"),
        (2, None),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, [*rows, (None, "b")]))
    findings = find_contamination(docs, benchmark(spark))
    filtered_df = drop_contaminated(docs, findings)
    cleaned_df = remove_contaminated_spans(docs, findings)
    assert filtered_df.columns == cleaned_df.columns == docs.columns
    assert sorted(str(row.text) for row in filtered_df.collect()) == [
        "Clean",
        "None",
        "b",
        "b",
    ]
    assert sorted(str(row.text) for row in cleaned_df.collect()) == [
        "",
        "Clean",
        "None",
        "b",
        "b",
        "« Intro. Then end",
    ]


@pytest.mark.parametrize(
    "max_broadcast_bytes", [2**20, 5000], ids=["one broadcast", "in blocks"]
)
def test_returns_one_finding_per_duplicate_row(spark, max_broadcast_bytes):
    docs = create_documents_df(
        spark, [(7, f"Before {QUESTION} after")] * 2000 + [(None, None)] * 2
    )
    findings = find_contamination(
        docs, benchmark(spark), max_broadcast_bytes=max_broadcast_bytes
    )
    counts = index_by_id(
        findings.groupBy("doc_id", "n_words", "n_hit", "spans").count()
    )
    assert counts == {7: (7, 15, 13, [(1, 14)], 2000), None: (None, 0, 0, [], 2)}
    assert drop_contaminated(docs, findings).collect() == [(None, None)] * 2
    cleaned_df = remove_contaminated_spans(docs, findings)
    assert dict(cleaned_df.groupBy("text").count().collect()) == {
        "Before after": 2000,
        None: 2,
    }


def test_matches_short_items_of_every_length_at_text_boundaries(spark):
    letters = list("abcdefghijkl")
    items = [(length, " ".join(letters[:length])) for length in range(1, 13)] + [
        (13, "k l"),
        (14, "l m"),
    ]
    texts = [" ".join(letters[start:end]) for start in (0, 1) for end in range(1, 13)]
    rows = index_by_id(
        find_contamination(documents(spark, texts), benchmark(spark, items))
    )
    actual = {
        doc_id: (row.n_words, row.n_hit, row.item_ids) for doc_id, row in rows.items()
    }
    assert actual == brute_force.compute_contamination(dict(enumerate(texts)), items)


def test_removes_many_spans_from_very_long_text(spark):
    docs = documents(spark, ["".join(f"w{i} two words " for i in range(100_000))])
    cleaned_df = remove_contaminated_spans(
        docs, find_contamination(docs, benchmark(spark))
    )
    assert cleaned_df.first().text == "".join(f"w{i} " for i in range(100_000))


def test_handles_empty_corpus_or_benchmark(spark, no_docs):
    assert find_contamination(no_docs, benchmark(spark)).count() == 0
    finding = find_contamination(
        documents(spark, [QUESTION]), benchmark(spark, [])
    ).first()
    assert (finding.n_words, finding.n_hit, finding.spans, finding.item_ids) == (
        13,
        0,
        [],
        [],
    )
