import pyarrow.parquet as pq

from ledgerwatch.llm.quality_rules import QualityRule, check_quality, drop_low_quality
from ledgerwatch.llm.queries import quality_rule_report
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_prose,
    create_documents_df,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_edge_case_counts_match_brute_force(odd_docs):
    results = index_by_id(check_quality(odd_docs).select("doc_id", *COUNT_COLUMNS))
    assert [results[i][1:] for i in range(len(EDGE_CASE_TEXTS))] == list(
        map(brute_force.rule_counts, EDGE_CASE_TEXTS)
    )


def test_report_matches_brute_force_and_agrees_with_labels(
    spark, data_dir, stored_texts
):
    report = index_by_id(quality_rule_report(spark, data_dir))
    for doc_id, text in stored_texts.items():
        row = report[doc_id]
        assert row[1:6] == brute_force.rule_counts(text)
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    stored_labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    labels = [row for row in stored_labels if report[row["doc_id"]].n_words >= 20]
    assert sum(
        report[row["doc_id"]].kept == row["quality"] for row in labels
    ) >= 0.99 * len(labels)


def test_reports_each_rule_violation_by_name(spark):
    words = generate_prose(120, seed=5).split()
    lines = [" ".join(words[i : i + 12]) for i in range(0, 120, 12)]
    failing_texts = {
        "too_short": " ".join(words[:19]),
        "repeated_passages": " ".join(words + words[:40]),
        "word_length": " ".join(word if len(word) < 4 else word * 4 for word in words),
        "symbols": " ".join(word + "#" * (i % 4 == 1) for i, word in enumerate(words)),
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(f"{word} {i:09d}" for i, word in enumerate(words)),
        "few_stop_words": " ".join(word for word in words if len(word) > 3),
        "echoed_words": " ".join(f"{word} {word}" for word in words),
        "repeated_lines": "\nread on\nread on\n".join(lines),
        "short_lines": "\n".join(words),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}... " for line in lines),
    }
    results = index_by_id(
        check_quality(documents(spark, [*failing_texts.values(), "\n".join(lines)]))
    )
    assert [results[i].broken_rules for i in range(len(results))] == [
        *([name] for name in failing_texts),
        [],
    ]


def test_thresholds_are_inclusive(spark):
    words = generate_prose(100, seed=6).split()
    at_limit = words[:85] + words[:15]
    over_limit = words[:84] + words[:15]
    results = index_by_id(
        check_quality(
            documents(spark, map(" ".join, [words[:20], at_limit, over_limit]))
        )
    )
    assert [(results[i].n_repeat_words, results[i].kept) for i in range(3)] == [
        (0, True),
        (30, True),
        (30, False),
    ]


def test_custom_rules_replace_defaults(spark):
    docs = documents(spark, ["a b", "a b c"])
    assert [
        row.doc_id
        for row in drop_low_quality(
            docs, [QualityRule("long", "n_words", at_most=2)]
        ).collect()
    ] == [0]
    assert drop_low_quality(docs, []).count() == 2


def test_filter_preserves_passing_rows_and_columns(spark, odd_docs, no_docs):
    assert index_by_id(drop_low_quality(odd_docs)) == index_by_id(
        odd_docs.filter("doc_id IN (14, 15, 17)")
    )
    assert (
        drop_low_quality(
            create_documents_df(spark, [(None, generate_prose(30, 1))] * 2)
        ).count()
        == 2
    )
    assert check_quality(no_docs).count() == 0


def test_query_plan_has_no_shuffle_or_python_udf(spark, data_dir, capsys):
    quality_rule_report(spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan


def test_counts_all_words_in_very_long_text(spark):
    words = [f"w{i}" for i in range(500_000)]
    row = check_quality(documents(spark, [" ".join([*words, *words[:9]])])).first()
    assert (row.n_words, row.n_repeat_words) == (500_009, 18)
