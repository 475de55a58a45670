import random

import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm.frames import read_table
from ledgerwatch.llm.quality_classifier import classify_quality, with_site_priors
from ledgerwatch.llm.telling_words import select_discriminative_words
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, generate_prose, table

OUTCOMES_SCHEMA = "doc_id long, host string, path string, outcome double"
LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = F.pmod(F.hash("doc_id"), F.lit(3)) == 0
    scores = index_by_id(
        classify_quality(
            docs, labels.filter(~held_out), "source", "lang", max_labelled=250
        )
    )
    assert len(scores) == docs.count()
    for quality, min_recall in ((1, 0.98), (0, 0.85)):
        cases = labels.filter(held_out & (F.col("quality") == quality)).collect()
        assert (
            sum(scores[case.doc_id].kept == quality for case in cases)
            >= min_recall * len(cases)
            > 0
        )


def test_flags_held_out_toxic_documents_but_not_clean_ones(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    scores = index_by_id(
        classify_quality(
            docs, labels.filter(~held_out), "source", "lang", toxic_col="toxic"
        )
    )
    for toxic, min_recall in ((0, 0.99), (1, 0.85)):
        cases = labels.filter(held_out & (F.col("toxic") == toxic)).collect()
        assert (
            sum(scores[case.doc_id].toxic == toxic for case in cases)
            >= min_recall * len(cases)
            > 0
        )
    assert all(row.kept == (row.good and not row.toxic) for row in scores.values())


def test_near_duplicates_do_not_bias_discriminative_words(spark):
    # "Grumpkin" and "snarf" are made-up placeholders for toxic words.
    rows = [
        (f"{generate_prose(40, i)} {'GRUMPKIN!' if i % 3 else 'snarf'}", 1.0, None)
        for i in range(45)
    ]
    rows += [(generate_prose(40, i), 0.0, None) for i in range(100, 400)]
    rows += [
        (f"{generate_prose(300, 999)} grumpkin {i}", 1.0, None) for i in range(170)
    ]
    labelled_df = table(spark, rows, "text string, rude double, unlabelled double")
    assert select_discriminative_words(labelled_df, ["rude", "unlabelled"]) == {
        "rude": ["grumpkin", "snarf"],
        "unlabelled": [],
    }
    assert select_discriminative_words(labelled_df, ["rude"], most=1) == {
        "rude": ["grumpkin"]
    }
    inverted_df = labelled_df.withColumn("polite", 1 - F.col("rude"))
    assert select_discriminative_words(inverted_df, ["polite"]) == {
        "polite": ["grumpkin", "snarf"]
    }


def test_flags_no_documents_as_toxic_without_toxic_labels(spark, odd_docs):
    labels = table(spark, [(14, 1, None), (12, 0, None)], f"{LABELS_SCHEMA}, toxic int")
    scores = classify_quality(
        odd_docs, labels, "host", "path", toxic_col="toxic"
    ).collect()
    assert len(scores) == len(EDGE_CASE_TEXTS)
    assert all(not row.toxic and row.kept == row.good for row in scores)


def test_priors_match_manual_calculation(spark):
    # Two hosts with 8 documents each and 7 and 1 positives. The between-host sum of squares is 2.25,
    # versus 0.25 expected by chance plus 1.75 if each host were homogeneous. The estimated intraclass
    # correlation exceeds 1, so the corpus prior strength is clamped to its minimum of 2 documents.
    rows = [(i, "ab"[i // 8], None, float(i < 7 or i == 15)) for i in range(16)]
    priors = index_by_id(with_site_priors(table(spark, rows, OUTCOMES_SCHEMA)))
    # With one path per host, the host prior equals the corpus prior and has the default strength of 20 documents.
    assert priors[0].host_prior == pytest.approx((7 + 1) / (15 + 2))
    assert priors[0].path_prior == pytest.approx((6 + 20 * 8 / 17) / (7 + 20))
    assert priors[8].path_prior == pytest.approx((1 + 20 * 9 / 17) / (7 + 20))


def test_shrinkage_has_lower_error_than_site_or_corpus_mean(spark, like_a_cluster):
    rng = random.Random(1)
    rows = []
    reference_rates = []
    for host in range(80):
        host_rate = rng.betavariate(5, 3)
        for path in range(5):
            true_rate = rng.betavariate(15 * host_rate, 15 * (1 - host_rate))
            outcomes = [
                float(rng.random() < true_rate) for _ in range(rng.choice([2, 4, 20]))
            ]
            for outcome in outcomes:
                rows.append((len(rows), f"host{host}", f"path{path}", outcome))
                reference_rates.append(
                    (true_rate, (sum(outcomes) - outcome) / (len(outcomes) - 1))
                )
    priors = index_by_id(with_site_priors(table(spark, rows, OUTCOMES_SCHEMA)))
    squared_error = sum(
        (priors[i].path_prior - true_rate) ** 2
        for i, (true_rate, _) in enumerate(reference_rates)
    )
    assert squared_error < 0.5 * sum(
        (leave_one_out_mean - true_rate) ** 2
        for true_rate, leave_one_out_mean in reference_rates
    )
    assert squared_error < 0.5 * sum(
        (5 / 8 - true_rate) ** 2 for true_rate, _ in reference_rates
    )


def test_site_prior_determines_score_for_identical_texts(spark):
    hosts = ["good"] * 60 + ["poor"] * 60 + ["good", "poor", "new"]
    rows = [
        (i, generate_prose(40, 1), host, f"p{i % 7}") for i, host in enumerate(hosts)
    ]
    labels = table(spark, [(i, int(i < 60)) for i in range(120)], LABELS_SCHEMA)
    docs = table(spark, rows, "doc_id long, text string, site string, folder string")
    scores = index_by_id(classify_quality(docs, labels, "site", "folder"))
    assert scores[120].quality > 0.9 and scores[121].quality < 0.1
    assert scores[122].quality == pytest.approx(0.5, abs=0.01)


@pytest.mark.parametrize(
    "labels",
    [[], [(14, 1)], [(14, 1), (14, 0), (12, 0), (15, 1), (None, 1), (3, None)]],
)
def test_edge_case_rows_and_labels_yield_valid_probabilities(spark, odd_docs, labels):
    null_id_df = odd_docs.filter("doc_id = 4").withColumn("doc_id", F.lit(None))
    docs = odd_docs.union(odd_docs.filter("doc_id = 3")).union(null_id_df)
    scores = classify_quality(
        docs, table(spark, labels, LABELS_SCHEMA), F.lit(None).cast("string"), "path"
    ).collect()
    assert len(scores) == len(EDGE_CASE_TEXTS) + 2
    assert all(0 < row.quality < 1 for row in scores)
    assert labels or {row.quality for row in scores} == {0.5}


def test_empty_input_returns_no_rows(spark, no_docs):
    assert (
        classify_quality(
            no_docs, table(spark, [], LABELS_SCHEMA), F.lit("host"), F.lit("path")
        ).count()
        == 0
    )
