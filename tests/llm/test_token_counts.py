from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerwatch.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    token_count_report,
)
from ledgerwatch.llm.token_counts import LengthTable, count_tokens, build_length_table
from ledgerwatch.llm.tokenization import (
    Encoder,
    broadcast_tokenizer,
    resolve_tokenizer_path,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, create_documents_df

EDGE_CASE_FRAGMENTS = [
    *"àíßÉÞÿ×aZs1.,'  \n\t\r\x1c\x7fé\u00a0\u0085\u2003\u3000\u0301\u0338Σ漢<|",
    "'ll",
    "<|endoftext|>",
    "the",
]
TEXTS_STRATEGY = st.lists(
    st.one_of(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), st.text()),
    min_size=1,
    max_size=8,
)


def count_reference_tokens(texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(COUNTING_TOKENIZER))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        for text in texts
    ]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_pre_tokenization_preserves_token_ids(name):
    model_bytes = Path(resolve_tokenizer_path(name)).read_bytes()
    encoder = Encoder(model_bytes, is_json=True)
    reference_tokenizer = Tokenizer.from_buffer(model_bytes)
    assert encoder.cut(pa.array(["It's 42, it's ok"])).distinct.to_pylist() == [
        "It",
        "'s",
        " 42",
        ",",
        " it",
        " ok",
    ]

    @settings(max_examples=600, deadline=None, database=None)
    @given(TEXTS_STRATEGY)
    def assert_ids_match_reference(texts):
        token_ids, offsets = encoder.encode_texts(pa.array(["before", *texts])[1:])
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            sequence.tolist() for sequence in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_ids_match_reference()


def test_length_table_matches_only_stored_keys():
    pre_tokens = [f" word{i}" for i in range(5000)] + [
        "a",
        "a\0",
        "fifteen letters",
        "sixteen letters!",
    ]
    length_table = LengthTable.build(pa.array(pre_tokens), np.arange(len(pre_tokens)))
    assert length_table.get(pa.array([*pre_tokens, "a\0\0", " word5000"])).tolist() == [
        *range(len(pre_tokens) - 1),
        -1,
        -1,
        -1,
    ]
    assert LengthTable.build(pa.array([], pa.string()), np.empty(0)).get(
        pa.array(["a"])
    ).tolist() == [-1]


def test_length_table_includes_frequent_pre_tokens_from_any_partition(spark):
    # The frequent word appears only in the last partition's last row, and there are more partitions than one task merges.
    text_expr = "IF(id = 3999, repeat(' zyxwv', 1000), concat(' the ', id)) AS text"
    docs_df = spark.range(4000, numPartitions=40).selectExpr(text_expr)
    length_table = build_length_table(
        docs_df,
        broadcast_tokenizer(spark, resolve_tokenizer_path(COUNTING_TOKENIZER)),
        entries=16,
    )
    assert length_table.get(pa.array([" the", " zyxwv", " 17"])).tolist() == [
        *count_reference_tokens([" the", " zyxwv"]),
        -1,
    ]
    assert (length_table.lengths >= 0).sum() <= 16


def test_length_table_from_another_corpus_does_not_change_counts(spark, odd_docs):
    other_docs_df = create_documents_df(spark, [(1, "ha ha ha, said the others")])
    actual = index_by_id(
        count_tokens(
            odd_docs,
            resolve_tokenizer_path(COUNTING_TOKENIZER),
            worded_like=other_docs_df,
        )
    )
    assert [
        actual[doc_id].n_tokens for doc_id in range(len(EDGE_CASE_TEXTS))
    ] == count_reference_tokens(EDGE_CASE_TEXTS)


@pytest.mark.parametrize("table_entries", [0, 1000])
def test_edge_case_counts_match_reference_tokenizer(odd_docs, table_entries):
    actual = index_by_id(
        count_tokens(
            odd_docs, resolve_tokenizer_path(COUNTING_TOKENIZER), table_entries
        )
    )
    byte_counts = [len((text or "").encode()) for text in EDGE_CASE_TEXTS]
    assert [actual[doc_id][1:] for doc_id in range(len(EDGE_CASE_TEXTS))] == list(
        zip(byte_counts, count_reference_tokens(EDGE_CASE_TEXTS))
    )


def test_count_tokens_supports_sentencepiece_models(odd_docs):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    actual = index_by_id(count_tokens(odd_docs, path))
    assert all(
        actual[doc_id].n_tokens == len(reference_tokenizer.encode(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    )


def test_token_count_report_is_exact_and_avoids_shuffle(
    spark, data_dir, stored_texts, capsys
):
    report_df = token_count_report(spark, data_dir)
    counts = count_reference_tokens(stored_texts.values())
    expected = {
        doc_id: (count, count > 512) for doc_id, count in zip(stored_texts, counts)
    }
    assert {
        doc_id: row[2:] for doc_id, row in index_by_id(report_df).items()
    } == expected
    report_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_count_tokens_handles_duplicates_null_ids_and_empty_input(spark, no_docs):
    path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    assert (
        count_tokens(
            create_documents_df(spark, [(None, "Hello world")] * 2), path
        ).collect()
        == [(None, 11, 2)] * 2
    )
    assert count_tokens(no_docs, path).count() == 0
