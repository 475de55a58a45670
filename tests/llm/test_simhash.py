import random
from itertools import combinations

import numpy as np
import pytest

from ledgerwatch.llm import golay
from ledgerwatch.llm.components import connected_components
from ledgerwatch.llm.queries import near_duplicate_groups
from ledgerwatch.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    build_fingerprint_edges,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    generate_prose,
    table,
    with_conflicting_columns,
    create_documents_df,
)


def to_signed_int64(values):
    return np.array(list(values), np.uint64).view(np.int64)


def test_each_word_has_one_or_six_nearby_codewords():
    word_indices, codeword_indices = golay.find_nearby_codewords(
        np.arange(2**11) | 1234 << 11
    )
    assert np.unique(np.bincount(word_indices), return_counts=True)[1].tolist() == [
        1 + 23 + 253,
        1771,
    ]
    assert codeword_indices.min() >= 0 and codeword_indices.max() < 2**12


@pytest.mark.parametrize("seed", range(4))
def test_fingerprints_within_hamming_distance_three_share_a_key(seed):
    fingerprint = to_signed_int64([random.Random(seed).getrandbits(64)])
    flip_masks = to_signed_int64(
        sum(1 << bit for bit in bits)
        for count in (1, 2, 3)
        for bits in combinations(range(64), count)
    )
    keys, key_fingerprints = golay.generate_fuzzy_keys(fingerprint ^ flip_masks)
    is_match = np.isin(
        keys, golay.generate_fuzzy_keys(fingerprint)[0]
    ) & golay.is_first_matching_layout(keys, key_fingerprints ^ fingerprint)
    assert len(np.unique(key_fingerprints[is_match])) == len(flip_masks) == 43_744


@pytest.mark.parametrize(("distance", "max_bucket"), [(3, 4096), (3, 4), (1, 4096)])
def test_fingerprint_edges_yield_same_components_as_brute_force(
    spark, distance, max_bucket
):
    rng = random.Random(7)
    samples = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(400):
        samples.append(
            rng.choice(samples)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    fingerprints = to_signed_int64(set(samples)).tolist()
    edges = build_fingerprint_edges(
        table(spark, zip(fingerprints), "fingerprint long"), distance, max_bucket
    ).collect()
    assert brute_force.find_connected_components(
        fingerprints, edges
    ) == brute_force.cluster_near_duplicates(
        dict(zip(fingerprints, fingerprints)), distance
    )


def test_connected_components_of_chain_and_star_graphs_across_tasks(spark):
    edges = [(i, i + 1) for i in range(150)] + [(999, -i) for i in range(1, 100)]
    edges += [(500, 501), (501, 500), (7, 7)]
    actual = dict(
        connected_components(
            table(spark, edges, "src long, dst long"), links_per_task=40
        ).collect()
    )
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {node: expected[component] for node, component in actual.items()} == expected
    assert len(set(actual.values())) == 3


def test_edge_case_texts_match_brute_force(odd_docs, like_a_cluster):
    fingerprints = dict(enumerate(map(brute_force.fingerprint, EDGE_CASE_TEXTS)))
    actual = index_by_id(find_near_duplicates(odd_docs))
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in actual.items()
    } == fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in actual.items()
    } == brute_force.cluster_near_duplicates(fingerprints)


def test_near_duplicate_groups_match_brute_force(spark, data_dir, stored_texts):
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in stored_texts.items()
    }
    groups = brute_force.cluster_near_duplicates(fingerprints)
    expected = {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    }
    assert index_by_id(near_duplicate_groups(spark, data_dir)) == expected


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_prose(20_000, seed=1)
    rows = [
        (5, text),
        (3, text + " Changed"),
        (None, text.upper()),
        (7, "twice"),
        (7, "twice"),
        (7, "same id"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*rows, (None, "no id"), (None, "NO ID"), (8, None), (9, "")]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df, find_near_duplicates(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "3",
        "7",
        "7",
        "8",
        "None",
    ]


def test_handles_empty_input_and_rejects_unsupported_distance(no_docs):
    assert drop_near_duplicates(no_docs, find_near_duplicates(no_docs)).count() == 0
    with pytest.raises(ValueError):
        build_fingerprint_edges(no_docs, max_distance=4)
