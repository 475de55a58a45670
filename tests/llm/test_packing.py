import math
import random
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from ledgerwatch.llm.grouping_genetic import Island
from ledgerwatch.llm.packing import (
    EvolutionSettings,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from ledgerwatch.llm.queries import PACKING_TOKENIZER, packing_plan
from ledgerwatch.llm.tokenization import resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
    create_documents_df,
)


def chunk_with_reference_tokenizer(texts, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def validate_and_group_sequences(rows, capacity):
    """Group pieces by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(previous.length for previous in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


def generate_triplet_lengths(num_bins, seed):
    """Generate lengths in triplets that each sum to 1,000, a hard case for best-fit decreasing."""
    rng, lengths = random.Random(seed), []
    for _ in range(num_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    return sorted(lengths, reverse=True)


def test_plan_covers_all_tokens_with_near_optimal_sequence_count(
    spark, data_dir, stored_texts
):
    rows = packing_plan(spark, data_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in chunk_with_reference_tokenizer(stored_texts, 2048)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    lengths = [row.length for row in rows]
    num_sequences = len(validate_and_group_sequences(rows, 2048))
    assert num_sequences <= brute_force.best_fit_decreasing(lengths, 2048)
    assert num_sequences <= 1.005 * math.ceil(sum(lengths) / 2048)


def test_packed_sequences_preserve_tokens_of_edge_case_texts(odd_docs):
    packed = pack_pieces(
        tokenize_and_split(
            odd_docs, resolve_tokenizer_path(PACKING_TOKENIZER), capacity=41
        ),
        capacity=41,
    )
    rows = packed.collect()
    assert sorted(row[:5] for row in rows) == list(
        chunk_with_reference_tokenizer(dict(enumerate(EDGE_CASE_TEXTS)), 41)
    )
    expected = {
        sequence_id: b"".join(row.ids for row in pieces)
        for sequence_id, pieces in validate_and_group_sequences(rows, 41).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    } == expected


def test_crossover_and_migration_assign_each_piece_exactly_once():
    island = Island(generate_triplet_lengths(40, seed=1), 1000, "a")
    source_island = Island(generate_triplet_lengths(39, seed=2), 1000, "b")
    parents = island.founders(4)
    children = [
        island.cross(receiver, donor) for receiver in parents for donor in parents
    ]
    for packing in [
        *children,
        island.decode(source_island.encode(source_island.founders(1)[0])),
    ]:
        assert sorted(piece for _, pieces in packing for piece in pieces) == list(
            range(120)
        )
        assert all(
            0 < load == sum(island.lengths[piece] for piece in pieces) <= 1000
            for load, pieces in packing
        )


def test_genetic_packing_beats_best_fit_decreasing_and_is_partition_invariant(spark):
    lengths = generate_triplet_lengths(200, seed=3)
    pieces = table(
        spark,
        ((i, 0, length) for i, length in enumerate(lengths)),
        "doc_id long, piece int, length long",
    )
    settings = EvolutionSettings(island_pieces=200)
    rows = pack_pieces(pieces, 1000, settings).collect()
    assert len(rows) == 600
    assert (
        len(validate_and_group_sequences(rows, 1000))
        <= 210
        < brute_force.best_fit_decreasing(lengths, 1000)
    )
    assert sorted(
        pack_pieces(pieces.repartition(3), 1000, settings).collect()
    ) == sorted(rows)


def test_handles_duplicates_null_ids_and_conflicting_columns(spark):
    docs = create_documents_df(spark, [(None, "a b"), (None, "a b"), (1, None)])
    pieces = tokenize_and_split(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    rows = pack_pieces(with_conflicting_columns(pieces)).collect()
    assert [
        [row.length for row in pieces]
        for pieces in validate_and_group_sequences(rows, 2048).values()
    ] == [[3, 3, 1]]
    assert {(row.row, row.rank) for row in rows} == {("row", "rank")}


def test_accepts_empty_input_and_rejects_oversized_pieces(spark, no_docs):
    assert (
        pack_pieces(
            tokenize_and_split(no_docs, resolve_tokenizer_path(PACKING_TOKENIZER))
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        pack_pieces(
            table(spark, [(1, 0, 11)], "doc_id long, piece int, length long"),
            capacity=10,
        )
