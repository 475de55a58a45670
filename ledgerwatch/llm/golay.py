"""Fuzzy keys from the binary Golay code: fingerprints within Hamming distance 3 always share a key.

The (23, 12) Golay code is perfect: each 23-bit word lies within three bits of exactly one
codeword. Decoding a word and its 23 one-bit neighbours gives one or six 12-bit codeword indices.
Two words within two bits share an index, because both are within one bit of a common word.

A fingerprint has three segments. A key concatenates a codeword index of one segment with about 21
raw bits from the others, since 12 bits alone would make buckets grow with the corpus. Three
differing bits can be distributed in only two ways:

- Some segment has none, and the next one, cyclically, has at most two.
- Each segment has one. Then one half of the second and one half of the third match exactly.
"""

from itertools import combinations, product
from typing import NamedTuple

import numpy as np

MAX_DISTANCE = 3

_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_LAYOUT_SHIFT = 40


class Field(NamedTuple):
    """A contiguous bit field in a fingerprint."""

    shift: int
    width: int

    def of(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints >> self.shift) & ((1 << self.width) - 1)

    def halves(self) -> tuple["Field", "Field"]:
        low_width = self.width // 2
        return self._replace(width=low_width), self._replace(
            shift=self.shift + low_width, width=self.width - low_width
        )


_SEGMENTS = (Field(0, 21), Field(21, 21), Field(42, 22))
# Each layout pairs the segment to decode with the fields that must match exactly.
_LAYOUTS = (
    *((_SEGMENTS[(i + 1) % 3], (segment,)) for i, segment in enumerate(_SEGMENTS)),
    *(
        (_SEGMENTS[0], halves)
        for halves in product(_SEGMENTS[1].halves(), _SEGMENTS[2].halves())
    ),
)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word after division by the generator polynomial."""
    for bit in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the index-bit XOR masks that give each nearby codeword, padded with -1."""
    bit_masks = [1 << bit for bit in range(_LENGTH)]
    errors = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    error_by_syndrome = errors[np.argsort(_compute_syndromes(errors))]
    flips = np.array([0, *bit_masks])
    masks = (
        flips
        ^ error_by_syndrome[np.arange(len(errors))[:, None] ^ _compute_syndromes(flips)]
    ) >> _CHECK_BITS
    return np.array(
        [[*sorted(set(row)), -1, -1, -1, -1, -1][:6] for row in masks.tolist()],
        np.int16,
    )


_CORRECTIONS = _build_correction_table()


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the codewords within four bits of each 23-bit word, as (index in ``words``, codeword index)."""
    corrections = _CORRECTIONS[_compute_syndromes(words)]
    word_indices, columns = np.nonzero(corrections >= 0)
    return (
        word_indices,
        (words[word_indices] >> _CHECK_BITS) ^ corrections[word_indices, columns],
    )


def generate_fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Generate up to 42 keys for each int64 fingerprint, as parallel (key, fingerprint) arrays."""
    keys, source_fingerprints = [], []
    for layout_id, (fuzzy_segment, exact_fields) in enumerate(_LAYOUTS):
        indices, key = find_nearby_codewords(fuzzy_segment.of(fingerprints))
        layout_fingerprints = fingerprints[indices]
        bit_offset = _INDEX_BITS
        for field in exact_fields:
            key |= field.of(layout_fingerprints) << bit_offset
            bit_offset += field.width
        keys.append(key | layout_id << _LAYOUT_SHIFT)
        source_fingerprints.append(layout_fingerprints)
    return np.concatenate(keys), np.concatenate(source_fingerprints)


def is_first_matching_layout(keys: np.ndarray, diff_bits: np.ndarray) -> np.ndarray:
    """Check whether each key belongs to the first layout guaranteed to match a pair differing in ``diff_bits``."""
    guaranteed_matches = [
        (np.bitwise_count(fuzzy_segment.of(diff_bits)) <= 2)
        & (sum(field.of(diff_bits) for field in exact_fields) == 0)
        for fuzzy_segment, exact_fields in _LAYOUTS
    ]
    return np.argmax(guaranteed_matches, axis=0) == keys >> _LAYOUT_SHIFT
