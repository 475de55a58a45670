"""Brute-force reference implementations of the operators, processing one document or pair at a time."""

import re
from collections import Counter
from itertools import combinations

import xxhash


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fingerprint(text):
    words = split_on_whitespace(lower(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), seed=42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_near_duplicates(fingerprints, max_distance=3):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def rule_counts(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def extract_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def compute_contamination(texts, items):
    """Return each document's word count, contaminated word count and matching benchmark item IDs."""
    item_ids_by_ngram = {}
    for item_id, item in items:
        words = extract_normalized_words(item)
        for i in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[i : i + 10]), set()).add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    results = {}
    for doc_id, text in texts.items():
        words, matched_positions, matched_ids = (
            extract_normalized_words(text),
            set(),
            set(),
        )
        for size in ngram_sizes:
            for i in range(len(words) - size + 1):
                if (ngram := tuple(words[i : i + size])) in item_ids_by_ngram:
                    matched_positions.update(range(i, i + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        results[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(str(item_id) for item_id in matched_ids - {None}),
        )
    return results


def find_high_confidence_spans(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(digits):
        doubled = [
            2 * digit if i % 2 else digit for i, digit in enumerate(reversed(digits))
        ]
        return sum(number - 9 * (number > 9) for number in doubled) % 10 == 0

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def best_fit_decreasing(lengths, capacity):
    """Return the number of bins used by best-fit decreasing bin packing."""
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            remaining for remaining in remaining_capacities if remaining >= length
        ]
        if candidates:
            remaining_capacities[remaining_capacities.index(min(candidates))] -= length
        else:
            remaining_capacities.append(capacity - length)
    return len(remaining_capacities)
