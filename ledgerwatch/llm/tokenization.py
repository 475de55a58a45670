"""Exact tokenization that calls the tokenizer only once per distinct pre-token.

A BPE tokenizer first splits text into pre-tokens, roughly words, and encodes each independently.
This module splits whole batches at unambiguous pre-token boundaries and caches each piece's ids
for the lifetime of the Python worker. Boundaries that depend on Unicode tables are left to the
tokenizer, so the ids always match the library's output.
"""

import json
import os
import re
import string
from collections.abc import Iterator, Sequence
from itertools import islice, permutations
from pathlib import Path
from struct import pack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_CACHE_ENTRIES = 600_000
_MAX_CACHED_LENGTH = 32
_SLICE_BYTES = 2 * 2**20

_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
# The (normalizer, pre-tokenizer) configs that are safe to pre-split. Other tokenizers receive whole texts.
_BYTE_LEVEL_PIPELINE = (None, {**_BYTE_LEVEL, "use_regex": True})
_LOWERCASE_WORD_PIPELINE = (
    {
        "type": "Sequence",
        "normalizers": [{"type": "NFC"}, _COLLAPSE_WHITESPACE, {"type": "Lowercase"}],
    },
    {
        "type": "Sequence",
        "pretokenizers": [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
    },
)
# In both pipelines, a full match is exactly one pre-token and can be passed directly to the BPE model.
_LATIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies map non-printable Latin-1 bytes to characters starting at U+0100.
_UNPRINTABLE = {
    byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])
}

_CUT_BETWEEN, _CUT_BEFORE = 1, 2


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens for a batch: text ``i`` is ``distinct[index[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray


class Encoder:
    """A ``tokenizers`` or SentencePiece model with a bounded cache. Does not add special tokens."""

    def __init__(self, model: bytes, is_json: bool):
        self._cache: dict[str, bytes] = {}
        self._cut_flags = self._bpe = None
        if not is_json:
            self._library_ids = sentencepiece.SentencePieceProcessor(
                model_proto=model
            ).encode
            return
        # Spark already runs a worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._library_ids = lambda text: tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )[0].ids
        config = json.loads(model)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        added_tokens_unambiguous = not any(
            token["normalized"] or _LATIN_WORD.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
        pipeline = config["normalizer"], config["pre_tokenizer"]
        self._lowers_words = pipeline == _LOWERCASE_WORD_PIPELINE
        if added_tokens_unambiguous and pipeline in (
            _BYTE_LEVEL_PIPELINE,
            _LOWERCASE_WORD_PIPELINE,
        ):
            self._cut_flags = _cut_flags()
            self._bpe = tokenizer.model

    def cut(self, texts: pa.Array) -> PreTokens:
        """Split non-null texts into pre-tokens. Texts containing a literal special token are not split."""
        offsets, data = string_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cut_flags is not None and len(data):
            flags = self._cut_flags[data[:-1].astype(np.uint16) << 8 | data[1:]]
            is_boundary[1:-1] = flags & _CUT_BETWEEN
            is_boundary[:-2] |= flags >= _CUT_BEFORE
            for token in self._added_tokens:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pretokens = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        dict_encoded = pretokens.dictionary_encode()
        return PreTokens(
            dict_encoded.dictionary,
            dict_encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def encode(self, pretokens: pa.Array) -> list[bytes]:
        """Return the packed token ids of each pre-token, calling the tokenizer on a cache miss."""
        if len(self._cache) > _CACHE_ENTRIES:
            # Frequent pre-tokens tend to appear early, so keep the older half and evict the rest.
            self._cache = dict(islice(self._cache.items(), _CACHE_ENTRIES // 2))
        texts = pretokens.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._cache.get, texts))
        for i in [i for i, ids in enumerate(encoded) if ids is None]:
            ids = self._ids(texts[i])
            encoded[i] = pack(f"<{len(ids)}I", *ids)
            if len(texts[i]) <= _MAX_CACHED_LENGTH:
                self._cache[texts[i]] = encoded[i]
        return encoded

    def count(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token."""
        return (
            np.fromiter(map(len, self.encode(pretokens)), np.int64) // ID_TYPE.itemsize
        )

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        pretokens = self.cut(texts)
        offsets, data = string_buffers(
            pa.array(self.encode(pretokens.distinct), pa.large_binary()).take(
                pretokens.index
            )
        )
        return data.view(ID_TYPE), offsets[pretokens.bounds] // ID_TYPE.itemsize

    def _ids(self, pretoken: str) -> list[int]:
        if self._bpe is None or not _LATIN_WORD.fullmatch(pretoken):
            return self._library_ids(pretoken)
        word = pretoken.lstrip().lower() if self._lowers_words else pretoken
        return [
            token.id
            for token in self._bpe.tokenize(
                word.encode().decode("latin-1").translate(_UNPRINTABLE)
            )
        ]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``.json`` or ``.model`` vocabulary, so executors do not need a local copy of the file."""
    return spark.sparkContext.broadcast(
        {"model": Path(path).read_bytes(), "is_json": path.endswith(".json")}
    )


def get_worker_encoder(tokenizer: Broadcast) -> Encoder:
    """Get or create this worker's encoder. It is stored on the broadcast value so its cache outlives the task."""
    state = tokenizer.value
    if "encoder" not in state:
        state["encoder"] = Encoder(state["model"], state["is_json"])
    return state["encoder"]


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about 2 MB of ``text`` to bound memory usage."""
    for batch in filter(len, batches):
        offsets, _ = string_buffers(batch["text"])
        starts = np.unique(offsets[:-1] // _SLICE_BYTES, return_index=True)[1].tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and a zero-copy view of the bytes of a string or binary array."""
    if not len(values):
        return np.zeros(1, np.int64), np.empty(0, np.uint8)
    binary_array = values.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _cut_flags() -> np.ndarray:
    """Build a lookup table flagging byte pairs with a guaranteed pre-token boundary between or before them."""

    def to_byte_values(characters: str) -> Sequence[int]:
        return list(characters.encode("latin-1"))

    flags = np.zeros((256, 256), np.uint8)
    for left, right in permutations(
        [string.ascii_letters, string.digits, string.punctuation], 2
    ):
        flags[
            np.ix_(to_byte_values(left), to_byte_values(right + string.whitespace))
        ] = _CUT_BETWEEN
    # An apostrophe may begin a contraction.
    flags[ord("'"), to_byte_values(string.ascii_letters)] = 0
    # A space starts a pre-token unless more whitespace follows, so exclude the UTF-8 lead bytes of Unicode whitespace.
    flags[ord(" "), ord("!") :] = _CUT_BEFORE
    flags[ord(" "), to_byte_values("\xc2\xe1\xe2\xe3")] = 0
    return flags.ravel()
