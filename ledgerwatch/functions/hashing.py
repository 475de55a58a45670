"""Integrity hashes for events and report documents."""

import hashlib
import json
import re
import secrets
from collections.abc import Iterator
from typing import NoReturn

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.functions.json_text import json_object, json_string
from ledgerwatch.schemas import TEXT

# Cheap integrity check for listings: the trimmed hash must have the length of a SHA-256 hex digest.
HASH_LENGTH_CHECK_SQL = "length(rtrim(hash_integridad)) = 64"

# Matches a bracket or a whole string literal, so brackets inside strings are ignored.
_JSON_STRUCTURE_PATTERN = re.compile(r'[\[\]{}]|"[^"\\]*(?:\\.[^"\\]*)*"?', re.DOTALL)


def event_fields(amount_json: Column) -> dict[str, Column]:
    """Return an event's seven hashed fields as JSON text. Expects the formatted timestamp in ``ts_texto``."""
    string_cols = ("event_id", "cliente_id", "cuenta_id", "moneda", "estado")
    json_fields = {name: json_string(name) for name in string_cols}
    return {**json_fields, "monto": amount_json, "timestamp": json_string("ts_texto")}


def event_hash(amount_json: Column) -> Column:
    """Return the SHA-256 of an event's canonical JSON, given its amount as JSON text."""
    return F.sha2(json_object(**event_fields(amount_json)), 256)


def document_hash(document: Column | str) -> Column:
    """Return the SHA-256 of a stored report's canonical form, or null if it is not a JSON object.

    A tampered document can have any schema, and its numbers must be hashed exactly as
    written. No built-in function preserves both, so this step uses a pandas UDF.
    """
    # Marked non-deterministic only to stop Spark from duplicating the UDF call in filters.
    return F.pandas_udf(_hash_documents, TEXT).asNondeterministic()(document)


class _CanonicalJsonHasher:
    """Hashes documents, canonicalizing them with only the C-accelerated JSON decoder and encoder.

    Numbers round-trip as strings wrapped in a sentinel, which preserves their original formatting.
    The sentinel is random to avoid collisions with document content.
    """

    def __init__(self):
        self._mark = secrets.token_hex(8)
        wrap_number = f"{self._mark}<{{}}>{self._mark}".format
        self._read = json.JSONDecoder(
            parse_int=wrap_number,
            parse_float=wrap_number,
            parse_constant=_reject_json_constant,
        ).decode
        self._write = json.JSONEncoder(sort_keys=True, check_circular=False).encode

    def seal(self, text: str) -> str | None:
        """Return the canonical SHA-256 hex digest of a JSON object of any depth, or None for other input."""
        if not text.lstrip().startswith("{"):
            return None
        try:
            try:
                canonical = self._canonical(text, is_document=True)
            except RecursionError:
                canonical = "".join(self._canonical_by_levels(text))
        except ValueError:
            return None
        return hashlib.sha256(canonical.encode()).hexdigest()

    def _canonical(self, text: str, is_document: bool) -> str:
        value = self._read(text)
        if is_document and isinstance(value, dict):
            value.pop("hash_integridad", None)
        return (
            self._write(value)
            .replace(f'"{self._mark}<', "")
            .replace(f'>{self._mark}"', "")
        )

    def _canonical_by_levels(self, text: str) -> Iterator[str]:
        """Canonicalize iteratively, serializing each array or object with placeholders for nested ones."""
        fragments, stack, offset = [], [[]], 0
        for token in _JSON_STRUCTURE_PATTERN.finditer(text):
            if token[0] in ("[", "{"):
                stack[-1].append(text[offset : token.start()])
                stack.append([])
                offset = token.start()
            elif token[0] in ("]", "}") and len(stack) > 1:
                flat_json = "".join(stack.pop()) + text[offset : token.end()]
                stack[-1].append(f'["{self._mark}:{len(fragments)}"]')
                fragments.append(
                    self._canonical(flat_json, is_document=len(stack) == 1)
                )
                offset = token.end()
        if len(stack) > 1:
            raise ValueError("a bracket is never closed")
        pending = [
            self._canonical("".join(stack[0]) + text[offset:], is_document=False)
        ]
        while pending:
            parts = re.split(rf'\["{self._mark}:(\d+)"\]', pending.pop())
            parts[1::2] = [fragments[int(index)] for index in parts[1::2]]
            yield parts[0]
            pending += reversed(parts[1:])


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


def _hash_documents(documents: pd.Series) -> pd.Series:
    return documents.map(_CanonicalJsonHasher().seal, na_action="ignore")
