"""Detection, masking and pseudonymization of personal data (PII)."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_HMAC_BLOCK_BYTES = 64


def first_matching_word(text_col: str, keywords: Sequence[str]) -> Column:
    """Return the first of ``keywords`` contained in the lowercased ``text_col``, or null if none match."""
    when_clauses = " ".join(
        f"WHEN contains(lower({text_col}), '{keyword}') THEN '{keyword}'"
        for keyword in keywords
    )
    return F.expr(f"CASE {when_clauses} END")


def mask(text: Column | str) -> Column:
    """Replace uppercase letters with ``X``, other letters with ``x`` and digits with ``n``, in any script.

    Spark's built-in ``mask`` leaves caseless letters, such as Chinese characters, unmasked.
    """
    masked = F.regexp_replace(text, r"[\p{L}&&\P{Lu}]", "x")
    masked = F.regexp_replace(masked, r"\p{Lu}", "X")
    return F.regexp_replace(masked, r"\p{Nd}", "n")


def hmac_pads(secret: str) -> tuple[bytes, bytes]:
    """Derive the inner and outer padded keys for HMAC-SHA-256 (RFC 2104)."""
    key = secret.encode()
    if len(key) > _HMAC_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_HMAC_BLOCK_BYTES, b"\0")
    return bytes(byte ^ 0x36 for byte in key), bytes(byte ^ 0x5C for byte in key)


def hmac_sha256(text: Column, inner_pad: Column, outer_pad: Column) -> Column:
    """Return the hex HMAC-SHA-256 of ``text`` using the pads from :func:`hmac_pads`. Nulls are preserved."""
    inner_digest = F.sha2(F.concat(inner_pad, text.cast("binary")), 256)
    return F.sha2(F.concat(outer_pad, F.unhex(inner_digest)), 256)
