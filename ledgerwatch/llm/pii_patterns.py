"""Regex-based PII detection: certain spans from strict patterns and candidate spans from looser ones.

Every search runs in linear time, even on long runs of letters or digits.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN_KINDS, "national_id", "iban", "secret", "address", "person")

_CAPITALISED_WORD_PATTERN = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}"
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_OBFUSCATED_DOMAIN_PATTERN = re.compile(
    r"[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]{1,63}){1,5}"
)
_IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")
# Characters of context searched on each side of a digit. Digits whose contexts touch form one cluster.
_DIGIT_CONTEXT_CHARS = 200
_DIGIT_CLUSTER_PATTERN = re.compile(
    rf"[0-9](?:[^0-9]{{0,{2 * _DIGIT_CONTEXT_CHARS}}}[0-9]+)*"
)

_CANDIDATE_PATTERNS = {
    "ip": r"(?<![\w:])(?:[0-9a-fA-F]{1,4}::?){2,7}[0-9a-fA-F]{1,4}(?![\w:])",
    "card": r"(?<![\w+.-])[0-9]{4}(?:[ -]?[0-9]{3,6}){2,4}(?![\w-])",
    "phone": r"(?<![\w.+-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])(?:[0-9]{2,4}[ .-]){1,3}[0-9]{2,4}(?![\w-])",
    "national_id": r"(?<![\w.-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{1,2}(?:\.?[0-9]{3}){2}-[0-9kK])(?![\w-])",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
    "secret": rf"(?<![\w-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{{20,{_DIGIT_CONTEXT_CHARS}}}(?![\w-])",
    "address": rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,3}}\b",
}
_COMPILED_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern)) for kind, pattern in _CANDIDATE_PATTERNS.items()
]
_NAME_PATTERN = re.compile(
    rf"{_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN}){{1,3}}\b"
)
# Capitalised words, such as greetings and titles, that can precede a name but are not part of it.
_NAME_PREFIX_PATTERN = re.compile(
    r"(?:(?:Dear|Contact|Call|Ask|Hello|Hi|Thanks|Mrs?|Ms|Dr|Herr|Frau|Monsieur|Madame|Señora?) )*"
)


class Span(NamedTuple):
    """A text span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_certain_spans(text: str) -> list[Span]:
    """Find emails, IPv4 addresses, Luhn-valid card numbers and international phone numbers.

    Matches of each kind are leftmost and non-overlapping. Matches that fail validation are dropped.
    """
    spans = list(_find_emails(text, _DOMAIN_PATTERN, ""))
    if _has_digit(text):
        spans += [
            Span("ip", *match.span())
            for match in _IP_PATTERN.finditer(text)
            if _has_valid_octets(match[0])
        ]
        spans += [
            Span("card", *match.span())
            for match in _CARD_PATTERN.finditer(text)
            if _is_card(extract_digits(match[0]))
        ]
        spans += [
            Span("phone", *match.span())
            for match in _PHONE_PATTERN.finditer(text)
            if _is_phone(extract_digits(match[0]))
        ]
    return spans


def find_candidate_spans(text: str) -> list[Span]:
    """Find unvalidated spans that match a loose PII pattern. Spans may overlap."""
    spans = (
        list(_find_emails(text, _OBFUSCATED_DOMAIN_PATTERN, " "))
        if "[at]" in text or "(at)" in text
        else []
    )
    for cluster in _DIGIT_CLUSTER_PATTERN.finditer(text) if _has_digit(text) else ():
        bounds = (
            max(cluster.start() - _DIGIT_CONTEXT_CHARS, 0),
            cluster.end() + _DIGIT_CONTEXT_CHARS,
        )
        spans += [
            Span(kind, *match.span())
            for kind, pattern in _COMPILED_CANDIDATE_PATTERNS
            for match in pattern.finditer(text, *bounds)
        ]
    for match in _NAME_PATTERN.finditer(text):
        if not text[match.start() - 1 : match.start()].isalnum():
            spans.append(
                Span(
                    "person",
                    _NAME_PREFIX_PATTERN.match(text, *match.span()).end(),
                    match.end(),
                )
            )
    return spans


def extract_digits(value: str) -> str:
    """Return only the ASCII digits of ``value``."""
    return _NON_DIGIT_PATTERN.sub("", value)


def passes_luhn(digits: str) -> bool:
    """Return whether a card number passes the Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(
    text: str, domain_pattern: re.Pattern, separator: str
) -> Iterator[Span]:
    """Yield email spans by matching each domain and extending left, as matching local parts first is quadratic."""
    scan_start = 0
    for match in domain_pattern.finditer(text):
        prefix = text[scan_start : match.start()].removesuffix(separator)
        local_part_offset = len(prefix.rstrip(_LOCAL_PART_CHARS))
        if local_part_offset < len(prefix):
            yield Span("email", scan_start + local_part_offset, match.end())
            scan_start = match.end()
        else:
            scan_start = match.start() + 1


def _has_digit(text: str) -> bool:
    return any(digit in text for digit in string.digits)


def _has_valid_octets(address: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(digits: str) -> bool:
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(digits: str) -> bool:
    return 10 <= len(digits) <= 15
