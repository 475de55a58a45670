"""Weak-supervision labeling functions that vote on whether a span is PII by pattern, gazetteer or context."""

import ipaddress
import re
from itertools import cycle
from typing import NamedTuple

from ledgerwatch.llm.pii_patterns import KINDS, Span, extract_digits, passes_luhn

PERSONAL, ABSTAIN, HARMLESS = 1, 0, -1

_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 3
_WORD_PATTERN = re.compile(r"[^\W\d_]+")


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Standard format for each PII kind.
_STANDARD_FORMAT_PATTERNS = {
    "email": re.compile(r".+(?:\.|dot[\])] ?)[A-Za-z]{2,}"),
    "ip": re.compile(r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}|[0-9a-fA-F]{4}:.*"),
    "card": re.compile(
        r"[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
    ),
    "phone": re.compile(
        r"\+.*|(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[1-9](?:[ .][0-9]{2}){4}"
    ),
    "national_id": re.compile(
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{1,2}(?:\.[0-9]{3}){2}-."
    ),
    "iban": re.compile(r"[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4})+(?: [0-9]{1,3})?"),
    "secret": re.compile(r"(?:AKIA|gh[pousr]_|sk[-_]|xox[abp]-|AIza).*"),
}
# Common false positives: dates, times, sequences of years and numbers with thousands separators.
_NON_PII_PATTERN = re.compile(
    r"(?:19|20)[0-9]{2}[.-][01][0-9][.-][0-3][0-9].*|[0-3][0-9][.-][0-3][0-9][.-](?:19|20)[0-9]{2}"
    r"|[0-9]{1,2}(?::[0-9]{2}){2}|(?:(?:19|20)[0-9]{2}[ -]?)+|[0-9]{1,3}(?:[ .]000)+"
)

# Gazetteers: common names and street words in English, French, German and Spanish.
_GIVEN_NAMES = _word_set("""
    james john robert michael william david richard thomas daniel paul mark peter mary patricia
    jennifer linda elizabeth susan sarah emily emma jane alice jean pierre michel françois marie
    sophie camille claire hans klaus stefan andreas anna julia monika josé juan carlos luis pedro
    diego maría maria ana carmen laura lucía
    """)
_FAMILY_NAMES = _word_set("""
    smith johnson williams brown jones miller davis wilson taylor anderson martin bernard dubois
    durand dupont moreau müller schmidt schneider fischer weber meyer garcía garcia gonzález
    rodríguez fernández lópez martínez pérez muñoz
    """)
_STREET_WORDS = _word_set(
    "street st avenue ave road rd lane drive boulevard way rue straße strasse calle avenida"
)
_MAIL_PROVIDERS = _word_set("gmail yahoo outlook hotmail icloud proton gmx")
_CARD_ISSUER_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
# Words in the names of organisations, places and works.
_NON_PERSON_WORDS = _word_set("""
    license licence public general university institute foundation company inc ltd bank republic
    united states new north south east west city street avenue road software version
    """)

# Preceding keywords that indicate each PII kind, and those that indicate a non-PII number or code.
_CONTEXT_KEYWORDS = {
    "email": _word_set("email mail contact write courriel correo"),
    "ip": _word_set("ip address host server client login"),
    "card": _word_set(
        "card visa mastercard amex credit debit carte karte kreditkarte tarjeta"
    ),
    "phone": _word_set(
        "phone tel telephone call mobile cell fax téléphone telefon teléfono"
    ),
    "national_id": _word_set("ssn security rut taxpayer passport dni"),
    "iban": _word_set("iban account transfer compte konto cuenta"),
    "secret": _word_set("token secret key apikey password passwd bearer credential"),
    "address": _word_set("address lives ship deliver adresse dirección"),
    "person": _word_set(
        "mr mrs ms dr prof dear name signed herr frau monsieur madame señor señora"
    ),
}
_NON_PII_KEYWORDS = _word_set(
    "version release build order invoice isbn serial tracking sku commit sha checksum hash page"
)


class Mention(NamedTuple):
    """A span's text and preceding context, used as input to the labeling functions."""

    kind: str
    value: str
    words: list[str]
    before: str
    words_before: list[str]

    @classmethod
    def at(cls, text: str, span: Span) -> "Mention":
        value = text[span.start : span.end]
        left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
        words_before = _WORD_PATTERN.findall(left_context.lower())[-_CONTEXT_WORDS:]
        return cls(
            span.kind,
            value,
            _WORD_PATTERN.findall(value.lower()),
            left_context,
            words_before,
        )


def standard_form(mention: Mention) -> int:
    pattern = _STANDARD_FORMAT_PATTERNS.get(mention.kind)
    return (
        PERSONAL
        if pattern
        and pattern.fullmatch(mention.value)
        and harmless_form(mention) == ABSTAIN
        else ABSTAIN
    )


def harmless_form(mention: Mention) -> int:
    is_placeholder = len(set(filter(str.isalnum, mention.value))) == 1
    return (
        HARMLESS
        if is_placeholder or _NON_PII_PATTERN.fullmatch(mention.value)
        else ABSTAIN
    )


def check_digits(mention: Mention) -> int:
    kind, value = mention.kind, mention.value
    if kind == "card":
        is_valid = len(extract_digits(value)) >= 13 and passes_luhn(
            extract_digits(value)
        )
    elif kind == "iban":
        iban = value.replace(" ", "")
        is_valid = (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    elif kind == "national_id" and value[-2] == "-":
        total = sum(
            int(digit) * factor
            for digit, factor in zip(
                extract_digits(value[:-2])[::-1], cycle(range(2, 8))
            )
        )
        is_valid = "0123456789K"[-total % 11] == value[-1].upper()
    else:
        return ABSTAIN
    return PERSONAL if is_valid else HARMLESS


def public_address(mention: Mention) -> int:
    if mention.kind != "ip":
        return ABSTAIN
    try:
        return PERSONAL if ipaddress.ip_address(mention.value).is_global else ABSTAIN
    except ValueError:
        return HARMLESS


def known_given_name(mention: Mention) -> int:
    return _vote_on_person_name(mention, _GIVEN_NAMES)


def known_family_name(mention: Mention) -> int:
    return _vote_on_person_name(mention, _FAMILY_NAMES)


def known_issuer_or_place(mention: Mention) -> int:
    gazetteer = {"email": _MAIL_PROVIDERS, "address": _STREET_WORDS}.get(
        mention.kind, frozenset()
    )
    has_issuer_prefix = (
        mention.kind == "card"
        and len(extract_digits(mention.value)) >= 15
        and mention.value.startswith(_CARD_ISSUER_PREFIXES)
    )
    return (
        PERSONAL
        if has_issuer_prefix or gazetteer.intersection(mention.words)
        else ABSTAIN
    )


def impersonal_name(mention: Mention) -> int:
    return (
        HARMLESS
        if mention.kind == "person" and _NON_PERSON_WORDS.intersection(mention.words)
        else ABSTAIN
    )


def announced(mention: Mention) -> int:
    return (
        PERSONAL
        if _CONTEXT_KEYWORDS[mention.kind].intersection(mention.words_before)
        else ABSTAIN
    )


def announced_as_harmless(mention: Mention) -> int:
    is_code = mention.kind not in ("person", "address", "email")
    return (
        HARMLESS
        if is_code and _NON_PII_KEYWORDS.intersection(mention.words_before[-2:])
        else ABSTAIN
    )


def _vote_on_person_name(mention: Mention, gazetteer: frozenset[str]) -> int:
    """Vote PERSONAL if a person or email mention contains a name from the gazetteer.

    Abstains on institutions and streets, which are often named after people.
    """
    may_be_person = (
        mention.kind in ("person", "email") and impersonal_name(mention) == ABSTAIN
    )
    return (
        PERSONAL if may_be_person and gazetteer.intersection(mention.words) else ABSTAIN
    )


LABELERS = (
    standard_form,
    harmless_form,
    check_digits,
    public_address,
    known_given_name,
    known_family_name,
    known_issuer_or_place,
    impersonal_name,
    announced,
    announced_as_harmless,
)
FEATURE_COUNT = len(LABELERS) + len(KINDS) + 4


def extract_span_features(text: str, span: Span) -> tuple[int, ...]:
    """Return a span's feature vector: labeler votes, one-hot encoded kind, then classifier-only features."""
    mention = Mention.at(text, span)
    votes = [labeler(mention) for labeler in LABELERS]
    left_context = mention.before.rstrip(" ")
    extra_features = (
        votes.count(PERSONAL) <= votes.count(HARMLESS),
        left_context.endswith(("=", ":", '"', "'")),
        not left_context or left_context.endswith((".", "!", "?", "\n")),
        mention.value.isalnum(),
    )
    return (
        *votes,
        *(int(span.kind == kind) for kind in KINDS),
        *map(int, extra_features),
    )
