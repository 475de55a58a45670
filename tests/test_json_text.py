"""Tests that canonical JSON and timestamp formatting match Python's standard library byte for byte."""

import json
import math
import random
import struct
from datetime import datetime
from decimal import Decimal

from ledgerwatch import schemas
from ledgerwatch.functions.hashing import document_hash
from ledgerwatch.functions.json_text import json_cents, json_double, json_string
from ledgerwatch.functions.rules import cents
from ledgerwatch.functions.times import format_time, month_of, parse_time
from ledgerwatch.session import with_settings
from tests.support import evaluate_expression, compute_integrity_hash, sha256


def _generate_texts():
    rng = random.Random(1)
    alphabet = [chr(code) for code in range(0x90)] + list("ñ �口💳")
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(500)
    ]
    return [None, "", "\\u001F", "$1", "\r\n", *alphabet, *random_texts]


def test_json_string_uses_minimal_escaping(spark):
    texts = _generate_texts()
    serialized = evaluate_expression(spark, texts, schemas.TEXT, json_string("x"))
    assert serialized == [json.dumps(text, ensure_ascii=False) for text in texts]


def test_json_string_supports_ascii_only_escaping(spark):
    texts = _generate_texts()
    serialized = evaluate_expression(
        spark, texts, schemas.TEXT, json_string("x", ascii_only=True)
    )
    assert serialized == [json.dumps(text) for text in texts]


def test_json_double_uses_shortest_representation(spark):
    rng = random.Random(2)
    random_doubles = (struct.unpack("d", rng.randbytes(8))[0] for _ in range(2000))
    numbers = [
        *(
            None,
            0.0,
            -0.0,
            0.1 + 0.2,
            9999999999999998.0,
            2e-3,
            5e-324,
            2.82879384806159e17,
            2e23,
        ),
        *(
            float(f"{mantissa}e{exponent}")
            for mantissa in (1, -2.5, 9.99)
            for exponent in range(-8, 40)
        ),
        *(2.0**exponent for exponent in range(-40, 100)),
        *(round(10 ** rng.uniform(-2, 17), 2) for _ in range(3000)),
        *(10 ** rng.uniform(-6, 30) for _ in range(3000)),
        *filter(math.isfinite, random_doubles),
    ]
    assert evaluate_expression(
        spark, numbers, schemas.DOUBLE, json_double("x")
    ) == list(map(json.dumps, numbers))


def test_json_cents_preserves_precision(spark):
    expected = {
        "7.00": "7.0",
        "-7.50": "-7.5",
        "0.00": "0.0",
        "12000000.25": "12000000.25",
        "9999999999999999.99": "9999999999999999.99",
        "10000000000000000.00": "1e+16",
        "-250000000000000000.00": "-2.5e+17",
    }
    serialized = evaluate_expression(
        spark, map(Decimal, expected), schemas.REPORT_MONEY, json_cents("x")
    )
    assert serialized == list(expected.values())


def test_cents_rounds_from_shortest_representation(spark):
    rounded = evaluate_expression(
        spark, [1.005, 2.675, 0.004, 1e16], schemas.DOUBLE, cents("x")
    )
    assert rounded == [Decimal("1.01"), Decimal("2.68"), 0, None]


def test_parse_time_accepts_only_complete_iso_dates_and_timestamps(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2025-01-31 09:00:00": datetime(2025, 1, 31, 9),
        "2025-01-31T09:00:00.1234569999Z": datetime(2025, 1, 31, 9, 0, 0, 123456),
        "2025-01-31T23:30:00-03:30": datetime(2025, 2, 1, 3),
        "2025-01-01T00:00:00.5+00:30": datetime(2024, 12, 31, 23, 30, 0, 500000),
        "2025-01-01T00:00:00-00:30": datetime(2025, 1, 1, 0, 30),
    }
    invalid = [
        *(
            None,
            "",
            "2025",
            "2025-01",
            "2025-1-1",
            "2025-02-29",
            "31/01/2025",
            " 2025-01-31",
            "2025-01-31\n",
        ),
        *(
            "2025-01-31Z",
            "2025-01-31T09:00",
            "2025-01-31T24:00:00",
            "2025-01-31T09:00:60",
        ),
        *(
            "2025-01-31t09:00:00",
            "2025-01-31T09:00:00+0300",
            "2025-01-31T09:00:00.",
            "٢٠٢٥-01-31",
        ),
    ]
    parsed = evaluate_expression(
        spark, [*valid, *invalid], schemas.TEXT, parse_time("x")
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_timestamp_and_month_formatting_ignores_session_time_zone(spark):
    # This time zone skipped the last day of 1994.
    timestamps = [
        datetime(1994, 12, 31, 12),
        datetime(2025, 1, 31, 9, 0, 0, 120000),
        datetime(999, 1, 1),
    ]
    with with_settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        assert evaluate_expression(
            spark, timestamps, schemas.TIME, format_time("x")
        ) == [ts.isoformat() for ts in timestamps]
        assert evaluate_expression(spark, timestamps, schemas.TIME, month_of("x")) == [
            "1994-12",
            "2025-01",
            "0999-01",
        ]


def test_document_hash_ignores_only_formatting_and_top_level_hash_field(spark):
    document = {
        "b": [{"z": None, "a": "ñ💳\x7f"}, 2.5e16, True],
        "a": {"hash_integridad": 1},
    }
    expected = {
        json.dumps(document): compute_integrity_hash(document),
        json.dumps(
            {"hash_integridad": "x", **document}, indent=3, ensure_ascii=False
        ): compute_integrity_hash(document),
        '{"n":1.50,"m":[2,1E3]}': sha256('{"m": [2, 1E3], "n": 1.50}'),
        "[]": None,
        '{"cut": ': None,
        None: None,
    }
    assert evaluate_expression(
        spark, expected, schemas.TEXT, document_hash("x")
    ) == list(expected.values())
