"""Sealing, publishing and decoding events. The broken messages are made up for the tests."""

import json
from collections import Counter
from datetime import datetime

import pytest

from ledgerwatch import schemas
from ledgerwatch.operators.events import decode_messages, verify_hashes
from ledgerwatch.operators.silver import verify_strictly
from ledgerwatch.plans.lakehouse import event_seal_publish
from ledgerwatch.session import with_settings
from ledgerwatch.sources.dataset import Dataset
from ledgerwatch.sources.topics import FolderTopic, KafkaTopic, from_kafka, open_topic
from tests.support import (
    event,
    create_df,
    compute_event_hash,
    messages,
    get_query_plan,
    collect_rows,
    read_stored_rows,
)


def _decode_values(spark, *values):
    return decode_messages(
        create_df(spark, messages(*values), schemas.MESSAGES)
    ).orderBy("kafka_offset")


def test_decode_requires_single_well_formed_json_object(spark):
    text = '{"event_id": "e1"}'
    valid = [
        text,
        f" \n{text}\r\n",
        '{"x": {"y": "}"}, "event_id": "e1"}',
        '{"event_id": "\\u00651"}',
    ]
    invalid = [
        *(
            text[:-1],
            text + "}",
            text + "]",
            text + " x",
            text + text,
            f"{text},{text}",
            f"[{text}]",
        ),
        *(
            text + ', "value": 1',
            text.replace('"', "'"),
            text.replace("}", ",}"),
            json.dumps(text),
        ),
        *('{"event_id": "e1", "monto": NaN}', '{"event_id": "e1", "monto": 01}'),
        *('{"event_id": "e1", "x": "}', '{"event_id": "e1", "monto": "7", "x": }'),
    ]
    ids = [row.event_id for row in _decode_values(spark, *valid, *invalid).collect()]
    assert dict(zip(valid + invalid, ids)) == dict.fromkeys(
        valid, "e1"
    ) | dict.fromkeys(invalid)


def test_type_mismatch_does_not_affect_other_fields(spark):
    amounts = [
        '"7"',
        '"NaN"',
        '""',
        "true",
        "[1, [2]]",
        '{"estado": "x"}',
        "1e999",
        "null",
    ]
    payloads = [
        f'{{"event_id": 12, "monto": {amount}, "cuenta_id": [true], "estado": "ok"}}'
        for amount in amounts
    ]
    decoded = (
        _decode_values(spark, *payloads)
        .select("event_id", "monto", "cuenta_id", "estado")
        .collect()
    )
    assert decoded == [("12", None, "[true]", "ok")] * len(amounts)


def test_filters_do_not_duplicate_parsing_or_hashing(spark, odd_dir):
    df = verify_strictly(decode_messages(Dataset(spark, odd_dir).messages))
    base_plan = get_query_plan(df)
    filtered_plan = get_query_plan(df.filter("motivos IS NULL AND monto > 5"))
    for expensive_call in ("from_json(", "sha2("):
        assert (
            0 < filtered_plan.count(expensive_call) == base_plan.count(expensive_call)
        )


def test_hash_depends_on_values_not_json_formatting(spark):
    original = event("ñ\x1f", monto=1500.0, cuenta_id=None)
    reformatted = {"extra": [1], **dict(reversed(original.items())), "monto": 1500}
    del reformatted["cuenta_id"]
    tampered = {**original, "monto": 1500.01}
    upper_hash, no_hash = (
        {**original, "hash_evento": digest}
        for digest in (original["hash_evento"].upper(), None)
    )
    df = verify_hashes(
        _decode_values(
            spark,
            original,
            json.dumps(reformatted, indent=1),
            tampered,
            upper_hash,
            no_hash,
            "{}",
        )
    )
    assert df.select("resultado", "hash_calculado").collect() == [
        ("VALIDO", None),
        ("VALIDO", None),
        ("ALTERADO", compute_event_hash(tampered)),
        ("ALTERADO", original["hash_evento"]),
        ("SIN_HASH", None),
        ("VACIO", None),
    ]


@pytest.mark.parametrize("dataset", ["data_dir", "odd_dir", "empty_dir"])
def test_published_messages_decode_to_source_rows(request, spark, dataset):
    folder = request.getfixturevalue(dataset)
    expected = []
    for row in read_stored_rows(folder, "eventos_origen"):
        row["timestamp"] = row.pop("ts").isoformat()
        row["monto"] = None if row["monto"] is None else float(row["monto"])
        expected.append({**row, "hash_evento": compute_event_hash(row)})
    published = collect_rows(event_seal_publish(spark, folder))
    decoded = [json.loads(row["mensaje"]) for row in published]
    assert Counter(frozenset(record.items()) for record in decoded) == Counter(
        frozenset(record.items()) for record in expected
    )
    for row, message in zip(published, decoded):
        assert "\n" not in row["mensaje"]
        assert (row["event_id"], row["hash_evento"]) == (
            message["event_id"],
            message["hash_evento"],
        )


def test_republishing_does_not_reuse_offsets(spark, odd_dir, tmp_path):
    destination = str(tmp_path / "topic")
    message_count = event_seal_publish(spark, odd_dir, destination).count()
    event_seal_publish(spark, odd_dir, destination)
    assert (
        FolderTopic(spark, destination)
        .read()
        .select(*schemas.RECORD_KEY)
        .distinct()
        .count()
        == 2 * message_count
    )


def test_open_topic_resolves_uri_to_kafka_or_folder_topic(spark):
    topic = open_topic(
        spark, "kafka://a.test:9092,b.test:9092/payments?maxOffsetsPerTrigger=5"
    )
    assert topic == KafkaTopic(
        spark, "a.test:9092,b.test:9092", "payments", {"maxOffsetsPerTrigger": "5"}
    )
    assert open_topic(spark, "hdfs://archive/topic") == FolderTopic(
        spark, "hdfs://archive/topic"
    )
    with pytest.raises(ValueError, match="kafka://servers/name"):
        open_topic(spark, "kafka://a.test:9092")


def test_from_kafka_converts_timestamp_to_utc_and_decodes_value(spark):
    # DST ended in this time zone at 03:00 UTC, so the record falls in the repeated hour.
    with with_settings(spark, {"spark.sql.session.timeZone": "America/Santiago"}):
        kafka_df = spark.sql("""
            SELECT 3 AS partition, 9L AS offset, TIMESTAMP '2025-04-06 03:30:00Z' AS timestamp,
                   X'7BFF' AS value
        """)
        assert from_kafka(kafka_df).collect() == [
            (3, 9, datetime(2025, 4, 6, 3, 30), "{�")
        ]
        assert (
            from_kafka(kafka_df).schema.simpleString()
            == schemas.MESSAGES.simpleString()
        )
