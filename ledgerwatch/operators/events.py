"""Encoding, decoding and hash verification of Kafka event messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.functions.hashing import event_fields, event_hash
from ledgerwatch.functions.json_fields import with_parsed_object
from ledgerwatch.functions.json_text import json_double, json_members
from ledgerwatch.functions.times import format_time, parse_time

_WIRE_FIELDS = """
    event_id string, cliente_id string, cuenta_id string, monto double,
    moneda string, estado string, timestamp string, hash_evento string
"""
_DECODED_COLUMNS = [
    name for name in schemas.BRONZE.names if name not in schemas.MESSAGES.names
]


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize source events into Kafka messages (key, value) that include their content hash.

    The amount is hashed as the double that a consumer will decode. Keying by event
    rather than by account prevents a high-volume account from skewing a topic partition.
    """
    formatted = events.withColumns(
        {"monto": F.col("monto").cast("double"), "ts_texto": format_time("ts")}
    )
    members = json_members(**event_fields(json_double("monto")))
    return formatted.select("event_id", members.alias("members")).selectExpr(
        "event_id AS key",
        """concat('{', members, ', "hash_evento": "', sha2(concat('{', members, '}'), 256), '"}')
           AS value""",
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse kafka_value into the eight event columns; all are null unless it is a single JSON object."""
    parsed = with_parsed_object(messages, "kafka_value", _WIRE_FIELDS, "event")
    overrides = {
        "monto": "IF(abs(event.monto) < double('inf'), event.monto, NULL)",
        "ts_texto": "event.timestamp",
    }
    fields = [
        f"{overrides.get(name, f'event.{name}')} AS {name}" for name in _DECODED_COLUMNS
    ]
    return parsed.selectExpr(*messages.columns, *fields)


def with_event_time(decoded: DataFrame) -> DataFrame:
    """Add ts, the event time in UTC, or null if the timestamp cannot be parsed."""
    return decoded.withColumn("ts", parse_time("ts_texto"))


def is_blank() -> Column:
    """Return a predicate that is true when every decoded event field is null."""
    return F.expr(" AND ".join(f"{name} IS NULL" for name in _DECODED_COLUMNS))


def recomputed_hash() -> Column:
    """Return the hash of a decoded message's fields, exactly as they were sent."""
    return event_hash(json_double("monto"))


def verify_hashes(decoded: DataFrame) -> DataFrame:
    """Check each message's embedded hash against the hash recomputed from its content."""
    status = (
        F.when(is_blank(), "VACIO")
        .when(F.isnull("hash_evento"), "SIN_HASH")
        .when(F.col("hash_evento") == F.col("recomputed"), "VALIDO")
        .otherwise("ALTERADO")
    )
    checked = decoded.withColumn("recomputed", recomputed_hash()).withColumn(
        "resultado", status
    )
    mismatched_hash = F.when(F.col("resultado") == "ALTERADO", F.col("recomputed"))
    return checked.select(
        *schemas.RECORD_KEY,
        "event_id",
        "resultado",
        mismatched_hash.alias("hash_calculado"),
    )
