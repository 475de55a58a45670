"""The transaction topic, backed by either Kafka or a directory of records."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ledgerwatch import schemas
from ledgerwatch.functions.times import processing_time, to_utc_sql
from ledgerwatch.sources.files import BATCH_BYTES, LakeTable

# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_PARTITION_ROW_INDEX_MASK = (1 << 33) - 1
# Approximate record size, needed because the Kafka source limits batches by record count.
_RECORD_BYTES = 300


class Topic(Protocol):
    """A message log that can be published to and consumed from the earliest offset."""

    def read(self) -> DataFrame:
        """Read the available records, with the columns of ``schemas.MESSAGES``."""

    def read_stream(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream existing and future records, reading about ``batch_bytes`` per micro-batch."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish one record per (key, value) row."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` are passed to Spark's Kafka connector, which must be on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        """Read the records that the brokers still retain."""
        return self._load(self.spark.read)

    def read_stream(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream the topic without failing on expired records; the offset audit detects those gaps."""
        return self._load(
            self.spark.readStream.option(
                "maxOffsetsPerTrigger", max(batch_bytes // _RECORD_BYTES, 1)
            )
        )

    def publish(self, messages_df: DataFrame) -> None:
        """Send the messages and wait for all in-sync replicas to acknowledge them."""
        defaults = {"topic": self.name, "kafka.acks": "all"}
        messages_df.select("key", "value").write.save(
            format="kafka", **self._options(defaults)
        )

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        return from_kafka(reader.load(format="kafka", **self._options(defaults)))

    def _options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """Topic records stored as Parquet files, for archiving or for running without a broker."""

    spark: SparkSession
    path: str

    @property
    def records(self) -> LakeTable:
        """The table that holds the records."""
        return LakeTable(self.spark, self.path, schemas.MESSAGES)

    def read(self) -> DataFrame:
        """Read the currently stored records."""
        return self.records.read()

    def read_stream(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream existing and newly appended records."""
        return self.records.read_stream(batch_bytes)

    def publish(self, messages_df: DataFrame) -> None:
        """Append the messages after the highest stored offset, with one topic partition per task."""
        first_offset = 0
        if self.records.exists():
            first_offset = self.read().agg(F.max("kafka_offset") + 1).first()[0] or 0
        partition_row_index = F.monotonically_increasing_id().bitwiseAND(
            _PARTITION_ROW_INDEX_MASK
        )
        self.records.append(
            messages_df.select(
                F.spark_partition_id().alias("kafka_partition"),
                (partition_row_index + first_offset).alias("kafka_offset"),
                processing_time().alias("kafka_timestamp"),
                F.col("value").alias("kafka_value"),
            )
        )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka connector to ``schemas.MESSAGES``."""
    return kafka_df.selectExpr(
        "partition AS kafka_partition",
        "offset AS kafka_offset",
        f"{to_utc_sql('timestamp')} AS kafka_timestamp",
        "make_valid_utf8(string(value)) AS kafka_value",
    )


def open_topic(spark: SparkSession, location: str) -> KafkaTopic | FolderTopic:
    """Open a topic from a ``kafka://host:port,host:port/name?option=value`` URL or a directory path."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderTopic(spark, location)
    name = url.path.strip("/")
    if not url.netloc or not name:
        raise ValueError("a Kafka topic is written as kafka://servers/name")
    return KafkaTopic(spark, url.netloc, name, dict(parse_qsl(url.query)))
