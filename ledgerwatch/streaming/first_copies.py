"""Stateful event deduplication across micro-batches and restarts.

``dropDuplicates`` would keep an arbitrary duplicate and shuffle all rows for an ID to one task.
Instead, the state is a count per ID, partially aggregated before the shuffle. An ID is new if all
its counted occurrences are in the current batch, so the cost of a batch is independent of the
size of the stored tables.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerwatch.schemas import ARRIVAL_ORDER


@dataclass(frozen=True)
class EventMemory:
    """The event IDs seen by a stream, retained indefinitely or for at least ``hours``.

    A retention limit bounds the state, but a duplicate arriving after it may be treated as new.
    Retention uses arrival time, which producers do not control, and cannot be changed on restart.
    """

    hours: int | None = None

    def __post_init__(self) -> None:
        if self.hours is not None and self.hours < 1:
            raise ValueError(f"hours must be at least 1, not {self.hours}")

    def counted(
        self, events_df: DataFrame, is_eligible: Column | None = None
    ) -> DataStreamWriter:
        """Return a writer whose batches hold the events plus running counts for IDs with an eligible row."""
        flagged_df = events_df.withColumn(
            "eligible",
            F.lit(True) if is_eligible is None else is_eligible.eqNullSafe(True),
        )
        eligible_df = flagged_df.filter("eligible")
        group_keys = ["event_id"]
        if self.hours is not None:
            # Windows overlap by half, so duplicates within the retention period always share a window.
            retention = f"{self.hours} hours"
            timestamped_df = eligible_df.withColumn(
                "arrived", F.col("kafka_timestamp").cast("timestamp")
            )
            eligible_df = timestamped_df.withWatermark("arrived", retention)
            group_keys.append(F.window("arrived", f"{2 * self.hours} hours", retention))
        counts_df = (
            eligible_df.groupBy(*group_keys)
            .count()
            .selectExpr("event_id", "count AS copies_ever")
        )
        return flagged_df.unionByName(
            counts_df, allowMissingColumns=True
        ).writeStream.outputMode("update")

    def new_events(self, batch_df: DataFrame) -> DataFrame:
        """Return the first eligible occurrence of each new ID in a batch from :meth:`counted`.

        This is the earliest occurrence overall, provided that batches follow arrival order.
        """
        payload_cols = batch_df.drop(
            *ARRIVAL_ORDER, "event_id", "eligible", "copies_ever"
        ).columns
        eligible_record = F.when(
            F.col("eligible"), F.struct(*ARRIVAL_ORDER, *payload_cols)
        )
        count_in_batch = F.count("eligible") * (1 if self.hours is None else 2)
        return (
            batch_df.filter("eligible IS NOT FALSE")
            .groupBy("event_id")
            .agg(
                F.min(eligible_record).alias("first"),
                (F.zeroifnull(F.sum("copies_ever")) <= count_in_batch).alias("new"),
            )
            .filter("new")
            .select("event_id", "first.*")
        )


UNBOUNDED_STATE = EventMemory()
