"""The end-to-end medallion pipeline: topic to Bronze, Silver, Gold and the serving table."""

import logging
from functools import partial
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from ledgerwatch import schemas
from ledgerwatch.operators.serving import ServingLoader
from ledgerwatch.sources.files import BATCH_BYTES
from ledgerwatch.sources.tables import BatchTable, Lake
from ledgerwatch.sources.topics import Topic
from ledgerwatch.streaming.layers import (
    add_to_gold,
    ingest_available_messages,
    start_bronze,
    start_silver,
)
from ledgerwatch.streaming.runtime import (
    BATCH_SECONDS,
    await_termination,
    running,
    start,
)

log = logging.getLogger(__name__)

GOLD_SECONDS = 300


def rejected_events_table(lake: Lake) -> BatchTable:
    """Return the table of valid events that violate a serving table constraint, with rejection reasons."""
    return lake.batch_table("no_cargables", schemas.UNLOADABLE)


def run_gold_cycle(lake: Lake, serving: ServingLoader) -> None:
    """Load all Silver rows not committed by an earlier cycle into Gold and the serving table.

    They are processed as a single batch because an event's first occurrence can be in any of their files.
    """

    def process_batch(events_df: DataFrame, batch_id: int) -> None:
        add_to_gold(lake, "gold", events_df, batch_id)
        serving.load(
            events_df,
            set_aside=lambda rejected_df: rejected_events_table(lake).write(
                rejected_df, batch_id
            ),
        )

    writer = lake.silver.read_stream(batch_bytes=None).writeStream.foreachBatch(
        process_batch
    )
    await_termination(start(writer, lake, "gold", interval=None))


def run_medallion(
    topic: Topic,
    lake: Lake,
    serving: ServingLoader,
    *,
    batch_seconds: float = BATCH_SECONDS,
    gold_seconds: float = GOLD_SECONDS,
    batch_bytes: int = BATCH_BYTES,
    stop: Event | None = None,
    until_idle: bool = False,
) -> None:
    """Run the Bronze and Silver streams, with a Gold cycle every ``gold_seconds``.

    The job stops when ``stop`` is set or, with ``until_idle``, when the topic is drained,
    and then runs a final Gold cycle. A failed cycle is retried by the next one, while a
    failed stream terminates the job. A restarted job resumes from its checkpoints.

    Batches are capped at about ``batch_bytes``. This splits a backlog by file or partition rather than
    arrival order, so the entire backlog is ingested into Silver before any cycle deduplicates it.
    """
    stop = stop or Event()
    ingest_available_messages(topic, lake, batch_bytes)
    batch_args = (batch_seconds, batch_bytes)
    starters = [
        partial(start_bronze, topic, lake, *batch_args),
        partial(start_silver, lake, *batch_args),
    ]
    with running(starters, stop, until_idle):
        while not stop.wait(gold_seconds):
            try:
                run_gold_cycle(lake, serving)
            except StreamingQueryException:
                log.exception(
                    "the Gold cycle failed; the next one will take up its rows"
                )
    run_gold_cycle(lake, serving)
