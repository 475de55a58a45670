"""Shared helpers for starting, running and stopping streaming queries."""

import signal
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerwatch.session import SHUFFLE_PARTITIONS, is_local, with_settings
from ledgerwatch.sources.tables import Lake

# Every stream takes a trigger interval in seconds, or None to process
# all available data and then stop.
BATCH_SECONDS = 60

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Per-event or per-account state outgrows executor memory, so store it on disk with RocksDB.
CLUSTER_DEFAULTS = {
    f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local disk, Spark's default checkpoint file manager spawns several processes per file.
LOCAL_DEFAULTS = {
    f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    f"{_STREAMING_CONF_PREFIX}.checkpoint.fileChecksum.enabled": "false",
}

_query_start_lock = threading.Lock()


def start(
    writer: DataStreamWriter,
    lake: Lake,
    name: str,
    interval: float | None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints to the lake under ``name``.

    A query copies the session config at startup, so ``settings`` apply only to this query.
    So do the defaults above, which are used for any key that the session has not set.
    """
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{round(interval * 1000)} milliseconds")
    defaults = CLUSTER_DEFAULTS
    if is_local(lake.spark):
        defaults = {
            **LOCAL_DEFAULTS,
            SHUFFLE_PARTITIONS: str(lake.spark.sparkContext.defaultParallelism),
        }
    with _query_start_lock:
        unset_defaults = {
            key: value
            for key, value in defaults.items()
            if lake.spark.conf.get(key, None) is None
        }
        with with_settings(lake.spark, {**unset_defaults, **(settings or {})}):
            return writer.start(checkpointLocation=lake.progress(name))


def await_termination(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to terminate, propagating any failure."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def running(
    starters: Sequence[Callable[[], StreamingQuery]],
    stop: threading.Event,
    until_idle: bool = False,
) -> Iterator[None]:
    """Run streaming queries for the duration of a block, then stop them and propagate any failure.

    Sets ``stop`` as soon as any query terminates or, with ``until_idle``, once each query in turn
    has processed all available input.
    """
    queries = []
    with ThreadPoolExecutor(len(starters) + 1) as pool, ExitStack() as cleanup:
        for starter in starters:
            queries.append(starter())
            cleanup.callback(queries[-1].stop)
        futures = [pool.submit(query.awaitTermination) for query in queries]
        if until_idle:
            futures.append(pool.submit(_drain, queries))
        for future in futures:
            future.add_done_callback(lambda _: stop.set())
        yield
    for future in futures:
        future.result()


@contextmanager
def stop_on_signals() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM, so that a job can shut down gracefully."""
    stop = threading.Event()
    with ExitStack() as cleanup:
        if threading.current_thread() is threading.main_thread():
            for signum in (signal.SIGINT, signal.SIGTERM):
                cleanup.callback(
                    signal.signal, signum, signal.signal(signum, lambda *_: stop.set())
                )
        yield stop


def _drain(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        query.processAllAvailable()
