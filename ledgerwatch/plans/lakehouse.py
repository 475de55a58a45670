"""Medallion pipeline jobs: source events to the topic, Bronze, Silver, Gold and the serving table."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.concurrency import run_concurrently
from ledgerwatch.functions.times import month_of, processing_time, time_literal
from ledgerwatch.operators import gold, silver
from ledgerwatch.operators.dedup import deduplicate_events
from ledgerwatch.operators.events import decode_messages, recomputed_hash, encode_events
from ledgerwatch.operators.serving import ServingLoader
from ledgerwatch.sources.dataset import DataDir, Dataset, open_lake
from ledgerwatch.sources.files import BATCH_BYTES
from ledgerwatch.sources.layer_table import TARGET_FILE_BYTES
from ledgerwatch.sources.tables import Lake
from ledgerwatch.sources.topics import FolderTopic, open_topic
from ledgerwatch.sources.workspace import materialize, new_scratch_path, small_frame
from ledgerwatch.streaming import layers
from ledgerwatch.streaming.medallion import GOLD_SECONDS, run_medallion
from ledgerwatch.streaming.replay import split_by_time
from ledgerwatch.streaming.runtime import await_termination


def event_seal_publish(
    spark: SparkSession, data_dir: DataDir, destination: str | None = None
) -> DataFrame:
    """Hash and publish every source event, then read the topic back as a consumer would.

    ``destination`` is ``kafka://servers/topic`` or a folder, and defaults to a new scratch folder.
    """
    topic = open_topic(spark, destination or new_scratch_path(spark, "topico"))
    topic.publish(encode_events(Dataset(spark, data_dir).source_events))
    return decode_messages(topic.read()).selectExpr(
        "event_id", "hash_evento", "kafka_value AS mensaje"
    )


def bronze_ingest_stream(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Stream the topic into Bronze, retaining every record to avoid data loss.

    Each row holds the raw payload and its decoded fields. If the payload is not a single JSON
    object, all decoded fields are null. A non-numeric amount only nulls the amount.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    await_termination(layers.start_bronze(data.topic, lake, interval=None))
    return lake.bronze.read()


def silver_validate_stream(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Stream the topic through Bronze into Silver, which holds valid, typed events.

    Codes must match exactly. Duplicates are kept, hashes are not verified, and unparseable
    timestamps become null. See ``silver_verified`` for strict validation.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    layers.ingest_available_messages(data.topic, lake)
    return lake.silver.read()


def gold_monthly_rebuild(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Bring Silver up to date and overwrite Gold with its totals by month, status and currency.

    Use this full refresh to repair Gold or change its schema. Events without a valid timestamp are
    grouped under a null month, so the counts always reconcile with Silver's row count.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    layers.ingest_available_messages(data.topic, lake)
    totals = gold.compute_monthly_totals(lake.silver.read())
    lake.gold.overwrite(totals.withColumn("generado_en", processing_time()))
    return lake.gold.read()


def silver_quarantine(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Split all messages into valid and quarantined rows, and return the quarantined rows.

    Writes ``silver_valido`` and ``cuarentena``. Quarantined rows keep their raw payload so errors
    can be reported to the producer; ``motivos`` lists every failed validation rule.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    decoded = decode_messages(data.messages)
    _, quarantine = run_concurrently(
        spark,
        [
            lambda: lake.publish("silver_valido", silver.to_silver(decoded)),
            lambda: lake.publish("cuarentena", silver.to_quarantine(decoded)),
        ],
    )
    return quarantine


def silver_verified(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Build a deduplicated, hash-verified Silver table and quarantine invalid messages.

    The currency is trimmed and upper-cased, and the timestamp must be parseable. Deduplication keeps
    the earliest valid record, so a corrupt duplicate cannot displace a valid one. Writes
    ``silver_verificado`` and ``cuarentena_estricta``.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    checked = silver.verify_strictly(decode_messages(data.messages))
    is_invalid = F.isnotnull("motivos")
    staged = materialize(
        checked.withColumn("kafka_value", F.when(is_invalid, F.col("kafka_value")))
    )
    deduplicated = deduplicate_events(
        staged.filter(~is_invalid).select(*schemas.TYPED_EVENTS.names)
    )
    columns = [*schemas.EVENT.names, "ts", "hash_evento", *schemas.RECORD_KEY]
    verified, _ = run_concurrently(
        spark,
        [
            lambda: lake.publish("silver_verificado", deduplicated.select(*columns)),
            lambda: lake.table("cuarentena_estricta", schemas.QUARANTINE).overwrite(
                staged.filter(is_invalid)
            ),
        ],
    )
    return verified


def serving_load(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Load the topic's new events into a copy of the serving table; ``nueva`` flags inserted rows.

    An event needs a valid timestamp, a hash, an amount that fits the ledger schema, and no unknown
    client or account. Rejected events go to ``carga_apartadas`` with their reasons. The load is
    append-only and idempotent.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    serving = data.copy_in(lake, "transacciones_procesadas")
    loader = ServingLoader(serving, lambda: data.clients, lambda: data.accounts)
    events = materialize(silver.filter_valid_events(decode_messages(data.messages)))
    loader.load(
        events, set_aside=lake.table("carga_apartadas", schemas.UNLOADABLE).overwrite
    )
    return serving.read(flag="nueva").drop("procesado_en")


def medallion_end_to_end(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    batch_seconds: float = 0,
    gold_seconds: float = GOLD_SECONDS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run the pipeline until the topic is drained; return Gold with the loaded row count per group.

    Equivalent to ``run_lakehouse`` on the archived messages, loading a copy of the serving table.
    The input is bounded, so by default the streams do not pause between micro-batches.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    serving = data.copy_in(lake, "transacciones_procesadas")
    loader = ServingLoader(serving, lambda: data.clients, lambda: data.accounts)
    stream_options = {
        "batch_seconds": batch_seconds,
        "gold_seconds": gold_seconds,
        "batch_bytes": batch_bytes,
    }
    run_medallion(data.topic, lake, loader, **stream_options, until_idle=True)
    inserted = serving.added.read().withColumn("periodo", month_of("ts"))
    loaded_counts = inserted.groupBy(*gold.GOLD_KEY).agg(F.count("*").alias("cargadas"))
    totals = lake.gold.read().drop("generado_en")
    return totals.join(loaded_counts, list(gold.GOLD_KEY), "left").fillna(
        0, ["cargadas"]
    )


def gold_late_restatement(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Restate the ledger's monthly totals with the topic's events that have not been loaded yet.

    ``agregadas`` counts the merged events per group. ``cambio`` is NUEVO for a new group, CORREGIDO
    if a closed total changed, and SIN_CAMBIO otherwise. Writes ``gold_corregido``.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    events = silver.filter_valid_events(decode_messages(data.messages))
    return gold.restate_totals(data.transactions, events, lake)


def publish_ingest_roundtrip(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Publish and ingest the source events, and return reconciliation counts per event.

    Checks that producer and consumer agree on the wire format and the hash: every source row must
    reach Bronze with a matching hash, and every valid row must reach Silver with its exact timestamp.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    topic = FolderTopic(spark, lake.path("topico"))
    topic.publish(encode_events(data.source_events))
    layers.ingest_available_messages(topic, lake)
    hash_matches = F.equal_null("hash_evento", recomputed_hash())
    bronze_df = lake.bronze.read().select(
        "event_id", "hash_evento", hash_matches.alias("intact")
    )
    silver_df = lake.silver.read().select("event_id", "capa", "ts")
    return (
        bronze_df.unionByName(silver_df, allowMissingColumns=True)
        .groupBy("event_id")
        .agg(
            F.count("intact").alias("en_bronze"),
            F.count_if("intact").alias("con_hash_valido"),
            F.count("capa").alias("en_silver"),
            F.min("hash_evento").alias("hash_menor"),
            F.min("ts").alias("ts_silver"),
        )
    )


def restart_drill(
    spark: SparkSession,
    data_dir: DataDir,
    stop_at: datetime,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate stream restarts, counting the stored rows per topic partition after each of three runs.

    The first run ingests the messages that arrived before ``stop_at`` and the second ingests the
    rest. The third has no new input and must leave the results unchanged.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    messages = data.messages
    topic = _create_drill_topic(lake)
    before_cutoff = F.col("kafka_timestamp") < time_literal(stop_at)
    partitions = messages.select("kafka_partition").distinct()
    snapshots = []
    for run, batch in enumerate(
        [messages.filter(before_cutoff), messages.filter(~before_cutoff), None], start=1
    ):
        if batch is not None:
            topic.records.append(batch)
        layers.ingest_available_messages(topic, lake)
        # File listing is eager, so these DataFrames are snapshots of the tables after this run.
        bronze_df = lake.bronze.read().select("kafka_partition", "kafka_offset")
        silver_df = lake.silver.read().select("kafka_partition", "capa")
        snapshots += [
            df.withColumn("ejecucion", F.lit(run))
            for df in (partitions, bronze_df, silver_df)
        ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), snapshots
    )
    return combined.groupBy("ejecucion", "kafka_partition").agg(
        F.count("kafka_offset").alias("filas_bronze"),
        F.count("capa").alias("filas_silver"),
        F.max("kafka_offset").alias("ultimo_offset"),
    )


def compact_lake(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact small files in Bronze and Silver; return the replaced and new file counts per layer.

    Rows are unchanged and the streams may keep running. Files of at least half ``target_bytes`` are
    skipped. An interrupted run has no effect and is safe to retry.
    """
    _, lake = open_lake(spark, data_dir, output_dir)
    compactions = [
        partial(table.compact, target_bytes) for table in (lake.bronze, lake.silver)
    ]
    rows = [
        (layer, *counts)
        for layer, counts in zip(
            ("BRONZE", "SILVER"), run_concurrently(spark, compactions)
        )
    ]
    schema = schemas.struct(
        capa=schemas.TEXT,
        archivos_reemplazados=schemas.LONG,
        archivos_nuevos=schemas.LONG,
    )
    return small_frame(spark, rows, schema)


def compaction_drill(
    spark: SparkSession,
    data_dir: DataDir,
    compact_at: datetime,
    output_dir: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
    num_batches: int = 4,
) -> DataFrame:
    """Run a compaction between two streaming runs, and report the data file of every stored row.

    Messages that arrived before ``compact_at`` are ingested in ``num_batches`` batches and compacted,
    then the streams resume on the rest. ``archivo_antes`` is a row's file just before compaction
    (null for later rows), and ``archivo`` is its final file.
    """
    data, lake = open_lake(spark, data_dir, output_dir)
    topic = _create_drill_topic(lake)
    before_cutoff = F.col("kafka_timestamp") < time_literal(compact_at)
    keys = ["capa", *schemas.RECORD_KEY]

    def read_layers(file_column: str, *columns: str) -> DataFrame:
        bronze_df = lake.bronze.read(file_column).withColumn("capa", F.lit("BRONZE"))
        projection = [*keys, *columns, file_column]
        return bronze_df.select(*projection).union(
            lake.silver.read(file_column).select(*projection)
        )

    for batch in split_by_time(
        data.messages.filter(before_cutoff), "kafka_timestamp", num_batches
    ):
        topic.records.append(batch)
        layers.ingest_available_messages(topic, lake)
    before = materialize(read_layers("archivo_antes"))
    compact_lake(spark, data_dir, lake.root, target_bytes)
    topic.records.append(data.messages.filter(~before_cutoff))
    layers.ingest_available_messages(topic, lake)
    fields = ["kafka_timestamp", "event_id", "monto", "hash_evento"]
    return (
        read_layers("archivo", *fields)
        .join(before, keys, "left")
        .select(*keys, *fields, "archivo_antes", "archivo")
    )


def _create_drill_topic(lake: Lake) -> FolderTopic:
    topic = FolderTopic(lake.spark, lake.path("topico"))
    if topic.records.exists():
        raise FileExistsError(
            f"a drill needs an unused folder, but {topic.path} exists"
        )
    return topic
