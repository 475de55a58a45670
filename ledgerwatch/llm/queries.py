"""Jobs that run each operator with its production settings on a directory of corpus tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``labels`` (doc_id, quality, toxic) and ``benchmark`` (item_id, text) as Parquet.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.decontamination import find_contamination
from ledgerwatch.llm.frames import read_table
from ledgerwatch.llm.html_extraction import extract_main_text
from ledgerwatch.llm.licenses import scan_licenses
from ledgerwatch.llm.packing import tokenize_and_split, pack_pieces
from ledgerwatch.llm.pii import find_personal_data, fit_span_model
from ledgerwatch.llm.pii_patterns import CERTAIN_KINDS
from ledgerwatch.llm.quality_classifier import classify_quality
from ledgerwatch.llm.quality_rules import BASE_RULES, check_quality
from ledgerwatch.llm.sharding import (
    SlotMapStore,
    measure_records,
    assign_shards,
    rebalance,
)
from ledgerwatch.llm.simhash import find_near_duplicates
from ledgerwatch.llm.token_counts import count_tokens
from ledgerwatch.llm.tokenization import resolve_tokenizer_path
from ledgerwatch.sources.workspace import materialize, new_scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "template_chars",
    )


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the declared or inherited licence of each row in the ``files`` table (doc_id, path, text)."""
    return scan_licenses(read_table(spark, data_dir, "files"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into training sequences, replacing their token ids with a checksum."""
    chunks = tokenize_and_split(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality and toxicity, using ``source`` as the host and ``lang`` as the path."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return classify_quality(docs, labels, host="source", path="lang", toxic_col="toxic")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with per-kind counts and a digest of those flagged ``certain``."""
    docs = read_table(spark, data_dir, "documents")
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_certain_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return find_personal_data(docs, fit_span_model(docs)).select(
        "doc_id",
        *(count_certain_spans(kind).alias(f"n_{kind}") for kind in CERTAIN_KINDS),
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, with a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against the quality rules and list its violations."""
    base_failed = F.arrays_overlap(
        "broken_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    return check_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = 40, map_dir: str | None = None
) -> DataFrame:
    """Assign each document a shard and a zero-based position in it (``slot``), balancing shards by bytes.

    Pass the ``map_dir`` of an earlier run to update its slot map incrementally. ``law`` names the
    balancing metric. ``grown_shard`` is null because a record's shard after scaling out is determined
    by rebalancing, not by its key.
    """
    records = materialize(measure_records(read_table(spark, data_dir, "documents")))
    slot_map = rebalance(
        records,
        SlotMapStore(spark, map_dir or new_scratch_path(spark, "slot-map")),
        shards,
    )
    return assign_shards(records, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def token_count_report(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count every document's tokens and flag documents that exceed ``limit``."""
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return token_counts.withColumn("over_limit", F.col("n_tokens") > limit)
