"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and
processes the full output of the previous stage. All but the last preserve their input columns. Every
stage handles null ids and texts, duplicate rows, arbitrary extra columns, and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.decontamination import drop_contaminated, find_contamination
from ledgerwatch.llm.frames import read_table
from ledgerwatch.llm.packing import tokenize_and_split, pack_pieces
from ledgerwatch.llm.pii import fit_span_model, redact_personal_data
from ledgerwatch.llm.quality_rules import drop_low_quality
from ledgerwatch.llm.queries import PACKING_TOKENIZER
from ledgerwatch.llm.simhash import drop_near_duplicates, find_near_duplicates
from ledgerwatch.llm.tokenization import resolve_tokenizer_path
from ledgerwatch.sources.workspace import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(
        docs, find_near_duplicates(docs, shingle_words=3, max_distance=3)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``. No rows are dropped."""
    redacted = redact_personal_data(docs, fit_span_model(docs))
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum, and its position in a sequence."""
    chunks = tokenize_and_split(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return pack_pieces(chunks).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
