"""PII detection using weak supervision, without labelled examples.

Pattern, gazetteer and context labelers vote on every candidate span in the corpus.
Expectation-maximisation estimates each labeler's accuracy from their agreement, and the resulting
soft labels train a span classifier. Certain spans are always reported, regardless of the classifier.

Training and inference each scan the texts once, without shuffling them. Only feature vector counts
are shuffled and collected to the driver. Features are votes and flags, so there are at most tens of
thousands of distinct vectors, regardless of corpus size.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from ledgerwatch.llm.logistic import fit_logistic, sigmoid
from ledgerwatch.llm.pii_labelers import FEATURE_COUNT, LABELERS, extract_span_features
from ledgerwatch.llm.pii_patterns import (
    KINDS,
    Span,
    find_candidate_spans,
    find_certain_spans,
)
from ledgerwatch.llm.text import text_or_empty

# Set above 0.5 to reject spans with one positive vote and one equally reliable negative vote.
THRESHOLD = 0.65

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "certain": pa.bool_(),
        }
    )
)
_FEATURE_COUNTS_SCHEMA = pa.schema(
    {"features": pa.list_(pa.int8()), "spans": pa.int64()}
)

# Prior on labeler accuracy. Its strength is a fixed pseudo-count plus a fraction of the labeler's
# vote count, so that labelers with correlated errors cannot drive each other's accuracy towards 1.
_PRIOR_RELIABILITY = 0.85
_PRIOR_VOTES = 20
_PRIOR_SHARE = 0.2
# The probability that a candidate is PII when every labeler abstains.
_UNSUPPORTED = 0.05
_EM_ITERATIONS = 200


@dataclass(frozen=True)
class SpanModel:
    """The estimated accuracy of each labeler and the weights of the span classifier."""

    reliability: Mapping[str, float]
    weights: Sequence[float]

    def find(
        self, text: str, threshold: float = THRESHOLD
    ) -> list[tuple[str, int, int, bool]]:
        """Return all certain spans, plus accepted candidates that overlap no certain or higher-scoring result."""
        detections = [(*span, True) for span in find_certain_spans(text)]
        scored_spans = [
            (self.probability(text, span), span) for span in find_candidate_spans(text)
        ]
        accepted_spans = sorted(
            (-score, span.start - span.end, span)
            for score, span in scored_spans
            if score >= threshold
        )
        if accepted_spans:
            covered_mask = np.zeros(len(text), bool)
            for _, start, end, _ in detections:
                covered_mask[start:end] = True
            for *_, span in accepted_spans:
                if not covered_mask[span.start : span.end].any():
                    covered_mask[span.start : span.end] = True
                    detections.append((*span, False))
        return sorted(detections, key=lambda span: (span[1], KINDS.index(span[0])))

    def probability(self, text: str, span: Span) -> float:
        """Return the predicted probability that a span is PII."""
        return float(
            sigmoid(sum(map(mul, extract_span_features(text, span), self.weights)))
        )


def fit_span_model(docs_df: DataFrame, text_col: str = "text") -> SpanModel:
    """Fit the model on all candidate spans in the corpus. If there are none, labelers are weighted equally."""
    texts_df = docs_df.select(text_or_empty(text_col).alias("text"))
    feature_counts_df = (
        texts_df.mapInArrow(_tally, from_arrow_schema(_FEATURE_COUNTS_SCHEMA))
        .groupBy("features")
        .agg(F.sum("spans"))
    )
    rows = sorted(feature_counts_df.collect())
    features = np.array([vector for vector, _ in rows], float).reshape(
        -1, FEATURE_COUNT
    )
    counts = np.array([span_count for _, span_count in rows], float)

    votes = features[:, : len(LABELERS)]
    accuracy = estimate_labeler_accuracy(votes, counts)
    vote_weights = np.log(accuracy / (1 - accuracy))
    soft_labels = np.where(
        votes.any(axis=1), sigmoid(votes @ vote_weights), _UNSUPPORTED
    )
    # Where the corpus has no examples, the classifier falls back on the weighted vote.
    prior_weights = np.pad(vote_weights, (0, FEATURE_COUNT - len(LABELERS)))
    weights = fit_logistic(
        features, soft_labels, counts, ridge=1 + counts.sum() / 20, centre=prior_weights
    )
    labeler_names = (labeler.__name__ for labeler in LABELERS)
    return SpanModel(
        dict(zip(labeler_names, accuracy.tolist())), tuple(weights.tolist())
    )


def estimate_labeler_accuracy(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy using Dawid-Skene expectation-maximisation.

    Each row of ``votes`` holds 1, -1 or 0 (abstain) per labeler, and ``counts`` gives each row's frequency.
    """
    vote_counts = counts @ np.abs(votes)
    prior_strength = _PRIOR_VOTES + _PRIOR_SHARE * vote_counts
    accuracy = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_EM_ITERATIONS):
        pii_probs = sigmoid(votes @ np.log(accuracy / (1 - accuracy)))
        expected_correct = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        accuracy = (expected_correct + prior_strength * _PRIOR_RELIABILITY) / (
            vote_counts + prior_strength
        )
    return accuracy


def find_personal_data(
    docs_df: DataFrame,
    model: SpanModel,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` in its full text, sorted by start and then by kind.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and ``certain``, which
    is false if the classifier added it. Only certain spans of different kinds can overlap.

    Null text is treated as empty and has no spans. Duplicate rows and null ids are preserved.
    Empty input produces empty output.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.find(text.as_py(), threshold) for text in texts], _SPANS_TYPE
        )

    spans = F.arrow_udf(detect_spans, from_arrow_type(_SPANS_TYPE))(
        text_or_empty(text_col)
    )
    return docs_df.select(F.col(id_col).alias("doc_id"), spans.alias("spans"))


def redact_personal_data(
    docs_df: DataFrame,
    model: SpanModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return ``docs_df`` with each PII span replaced by a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Nulls and texts without spans are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        py_texts = (text.as_py() for text in texts)
        return pa.array(
            (_redact(text, model.find(text, threshold)) for text in py_texts),
            texts.type,
        )

    redacted_text = F.arrow_udf(redact_batch, "string")(text_or_empty(text_col))
    return docs_df.withColumn(text_col, F.coalesce(redacted_text, text_col))


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vector_counts = Counter()
    for batch in batches:
        for text in (value.as_py() for value in batch["text"]):
            vector_counts.update(
                extract_span_features(text, span)
                for span in {*find_certain_spans(text), *find_candidate_spans(text)}
            )
    yield pa.record_batch(
        {"features": list(vector_counts), "spans": list(vector_counts.values())},
        schema=_FEATURE_COUNTS_SCHEMA,
    )


def _redact(text: str, spans: Sequence[tuple[str, int, int, bool]]) -> str | None:
    """Return the redacted text, or None if there are no spans, to avoid sending unchanged text back to the JVM."""
    if not spans:
        return None
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
