"""Document quality classifier with host and path priors estimated by hierarchical empirical Bayes.

A logistic model maps each document's text statistics and discriminative words to a log-likelihood ratio.
The fraction of good documents under a path is modelled as a Beta distribution centred on its host's
rate, and the host's rate as one centred on the corpus rate. Prior strengths are estimated from the whole
corpus by grouped aggregation. Sparse sites therefore shrink towards their parent level, while large sites
are dominated by their own data. A document's posterior odds are its path's prior odds times its likelihood
ratio. Toxicity, when labelled, is scored the same way using only word features.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.logistic import fit_logistic
from ledgerwatch.llm.telling_words import (
    select_discriminative_words,
    extract_vocabulary_words,
)
from ledgerwatch.llm.text import bind, text_or_empty
from ledgerwatch.llm.text_counts import compute_text_stats
from ledgerwatch.operators.joins import lookup
from ledgerwatch.sources.workspace import materialize

MAX_LABELLED = 50_000

# (numerator, denominator) pairs of text statistics, used as features alongside text length.
_RATIO_FEATURES = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_non_letters", "word_chars"),
    ("n_stop_words", "n_words"),
    ("n_echo_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_words", "n_lines"),
    ("n_dup_lines", "n_lines"),
    ("n_bullet_lines", "n_lines"),
    ("n_ellipsis_lines", "n_lines"),
)
_NUM_FEATURES = 1 + len(_RATIO_FEATURES)
# A single word can determine the class, so word weights are regularised less than ratio weights.
_WORD_SCALE = 4.0
# Prior strength as a document pseudo-count: minimum, maximum, and fallback when it cannot be estimated.
_WEAKEST = 2.0
_STRONGEST = 1e6
_DEFAULT_STRENGTH = 20.0
# Clip site priors so that a document's own likelihood ratio can always outweigh them.
_MAX_PRIOR = 0.995


@dataclass(frozen=True)
class DocumentModel:
    """Logistic model with feature weights, word weights and a bias that excludes the training prior log-odds."""

    weights: tuple[float, ...]
    word_weights: Mapping[str, float]
    bias: float
    prior_log_odds: float

    def evidence(self, features: Column, words: Column) -> Column:
        """Return the text's log-likelihood ratio for the positive class versus the negative class."""
        base_score = sum(
            (features[i] * weight for i, weight in enumerate(self.weights)),
            F.lit(self.bias),
        )
        if not self.word_weights:
            return base_score
        weight_map = F.map_from_arrays(
            F.lit(list(self.word_weights)), F.lit(list(self.word_weights.values()))
        )
        return F.aggregate(
            words,
            base_score,
            lambda acc, word: acc + F.zeroifnull(F.try_element_at(weight_map, word)),
        )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    max_labelled: int = MAX_LABELLED,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    toxic_col: str | None = None,
) -> DataFrame:
    """Train on ``labels`` (``id_col`` and ``label_col``: 1 good, 0 poor) and score every document.

    The text model is fitted on at most ``max_labelled`` labelled rows, sampled by id hash. Site
    statistics cover all documents, using the label where available and the predicted probability
    otherwise. Each document is excluded from its own prior. Texts are scanned twice, for vocabulary
    selection and feature extraction, and only the words of the sampled rows are shuffled.

    Returns for each row ``doc_id``, ``host``, ``path``, ``text_score`` (the text-only probability),
    ``host_prior``, ``path_prior``, ``quality`` (the posterior), ``good`` (``quality >= threshold``)
    and ``kept``. If ``toxic_col`` is given (1 toxic, 0 not), the ``toxicity`` posterior and the
    ``toxic`` flag are added. ``kept`` is true for documents that are good and not toxic.

    Null text is treated as empty, and a null host or path forms its own group. Null labels and ids
    are ignored in training, and conflicting labels are averaged. Duplicate rows are counted and
    scored individually. Without labels every score is 0.5 and every row is kept. Empty input
    produces empty output.
    """
    targets = {"quality": label_col} | ({"toxicity": toxic_col} if toxic_col else {})
    means = (
        F.avg(F.col(name).cast("double")).alias(target)
        for target, name in targets.items()
    )
    doc_labels = (
        labels.filter(F.isnotnull(id_col))
        .groupBy(F.col(id_col).alias("doc_id"))
        .agg(*means)
    )
    doc_labels = doc_labels.dropna(how="all", subset=list(targets))
    sampled_labels = F.broadcast(
        materialize(doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_labelled))
    )

    texts = docs.select(id_col, host, path, text_or_empty(text_col)).toDF(
        "doc_id", "host", "path", "text"
    )
    vocabularies = select_discriminative_words(
        texts.join(sampled_labels, "doc_id"), list(targets)
    )
    features = bind(compute_text_stats(F.col("text")), _build_features).alias(
        "features"
    )
    words = extract_vocabulary_words(
        F.col("text"), sorted(set().union(*vocabularies.values()))
    ).alias("words")
    features_df = materialize(texts.select("doc_id", "host", "path", features, words))

    examples = features_df.join(sampled_labels, "doc_id")
    # Toxicity depends on content, so zero out the length and layout features for that model.
    train_sets = {
        "quality": examples,
        "toxicity": examples.withColumn("features", F.lit([0.0] * _NUM_FEATURES)),
    }
    models = {
        name: fit_document_model(
            train_sets[name], name, vocabularies[name], max_labelled
        )
        for name in targets
    }
    evidence = F.struct(
        *(
            models[name].evidence(F.col("features"), F.col("words")).alias(name)
            for name in targets
        )
    )
    scored = features_df.select(
        "doc_id", "host", "path", evidence.alias("evidence")
    ).join(doc_labels, "doc_id", "left")

    is_good = F.col("quality") >= threshold
    output_cols = [is_good.alias("good"), is_good.alias("kept")]
    if toxic_col:
        scored = _with_posterior(scored, "toxicity", models["toxicity"]).select(
            *scored.columns
        )
        is_toxic = F.col("toxicity") > threshold
        output_cols = [
            is_good.alias("good"),
            "toxicity",
            is_toxic.alias("toxic"),
            (is_good & ~is_toxic).alias("kept"),
        ]
    result = _with_posterior(scored, "quality", models["quality"])
    return result.select(
        "doc_id",
        "host",
        "path",
        "text_score",
        "host_prior",
        "path_prior",
        "quality",
        *output_cols,
    )


def fit_document_model(
    examples: DataFrame, label_col: str, vocabulary: Sequence[str], max_labelled: int
) -> DocumentModel:
    """Fit the text model on up to ``max_labelled`` rows of ``doc_id``, ``features``, ``words`` and a label."""
    labelled = examples.filter(F.isnotnull(label_col)).orderBy(
        F.xxhash64("doc_id"), "features", "words"
    )
    sample = (
        labelled.limit(max_labelled).select("features", "words", label_col).toArrow()
    )
    if not len(sample):
        return DocumentModel((0.0,) * _NUM_FEATURES, {}, 0.0, 0.0)
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    word_features = _multi_hot_encode(sample["words"].combine_chunks(), vocabulary)
    targets = sample[label_col].to_numpy()
    prior_log_odds = math.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    design = np.column_stack(
        [np.ones(len(targets)), (features - mean) / scale, word_features * _WORD_SCALE]
    )
    centre = np.pad([prior_log_odds], (0, design.shape[1] - 1))
    coefs = fit_logistic(
        design, targets, np.ones(len(targets)), ridge=1.0, centre=centre
    )
    weights = coefs[1 : 1 + _NUM_FEATURES] / scale
    word_weights = coefs[1 + _NUM_FEATURES :] * _WORD_SCALE
    bias = float(coefs[0] - weights @ mean - prior_log_odds)
    return DocumentModel(
        tuple(weights.tolist()),
        dict(zip(vocabulary, word_weights.tolist())),
        bias,
        prior_log_odds,
    )


def with_site_priors(scored: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior`` to rows of ``doc_id``, ``host``, ``path`` and ``outcome``.

    The host prior is the posterior mean of the host's other paths, shrunk towards the corpus mean. The
    path prior is the posterior mean of the path's other documents, shrunk towards the host prior.
    """
    # JSON encoding gives non-null join keys and keeps null distinct from any real host or path.
    join_keys = {
        "host_key": F.to_json(F.struct("host")),
        "path_key": F.to_json(F.struct("host", "path")),
    }
    keyed = scored.withColumns(join_keys)
    paths = materialize(
        keyed.groupBy(*join_keys).agg(
            F.count("*").alias("n"), F.sum("outcome").alias("good")
        )
    )
    hosts = materialize(
        paths.groupBy("host_key").agg(
            F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
        )
    )
    sites = materialize(
        lookup(paths, {"host_key": hosts}, ["path_key"]).drop("host_key")
    )
    n, good, host_n, host_good = (
        F.col(name) for name in ("n", "good", "host_n", "host_good")
    )

    corpus_n, corpus_good = (
        total or 0 for total in hosts.agg(F.sum(host_n), F.sum(host_good)).first()
    )
    host_strength = _estimate_prior_strength(
        hosts, host_n, host_good, F.lit(max(corpus_n, 1)), F.lit(corpus_good)
    )
    path_strength = _estimate_prior_strength(sites, n, good, host_n, host_good)
    corpus_prior = (corpus_good + 1 - F.col("outcome")) / (corpus_n + 1)
    host_prior = (host_good - good + host_strength * corpus_prior) / (
        host_n - n + host_strength
    )
    path_prior = (good - F.col("outcome") + path_strength * host_prior) / (
        n - 1 + path_strength
    )
    joined = lookup(keyed, {"path_key": sites}, ["doc_id"])
    return joined.select(
        *scored.columns, host_prior.alias("host_prior"), path_prior.alias("path_prior")
    )


def _with_posterior(df: DataFrame, target: str, model: DocumentModel) -> DataFrame:
    """Replace the ``target`` label with its posterior, and add the text score and site priors."""
    evidence = F.col("evidence")[target]
    text_score = _sigmoid_column(evidence + model.prior_log_odds)
    scored = materialize(
        df.withColumns(
            {"text_score": text_score, "outcome": F.coalesce(target, text_score)}
        )
    )
    prior = F.least(F.greatest("path_prior", F.lit(1 - _MAX_PRIOR)), F.lit(_MAX_PRIOR))
    return with_site_priors(scored).withColumn(
        target, _sigmoid_column(evidence + F.log(prior / (1 - prior)))
    )


def _estimate_prior_strength(
    groups: DataFrame, n: Column, good: Column, parent_n: Column, parent_good: Column
) -> float:
    """Estimate the parent prior's strength, as a document pseudo-count, by the beta-binomial method of moments.

    Group rates vary around the parent rate because of sampling noise and real differences. The
    overdispersion gives the intraclass correlation, which is 1 / (strength + 1).
    """
    parent_rate = parent_good / parent_n
    sampling_var = parent_rate * (1 - parent_rate) * (1 - n / parent_n)
    observed_sum_sq, expected_sum_sq, max_excess_sum_sq = groups.agg(
        F.sum(n * (good / n - parent_rate) ** 2),
        F.sum(sampling_var),
        F.sum(sampling_var * (n - 1)),
    ).first()
    if not max_excess_sum_sq or max_excess_sum_sq < 1e-9:
        return _DEFAULT_STRENGTH
    correlation = max(
        (observed_sum_sq - expected_sum_sq) / max_excess_sum_sq, 1 / _STRONGEST
    )
    return max(1 / correlation - 1, _WEAKEST)


def _build_features(counts: Column) -> Column:
    """Build the feature array. Log and sqrt transforms spread out the small ratios that separate the classes."""
    ratios = (
        counts[numerator] / F.greatest(counts[denom], F.lit(1))
        for numerator, denom in _RATIO_FEATURES
    )
    return F.array(
        F.log1p(counts["n_words"]), *(F.sqrt(F.log1p(ratio)) for ratio in ratios)
    )


def _multi_hot_encode(
    word_lists: pa.ListArray, vocabulary: Sequence[str]
) -> np.ndarray:
    """Return a boolean word-presence matrix with one row per list and one column per vocabulary word."""
    columns = pc.index_in(
        word_lists.flatten(), pa.array(vocabulary, word_lists.type.value_type)
    )
    rows = word_lists.value_parent_indices().filter(columns.is_valid())
    encoded = np.zeros((len(word_lists), len(vocabulary)), bool)
    encoded[rows.to_numpy(), columns.drop_null().to_numpy()] = True
    return encoded


def _sigmoid_column(log_odds: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(log_odds / 2)
