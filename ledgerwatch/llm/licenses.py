"""Licence detection using TF-IDF cosine similarity to templates, with directory-based inheritance.

Candidate headers are consecutive sentences with licensing keywords, anywhere in a file. Licence
files are also compared in full. Each distinct passage is scored once, by joining its terms to an
inverted index of the templates. Files that declare no licence inherit from the nearest enclosing
directory with a licence file. No UDFs are used, and only the extracted passages are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.frames import create_literal_df
from ledgerwatch.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LicenseTemplate,
)
from ledgerwatch.llm.text import bind, find_all_matches, text_or_empty
from ledgerwatch.operators.joins import lookup
from ledgerwatch.sources.workspace import materialize

MIN_SIMILARITY = 0.55
# Threshold for a high-confidence match. Lower scores may be mere mentions, e.g. one licence citing another.
CLEAR_SIMILARITY = 0.8
# SPDX value for a licence that is present but could not be identified.
UNRECOGNISED = "NOASSERTION"
MAX_TEMPLATE_CHARS = 4_000_000

_FILE_SUFFIX_PATTERN = r"txt|md|rst|lesser|lib|mit|bsd|apache|[al]?gpl"
_LICENSE_FILE_PATTERN = rf"(?i)^(?:(?:un|mit-)?licen[cs]e|copying|copyright)(?:-[\w.-]+|(?:[._](?:{_FILE_SUFFIX_PATTERN}))*)$"
_LICENSING_WORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights",
    "permission",
    "permit",
    "distribut",
    "warrant",
    "software",
    "public domain",
    "creative commons",
    "cc0",
    "version",
    "conditions",
    "disclaimer",
    "granted",
    "endorse",
)
_SENTENCE_BREAK_PATTERN = r"\n|[.!?] +(?=\p{Lu})"


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
    id_col: str = "doc_id",
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``similarity``, ``origin``, ``license_path`` and ``licenses`` per file.

    ``origin`` is ``header`` or ``license_file`` if the file's text matches a template with at least
    ``min_similarity``, ``inherited`` if the licence comes from ``license_path`` in the same or an ancestor
    directory, and otherwise ``none``, with null licence columns. A licence file that matches no template
    is reported as NOASSERTION and overrides licences from ancestor directories.

    Any licence takes precedence over a bare "all rights reserved". A file's ``license`` is its first
    high-confidence match, since licences of bundled code are listed after the project's own. Otherwise,
    and between licence files, the highest similarity is selected, with ties broken by ascending licence
    name and path. ``licenses`` is the sorted list of that licence and all other high-confidence matches
    in the file, or in the directory's licence files. Only a file's best match per licence family, such
    as BSD or GPL, is reported.

    Null text is treated as empty, and files with a null path do not inherit a licence. Duplicate rows
    and null ids are preserved. Empty input produces empty output.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates are broadcast, and may hold {MAX_TEMPLATE_CHARS} characters in all"
        )
    path_parts = F.filter(
        F.split(F.col(path_col), r"[/\\]"), lambda part: ~part.isin("", ".")
    )
    is_license_file = F.coalesce(
        F.try_element_at(path_parts, F.lit(-1)).rlike(_LICENSE_FILE_PATTERN),
        F.lit(False),
    )
    parsed_df = materialize(
        files_df.select(
            F.monotonically_increasing_id().alias("file"),
            F.col(id_col).alias("doc_id"),
            F.col(path_col).alias("path"),
            F.array_join(
                F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))),
                "/",
            ).alias("directory"),
            is_license_file.alias("is_license_file"),
            bind(
                text_or_empty(text_col),
                lambda text: _extract_license_passages(text, is_license_file),
            ).alias("passages"),
        )
    )
    templates_df = create_literal_df(
        files_df.sparkSession, templates, "license STRING, text STRING"
    )
    declared_df = materialize(
        _detect_declared_licenses(parsed_df, templates_df, min_similarity)
    )
    inherited_df = materialize(
        _resolve_inherited_licenses(
            parsed_df.select("directory"), declared_df.filter("is_license_file")
        )
    )

    with_inherited_df = lookup(
        parsed_df.drop("passages"), {"directory": inherited_df}, ["file"]
    )
    joined_df = with_inherited_df.join(
        declared_df.select("file", "own"), "file", "left"
    )
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(F.isnotnull("own"), "header")
        .when(F.isnotnull("inherited"), "inherited")
        .otherwise("none")
    )
    effective_license = F.coalesce("own", "inherited")
    return joined_df.select(
        "doc_id",
        "path",
        effective_license["license"].alias("license"),
        effective_license["similarity"].alias("similarity"),
        origin.alias("origin"),
        effective_license["path"].alias("license_path"),
        effective_license["licenses"].alias("licenses"),
    )


def compute_template_similarities(
    passages_df: DataFrame, templates_df: DataFrame
) -> DataFrame:
    """Compute the cosine similarity of each distinct (``passage_id``, ``text``) to each template sharing a term.

    Terms are unigrams and bigrams, weighted by 1 + ln(count) and by their IDF across licences. A
    corpus-level IDF would make a file's licence depend on the other files. Out-of-vocabulary terms
    get the minimum IDF. Returns ``passage_id``, ``license``, ``similarity``.
    """
    tf_idf = F.col("tf") * F.coalesce("idf", F.lit(1.0))

    def normalize_tf_idf(*partition_cols: str) -> Column:
        return tf_idf / F.sqrt(
            F.sum(tf_idf**2).over(Window.partitionBy(*partition_cols))
        )

    template_keys = ("license", "template")
    template_terms_df = _compute_term_frequencies(
        templates_df.distinct().withColumn("template", F.xxhash64("text")),
        *template_keys,
    )
    num_licenses = templates_df.select("license").distinct().count()
    doc_freq = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    postings_df = (
        template_terms_df.withColumn(
            "idf", 1 + F.log((1 + num_licenses) / (1 + doc_freq))
        )
        .withColumn("weight", normalize_tf_idf(*template_keys))
        .groupBy("term", "idf")
        .agg(F.collect_list(F.struct(*template_keys, "weight")).alias("postings"))
    )

    # Repartition the passages once. Later steps reuse the partitioning, so exploded terms are never shuffled.
    passage_terms_df = _compute_term_frequencies(
        passages_df.repartition("passage_id"), "passage_id"
    )
    normalized_df = passage_terms_df.join(
        F.broadcast(postings_df), "term", "left"
    ).withColumn("share", normalize_tf_idf("passage_id"))
    term_matches_df = normalized_df.select("passage_id", "share", F.inline("postings"))
    cosine_similarity = F.round(F.sum(F.col("share") * F.col("weight")), 6)
    return (
        term_matches_df.groupBy("passage_id", "license", "template")
        .agg(cosine_similarity.alias("similarity"))
        .drop("template")
    )


def _extract_license_passages(text: Column, is_license_file: Column) -> Column:
    """Return each run of consecutive licensing sentences, their concatenation, and a licence file's full text."""

    def has_license_keyword(fragment: Column) -> Column:
        keywords = F.lit(list(_LICENSING_WORDS))
        return bind(
            F.lower(fragment),
            lambda lowercased: F.exists(
                keywords, lambda keyword: lowercased.contains(keyword)
            ),
        )

    masked_sentences = F.transform(
        F.split(text, _SENTENCE_BREAK_PATTERN),
        lambda sentence: F.when(has_license_keyword(sentence), sentence).otherwise(
            "\n"
        ),
    )
    sentence_runs = F.when(
        has_license_keyword(text),
        find_all_matches(F.array_join(masked_sentences, " "), r"[^\s][^\n]*"),
    ).otherwise(F.array())
    full_text = F.when(is_license_file, text).otherwise("")
    passages = bind(
        sentence_runs,
        lambda runs: F.concat(runs, F.array(F.array_join(runs, " "), full_text)),
    )
    return F.array_remove(F.array_distinct(passages), "")


def _compute_term_frequencies(texts_df: DataFrame, *keys: str) -> DataFrame:
    def append_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, idx: F.concat(word, F.lit(" "), F.get(words, idx + 1))
        )
        return F.concat(words, F.array_compact(bigrams))

    # Normalise spelling and version numbers, so "Licence v2.0" is tokenized as "license v 2".
    normalized_text = F.regexp_replace(
        F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens")),
        r"(?<=\d)\.0\b",
        "",
    )
    terms_df = texts_df.select(
        *keys,
        F.explode(
            bind(
                find_all_matches(normalized_text, r"\p{L}+|\d+(?:\.\d+)?"),
                append_bigrams,
            )
        ).alias("term"),
    )
    return terms_df.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _detect_declared_licenses(
    parsed_df: DataFrame, templates_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best match, as ``own``, for every licence file and every other file that declares a licence.

    The fields of ``own`` are ordered by precedence, so the minimum struct is the best match.
    """
    exploded_df = parsed_df.select(
        "file", F.posexplode("passages").alias("place", "text")
    )
    passages_df = exploded_df.withColumn("passage_id", F.md5("text"))
    similarities_df = compute_template_similarities(
        passages_df.select("passage_id", "text").distinct(), templates_df
    )
    match = _match_struct(
        (F.col("license") == ALL_RIGHTS_RESERVED).cast("int"),
        F.col("license"),
        F.col("similarity"),
    )
    candidates_df = similarities_df.filter(F.col("similarity") >= min_similarity)
    best_per_passage_df = materialize(
        candidates_df.groupBy("passage_id").agg(F.min(match).alias("match"))
    )
    matched_df = lookup(
        passages_df.drop("text"), {"passage_id": best_per_passage_df}, ["file"]
    ).filter(F.isnotnull("match"))
    no_match = _match_struct(F.lit(2), F.lit(UNRECOGNISED), F.lit(None).cast("double"))
    fallbacks_df = parsed_df.filter("is_license_file").select(
        "file", F.lit(0), no_match
    )
    best_per_file_df = _select_best_match(
        matched_df.select("file", "place", "match").union(fallbacks_df)
    ).join(parsed_df.drop("passages"), "file")
    return best_per_file_df.select(
        "file",
        "directory",
        "is_license_file",
        F.struct("match.*", "path", "licenses").alias("own"),
    )


def _select_best_match(candidates_df: DataFrame) -> DataFrame:
    """Aggregate each ``file``'s matches and their positions into its primary ``match`` and list of ``licenses``."""
    match = F.col("match")
    is_confident = (match["rank"] == 0) & (match["similarity"] >= CLEAR_SIMILARITY)
    by_family = candidates_df.repartition("file").groupBy(
        "file", F.substring_index(match["license"], "-", 1)
    )
    best_per_family_df = by_family.agg(
        F.min(match).alias("match"),
        F.min(F.when(is_confident, F.col("place"))).alias("stated_at"),
    )
    primary_match = F.min_by(match, F.struct(F.isnull("stated_at"), "stated_at", match))
    confident_licenses = F.collect_set(
        F.when(F.isnotnull("stated_at"), match["license"])
    )
    licenses = F.sort_array(
        F.array_union(confident_licenses, F.array(primary_match["license"]))
    )
    return best_per_family_df.groupBy("file").agg(
        primary_match.alias("match"), licenses.alias("licenses")
    )


def _match_struct(rank: Column, license_name: Column, similarity: Column) -> Column:
    fields = {
        "rank": rank,
        "distance": 1 - similarity,
        "license": license_name,
        "similarity": similarity,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _resolve_inherited_licenses(
    directories_df: DataFrame, license_files_df: DataFrame
) -> DataFrame:
    """Resolve each distinct directory's ``inherited`` licence from itself or its nearest licensed ancestor."""
    exploded_df = license_files_df.select(
        F.col("directory").alias("ancestor"),
        "own",
        F.explode("own.licenses").alias("name"),
    )
    merged_license = F.min("own").withField(
        "licenses", F.sort_array(F.collect_set("name"))
    )
    declared_df = exploded_df.groupBy("ancestor").agg(merged_license.alias("inherited"))
    path_parts = F.array_remove(F.split("directory", "/"), "")
    depths_df = (
        directories_df.dropna()
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(path_parts))))
    )
    ancestors_df = depths_df.withColumn(
        "ancestor", F.array_join(F.slice(path_parts, 1, F.col("depth")), "/")
    )
    licensed_df = lookup(
        ancestors_df, {"ancestor": materialize(declared_df)}, ["directory"]
    ).filter(F.isnotnull("inherited"))
    return licensed_df.groupBy("directory").agg(
        F.max_by("inherited", "depth").alias("inherited")
    )
