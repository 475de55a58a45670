"""Extract the main text of web pages using per-host wrapper induction.

A host's pages are hash-partitioned into cohorts of bounded size, and a wrapper is induced for each
cohort. Every page is therefore parsed once and included in an alignment, and large hosts are
distributed across tasks without causing skew. The HTML is shuffled once.
"""

from collections.abc import Iterator
from itertools import islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerwatch.llm.html_wrapper import SiteTemplate
from ledgerwatch.llm.text import text_or_empty
from ledgerwatch.operators.joins import lookup
from ledgerwatch.sources.workspace import materialize

COHORT_PAGES = 64


def url_host(url: Column) -> Column:
    """Extract the lowercase host of a URL, without user info or port. Return null if there is no host."""
    host_pattern = (
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    )
    return F.nullif(F.lower(F.regexp_extract(url, host_pattern, 1)), F.lit(""))


def extract_main_text(
    pages: DataFrame,
    cohort_pages: int = COHORT_PAGES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and number of ``template_chars`` removed.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments. Character references are decoded, whitespace is collapsed,
    and blocks are joined by a single space in document order. The average cohort size is at most
    ``cohort_pages``.

    Null or empty HTML produces an empty string, and HTML of any length or depth is parsed in full.
    A page with no host, or the only page on its host, has no template and is extracted from its markup
    alone. Duplicate rows and null ids are preserved, and empty input produces empty output.
    """
    input_df = pages.select(id_col, url_col, text_or_empty(html_col)).toDF(
        "page_id", "url", "html"
    )
    with_host = input_df.withColumn(
        "host", F.coalesce(url_host(F.col("url")), F.lit(""))
    )
    cohort_counts = with_host.groupBy("host").agg(
        F.ceil(F.count("*") / cohort_pages).alias("cohorts")
    )
    joined = lookup(
        with_host,
        {"host": materialize(cohort_counts.where(F.col("cohorts") > 1))},
        ["page_id", "url"],
    )
    page_hash = F.xxhash64("page_id", "url", "html")
    cohort = F.when(F.col("host") == "", page_hash).otherwise(
        F.pmod(page_hash, F.coalesce("cohorts", F.lit(1)))
    )
    with_cohort = joined.select(
        *input_df.columns,
        F.xxhash64("host", cohort).alias("cohort"),
        page_hash.alias("page_hash"),
    )
    schema = (
        StructType(input_df.schema.fields[:2])
        .add("text", "string")
        .add("template_chars", "long")
    )
    arrow_schema = to_arrow_schema(schema)

    def extract_cohort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        # Only exact duplicate rows can make a cohort exceed this chunk size.
        while chunk := sorted(
            islice(rows, 4 * cohort_pages), key=itemgetter("page_hash")
        ):
            results = SiteTemplate([row["html"] for row in chunk]).extracts()
            yield pa.RecordBatch.from_pylist(
                [row | result._asdict() for row, result in zip(chunk, results)],
                arrow_schema,
            )

    return with_cohort.groupBy("cohort").applyInArrow(extract_cohort, schema)
