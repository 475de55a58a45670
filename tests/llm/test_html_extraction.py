"""Tests for HTML main-text extraction. All pages, including the malformed markup, are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwatch.llm.html_extraction import extract_main_text
from ledgerwatch.llm.html_wrapper import SiteTemplate
from ledgerwatch.llm.queries import page_texts
from tests.llm.corpora import (
    index_by_id,
    generate_prose,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
FRAGMENTS = "<p> </p> <div> </div> <article> <h1> </h2> <li> <nav> <a> <b x=' > < &# x y <!-- <script>".split()


def generate_sentence(seed, words=25):
    return " ".join(generate_prose(words, seed).split())


def extract_texts(pages):
    return [extract.text for extract in SiteTemplate(pages).extracts()]


def make_non_semantic_page(seed, banner=False):
    """Return a page of plain divs and its main text. Its boilerplate is only detectable by comparing pages."""
    blocks = [
        f"Story {seed}",
        *(generate_sentence(10 * seed + i) for i in range(1 + seed % 4)),
    ]
    body = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}" for block in blocks[1:])
    return (
        f"<body>{'<div>Sale today</div>' * banner}<div>The Daily Invention, news since 1901</div>"
        f"<div><div>{body}<div>Send this story to a friend</div></div>"
        f"<div><a href=/{seed}>Next: story {seed + 1}</a></div></div>"
        f"<div>{generate_sentence(999, words=150)}</div><div>Served in {seed} ms</div></body>"
    ), " ".join(blocks)


@pytest.mark.parametrize("count", [2, 3, 12])
def test_treats_constant_nodes_as_template_and_varying_slot_as_content(count):
    pages, expected = zip(
        *(make_non_semantic_page(seed, banner=seed % 3 == 1) for seed in range(count))
    )
    assert extract_texts(pages) == list(expected)
    assert extract_texts(pages[:1]) != list(expected[:1])


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=a>{side}<div class=b>{head}{lead}{rest}</div>{comments}</div>",
        "<article>{head}{lead}{advert}{rest}{comments}</article>",
        "<table><tr><td>{head}{lead}{rest}<td>{side}</table>",
        "<main>{head}{lead}{rest}</main>{side}{side}{side}",
        "<main><header>{head}</header>{lead}{rest}</main>",
        "<div class=a>{head}</div><div class=b>{lead}{rest}</div>{comments}",
        "<div class=a>{head}{lead}</div><div class=a>{rest}</div>",
        "<div class=a>{head}{lead}</div>{rest}",
        "{head}<div class=a><div>Advertisement</div>{lead}{rest}</div>",
    ],
)
def test_removes_varying_boilerplate_without_semantic_class_names(layout):
    pages, expected = [], []
    for seed in range(12):
        blocks = [
            f"Story {seed}",
            generate_sentence(seed, 70),
            *(generate_sentence(100 + 10 * seed + i) for i in range(1 + seed % 3)),
        ]
        comments = "".join(
            f"<div><p>{generate_sentence(500 + 10 * seed + i, 50)}</p></div>"
            for i in range(seed % 4)
        )
        body = layout.format(
            head=f"<h1>{blocks[0]}</h1>",
            lead=f"<p>{blocks[1]}</p>",
            rest="".join(f"<p>{block}</p>" for block in blocks[2:]),
            side=f"<div class=c><p>{generate_sentence(700 + seed, 70)}</p></div>",
            advert=f"<div class=d><span>Advertisement</span><p>{generate_sentence(800 + seed)}</p></div>",
            comments=f"<div class=e><h3>Comments</h3>{comments}</div>",
        )
        pages.append(f"<div>The Daily Invention</div>{body}<div>Since 1901</div>")
        expected.append(" ".join(blocks))
    assert extract_texts(pages) == expected


def test_removes_sitewide_notice_but_keeps_sentence_shared_by_some_pages():
    bodies = [
        [generate_sentence(seed), *["Often quoted."] * (seed % 2)] for seed in range(8)
    ]
    pages = [
        f"<article><p>{'<p>'.join(body)}<p>Support our work.</article>"
        for body in bodies
    ]
    assert extract_texts(pages) == list(map(" ".join, bodies))


def test_duplicate_articles_are_not_treated_as_template():
    near_duplicates = [
        f"<article><h1>Title</h1><p>{generate_sentence(1)}<p>Edit {i}</article>"
        for i in range(8)
    ]
    assert extract_texts(near_duplicates) == [
        f"Title {generate_sentence(1)} Edit {i}" for i in range(8)
    ]
    assert extract_texts(["<div>Only this.</div>"] * 8) == ["Only this."] * 8


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        (
            "no markup, 1 < 2 &amp; 3 &#x3e; 2&nbsp;&eacute; &amp;lt;",
            "no markup, 1 < 2 & 3 > 2 é &lt;",
        ),
        ("<nav>Home</nav><footer>Imprint</footer><div class=ad>Buy</div>", ""),
        (
            "<title>T</title><style>p{}</style><p>a<script>x='</p>'</script>b<!-- <p>c --> <B>d</B>e<br>f\n g",
            "ab de f g",
        ),
        (
            "<p title='a>b'>one<p>two<ul><li>three<li>four</ul><table><tr><td>5<td>6<tr><td>7</table>",
            "one two three four 5 6 7",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Head</h1>By me</header><p>Body</article>Rest",
            "Head Body",
        ),
        (
            "<article><h1>A</h1><p>b <span class=ad><span>x</span>y</span> c</p><form>Join</form></article>",
            "A b c",
        ),
        (
            "<main><p>Body</p><section id=comments><article><p>A far longer comment</article></section></main>",
            "Body",
        ),
        (
            "<article><h1>Own</h1>text</article><div><article><h2>Teaser</h2>other</article></div>",
            "Own text",
        ),
        (
            "<form><div class='page has-sidebar'><h1>Head</h1><p>Body</div><div id=sideBar-nav>Links</div></form>",
            "Head Body",
        ),
        (
            "<p>Shown<p hidden>no<p style='display: none'>no<div role=dialog>no</div><div class=cookieNotice>no",
            "Shown",
        ),
        (
            "<article><p>See <a href=x>this</a>.</p><ul><li><a href=y>Other story</a></ul></article>",
            "See this.",
        ),
        ("<p>cut <b>off <a href='x", "cut off"),
    ],
)
def test_extracts_text_from_single_page(page, text):
    assert extract_texts([page]) == [text]


def test_very_long_and_deeply_nested_pages_are_not_truncated():
    words = [f"w{i}" for i in range(20_000)]
    for tag in ("<p>{}</p>", "<div>{}</div>", "<div>{}"):
        pages = [
            "".join(tag.format(word + suffix) for word in words) for suffix in ("", "x")
        ]
        assert extract_texts([f"<article>{page}" for page in pages])[0] == " ".join(
            words
        )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6))
def test_arbitrary_markup_yields_whitespace_normalized_text(pages):
    assert all(text == " ".join(text.split()) for text in extract_texts(pages))


def test_extracts_articles_from_stored_pages(spark, data_dir):
    results = index_by_id(page_texts(spark, data_dir))
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert results.pop(page["page_id"])[1:4] == (page["url"], text, len(text))
    assert not results


def test_splits_large_host_into_cohorts_and_handles_edge_cases(spark, like_a_cluster):
    urls = ("https://me@NEWS.test:80/a", "http://news.test?b")
    rows = [
        (seed, urls[seed % 2], *make_non_semantic_page(seed)) for seed in range(120)
    ]
    rows += [rows[0], *[(None, None, "<p>No address", "No address")] * 100]
    rows += [(200, "not a url", None, ""), (201, "//news.test", "", "")]
    pages = with_conflicting_columns(
        table(spark, [row[:3] for row in rows], PAGES_SCHEMA)
    )
    results = extract_main_text(pages, cohort_pages=20).collect()
    assert sorted((row[:3] for row in results), key=str) == sorted(
        ((*row[:2], row[3]) for row in rows), key=str
    )
    assert sum(row.template_chars > 0 for row in results) == 121


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).count() == 0
