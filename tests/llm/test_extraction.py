"""Tests for main text extraction from HTML pages. The sites and their malformed markup are synthetic."""

import html
import random
import re
from functools import cache

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ludomart.llm import jobs
from ludomart.llm.extraction.alignment import find_lcs_indices
from ludomart.llm.extraction.differencing import extract_main_text
from ludomart.llm.extraction.lines import extract_html_lines
from tests.builders import make_df
from tests.comparing import sort_rows, collect_rows
from tests.llm.corpus import get_physical_plan, generate_prose

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_non_semantic_page(site: str, paragraphs: list[str]) -> str:
    """Build a page whose markup does not distinguish the boilerplate from the article."""
    blocks = [
        f"Welcome to {site}",
        "Home - News - About",
        *paragraphs,
        "Tell a friend",
        f"Made by {site}",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


def extract_texts(spark, pages: list[tuple], **options) -> list[str]:
    return [
        text
        for _, text in collect_rows(
            extract_main_text(make_df(spark, PAGES_SCHEMA, pages), **options),
            "page_id",
            "text",
        )
    ]


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=14), st.text("abcd", max_size=14))
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(a: str, b: str) -> int:
        if not a or not b:
            return 0
        return (
            1 + lcs_length(a[1:], b[1:])
            if a[0] == b[0]
            else max(lcs_length(a[1:], b), lcs_length(a, b[1:]))
        )

    indices = sorted(find_lcs_indices(left, right))
    remaining = iter(right)
    assert len(indices) == lcs_length(left, right) and all(
        left[i] in remaining for i in indices
    )


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        (
            "<p>a <b>b</b>c\n\t d<p>&lt;p&gt; &amp;amp; &#x1F600;&nbsp;&eacute",
            ["a bc d", "<p> &amp; 😀 é"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no --><p>a<br>b',
            ["a", "b"],
        ),
        (
            '<p hidden>no<p>yes</i></div><ul><li style="display: none">no<li>1 < 2',
            ["yes", "1 < 2"],
        ),
        ("<![if odd]><![unknown[x]]><td>a<td>b", ["a", "b"]),
        ("<div>" * 50_000 + "deep", ["deep"]),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A \ufffd"]),
        ('<p>cut off <a href="http://a.exa', ["cut off"]),
        ("<p>a" + "<!-- b " * 100_000, ["a"]),
        ("<p>a" + "<b c " * 100_000, ["a"]),
    ],
    ids="references invisible unclosed marked_sections deep long_numbers cut_off open_comments open_tags".split(),
)
def test_extracts_visible_text_lines_from_html(markup, lines):
    assert extract_html_lines(markup)[0] == lines


@pytest.mark.parametrize("options", [{}, {"neighbourhood_pages": 2, "slices": 16}])
def test_differencing_removes_boilerplate_without_semantic_markup(spark, options):
    rng = random.Random(19)
    hosts = ["hot.example"] * 40 + ["b.example"] * 2 + ["c.example"] * 5
    articles = [generate_prose(rng, 6).split("\n") for _ in hosts]
    pages = [
        (id_, f"http://{host}/news/{id_}", make_non_semantic_page(host, articles[id_]))
        for id_, host in enumerate(hosts)
    ]
    assert extract_texts(spark, pages, **options) == [
        "\n".join(article) for article in articles
    ]


def test_detects_alternating_templates_and_output_is_independent_of_slice_count(spark):
    rng = random.Random(22)
    articles = [generate_prose(rng, 6).split("\n") for _ in range(200)]
    pages = [
        (
            id_,
            f"http://a.example/{id_:03}",
            make_non_semantic_page(f"theme {id_ % 7}", articles[id_]),
        )
        for id_ in range(200)
    ]
    assert extract_texts(spark, pages) == ["\n".join(article) for article in articles]
    single_slice_texts, multi_slice_texts = (
        extract_texts(spark, pages, neighbourhood_pages=10, slices=slices)
        for slices in (1, 9)
    )
    assert single_slice_texts == multi_slice_texts


def test_duplicate_pages_and_shared_quotes_are_not_treated_as_boilerplate(spark):
    article = [
        "A first paragraph that is far longer than the template around it. " * 9
        + "End.",
        "A quoted line.",
    ]
    pages = [
        (
            1,
            "http://a.example/1",
            make_non_semantic_page(
                "A", ["Something else, which fills a page all by itself."]
            ),
        ),
        (2, "http://a.example/2", make_non_semantic_page("A", article)),
        (3, "http://a.example/2?print", make_non_semantic_page("A", article)),
        (
            4,
            "http://a.example/3",
            make_non_semantic_page(
                "A", ["Yet another article, with words that are its own."]
            ),
        ),
        (
            5,
            "http://b.example/1",
            "<article><p>One story<p>A quoted line.<div>Print this</div></article>",
        ),
        (
            6,
            "http://b.example/2",
            "<article><p>Other story<p>A quoted line.<div>Print this</div></article>",
        ),
    ]
    texts = extract_texts(spark, pages)
    assert texts[1:3] == ["\n".join(article)] * 2
    assert texts[4:] == ["One story\nA quoted line.", "Other story\nA quoted line."]


def test_removes_boilerplate_by_markup_when_page_has_no_neighbours(spark):
    page = """<body class="has-sidebar"><header>Site</header><div class="cookieNotice">We use cookies</div>
        <div><a href="/">Home</a> <a href="/x">More</a></div><div class="with-sidebar"><h1>Title</h1>
        <p>Text with a <a href="/y">link</a>.<div id="top-ad">Buy</div><form><label>Name</label></form>
        <aside>Also</aside><section class="comments"><article><p>First!</article></section></div><footer>Bye"""
    assert extract_texts(spark, [(1, "http://lone.example/", page)]) == [
        "Title\nText with a link."
    ]


def test_page_wrapper_element_is_not_treated_as_boilerplate(spark):
    article = "<p>The story.</p>"
    search_form = "<form><p>Search this site</p></form>"
    wrapped_pages = [
        f"<form>Sign in<nav>Home</nav>{search_form}{article}<footer>Bye</footer></form>{search_form}",
        f"<form><article>{article}</article></form>",
        f'<div class="content-sidebar-wrap">{article}<aside>Also</aside></div>',
        f'<div class="layout-sidebar-right">{article}<div class="layout-sidebar">Also</div></div>',
        f'<article class="post comments-open">{article}<div class="comments">First!</div></article>',
    ]
    pages = [
        (id_, f"http://{id_}.example/", page)
        for id_, page in enumerate([*wrapped_pages, f"<nav>Home</nav>{search_form}"])
    ]
    assert extract_texts(spark, pages) == ["The story."] * len(wrapped_pages) + [""]


def test_handles_nulls_long_pages_duplicates_and_column_name_collisions(spark):
    long_article = [f"line {i}" for i in range(60_000)]
    rows = [
        (None, None, "<p>no host"),
        (1, "odd", "<p>no host"),
        (2, "http://a.example/", None),
        (3, "", ""),
    ]
    rows += [(4, "http://b.example/x", make_non_semantic_page("B", long_article))]
    rows += [(5, "http://b.example/x", make_non_semantic_page("B", ["short " * 9]))] * 2
    extracted_df = extract_main_text(
        make_df(spark, PAGES_SCHEMA, rows).withColumns(
            {"text": F.lit(1), "host": F.lit(2)}
        )
    )
    expected = [
        (None, "no host"),
        (1, "no host"),
        (2, ""),
        (3, ""),
        (4, "\n".join(long_article)),
    ]
    assert (
        collect_rows(extracted_df, "page_id", "text")
        == expected + [(5, " ".join(["short"] * 9))] * 2
    )
    assert extract_texts(spark, []) == []


def test_page_texts_job_extracts_article_blocks_with_one_shuffle(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    extracted_df = jobs.page_texts(spark, sample_dir)
    assert get_physical_plan(extracted_df).count("Exchange") == 1
    assert collect_rows(extracted_df, "page_id", "url", "text", "n_chars") == sort_rows(
        expected
    )
