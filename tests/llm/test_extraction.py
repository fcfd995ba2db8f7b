"""Test HTML parsing, line alignment and boilerplate removal. All pages are synthetic."""

import re
from functools import cache
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cropledger.llm import jobs
from cropledger.llm.alignment import lcs_indices
from cropledger.llm.extraction import with_main_text
from cropledger.llm.markup import parse_page
from tests.llm.support import pages, generate_text
from tests.support import collect_rows

LINES = st.lists(st.integers(0, 4), max_size=14)
HTML_FRAGMENTS = [
    *"<>/=\"' &#;!-a",
    "<p",
    "</p>",
    "<script>",
    "<!--",
    "<nav>",
    "<a href=",
    "&#xD800;",
]


def to_plain_html(*lines: str) -> str:
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_texts(spark, rows, conflicting_columns="") -> list[str]:
    extracted_df = with_main_text(pages(spark, rows, conflicting_columns))
    return [row.text for row in extracted_df.sort("page_id").collect()]


@given(LINES, LINES)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        diagonal = (left[i] == right[j]) + lcs_length(i + 1, j + 1)
        return max(diagonal, lcs_length(i + 1, j), lcs_length(i, j + 1))

    indices = lcs_indices(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[index] in right_iter for index in indices)


@pytest.mark.parametrize(
    "html, lines",
    [
        ("<P>a &amp;lt;\n b&nbsp;<b>c</b>d<br>e<p>1 < 2", ["a &lt; b cd e", "1 < 2"]),
        (
            '<title>t</title><script>"</p><p>x"</script><!-- <p>y --><p title="a>b">z',
            ["z"],
        ),
        ("<header>h</header><p>x<aside>s</aside><form>f</form><footer>f", ["x"]),
        ("<p class='top-ad'>buy<p>x<span hidden>y</span><button>z</button>.", ["x."]),
        ("<div class='has-sidebar shadow'>x</div><div role=navigation>y</div>", ["x"]),
        (
            "out<main>in<article><header><h1>t</h1>by</header>x</article></main>",
            ["t", "x"],
        ),
        ("<article>x<div id=userComments><article>y</article></div></article>", ["x"]),
        ("<ul><li class=menu>m<li>x</ul><p><a href=/>one</a> | <a>two</a>", ["x"]),
        ("<div>offer</div><div class='wide post-content'><p>story</div>", ["story"]),
        ("<div id=content>a</div><div>a long story</div>", ["a", "a long story"]),
        ("<form><article>x</article></form>", ["x"]),
        ("<div class=sidebar-left>menu<article>x</article></div>", ["x"]),
        ("<article></article><div id=comments><article>y</article></div>", []),
        ("<b><nav>m</b>n</nav>x&#" + "9" * 5000 + ";<p y='", ["x�"]),
    ],
)
def test_parser_extracts_main_content_lines(html, lines):
    assert parse_page(html).main_lines() == lines


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join), st.sampled_from([1, 2000])
)
def test_malformed_html_yields_clean_lines(html, repetitions):
    assert all(
        line.encode() and line == line.strip()
        for line in parse_page(html * repetitions).lines
    )


def test_job_extracts_article_text_from_each_page(spark, corpus_dir):
    def extract_article(html):
        body = "".join(re.findall("(?s)<article>(.*)</article>", html or ""))
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", body)
        )
        return "\n\n".join(filter(None, blocks))

    page_rows = collect_rows(pq.read_table(f"{corpus_dir}/pages.parquet"))
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in page_rows
    ]
    result_df = jobs.extract_main_text(spark, corpus_dir).drop("n_shared_lines")
    assert sorted(collect_rows(result_df)) == sorted(expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_removes_per_section_boilerplate_on_large_host(spark):
    rows, expected = [], []
    for i in range(200):
        section = ("news", "shop")[i % 2]
        paragraphs = [generate_text(9, i), generate_text(9, i + 500)]
        html = to_plain_html(
            "Example Site",
            f"All {section}",
            paragraphs[0],
            "Read on",
            paragraphs[1],
            "Imprint",
        )
        rows.append((f"https://Example.test:80/{section}/{i}#{-i}", html))
        expected.append("\n\n".join(paragraphs))
    assert (
        extract_texts(spark, rows, "host path digest shared lines text given")
        == expected
    )


def test_removes_article_lines_only_if_shared_by_all_neighbours(spark):
    articles = [
        [generate_text(9, i), "Quoted by a few."][: 1 + (i < 2)] for i in range(8)
    ]
    rows = [
        (
            f"//a.test/{i}",
            f"<article>{to_plain_html(*paragraphs, 'Tell your friends.')}</article>",
        )
        for i, paragraphs in enumerate(articles)
    ]
    assert extract_texts(spark, rows) == [
        "\n\n".join(paragraphs) for paragraphs in articles
    ]


def test_keeps_lines_shared_with_duplicate_pages_or_other_hosts(spark):
    long_page_lines = [generate_text(5, i) for i in range(5000)]
    rows = [
        *[("http://a.test/1", to_plain_html("Menu", "Story"))] * 2,
        ("http://b.test/1", to_plain_html("Menu", "Other")),
        (None, to_plain_html("Menu", "Homeless")),
        ("no address", to_plain_html("Menu", "Lost")),
        ("http://c.test/1", to_plain_html(*long_page_lines)),
        ("http://c.test/1?print", to_plain_html(*long_page_lines, "Printed")),
        ("http://c.test/2", None),
    ]
    short_texts = [
        f"Menu\n\n{word}" for word in ("Story", "Story", "Other", "Homeless", "Lost")
    ]
    assert extract_texts(spark, rows) == [
        *short_texts,
        "\n\n".join(long_page_lines),
        "\n\n".join([*long_page_lines, "Printed"]),
        "",
    ]
