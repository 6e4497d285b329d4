"""Test main text extraction from HTML. All sites, articles and reader comments are synthetic."""

import html
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from silverreel.llm.html_extraction import lcs_indices, extract_main_text
from silverreel.llm.page_lines import select_article_lines, extract_page_lines
from silverreel.llm.reports import page_texts
from tests.llm.corpora import make_df, generate_text, sample_rows, as_multiset

PAGES_SCHEMA = "page_id long, url string, html string"
FRAGMENTS = "<p> </p> <div> </div> <b> </b> <a </a> <article> </article> <h1> <nav> <li> <br> <!-- < > = x &# 9".split()


def extract_by_markup(page):
    return " ".join(
        line.text
        for line in select_article_lines(
            [line for line in extract_page_lines(page) if not line.is_furniture]
        )
    )


def texts(spark, rows):
    result = extract_main_text(make_df(spark, rows, PAGES_SCHEMA)).collect()
    assert all(row.n_chars == len(row.text) for row in result)
    return as_multiset((row.page_id, row.text) for row in result)


def unmarked_page(site, *paragraphs):
    """Build a page whose boilerplate cannot be identified by tag or class."""
    return "".join(
        f"<p>{line}</p>"
        for line in (
            f"Welcome to {site}",
            *paragraphs,
            generate_text(site, 80),
            "All rights reserved",
        )
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.integers(0, 5), max_size=14), st.lists(st.integers(0, 5), max_size=14)
)
def test_lcs_indices_finds_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    positions = lcs_indices(left, right)
    remaining = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(left[position] in remaining for position in positions)


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a&amp;b &lt;i&gt;\n &#233;&#x1F600;<b>c</b>d<br>e</p>1 < 2",
            "a&b <i> é😀cd e 1 < 2",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">kept',
            "kept",
        ),
        (
            "<header>h</header><nav>n</nav><p>kept<aside>a</aside><form>f</form><footer>f</footer>",
            "kept",
        ),
        (
            '<div class="top-ad">a</div><p class="lead">kept <span hidden>h</span>too</p><div id="userComments">c',
            "kept too",
        ),
        (
            "<article><header><h1>Title</h1>by x</header><p>body<article>comment</article></article>other",
            "Title body",
        ),
        (
            '<form><div class="has-sidebar"><article><h1>T</h1><p>body</article><div class="sidebar">s</div>',
            "T body",
        ),
        (
            '<article><p>see <a href="/a">this</a><ul><li>item<li><a href="/b">more</a></ul></article>',
            "see this item",
        ),
        (
            "<div>teaser</div><div><h1>Title</h1><div><p>the long body text</p></div></div><div>x</div>",
            "Title the long body text",
        ),
        ("<article>teaser</article><article><h1>T</h1>body</article>", "T body"),
        (
            '<div class="with-sidebar"><h1>T</h1><p>the body</p><p class="sidebar">s</p></div>',
            "T the body",
        ),
        ("<form><p>one<p>two<p>three</form>", "one two three"),
        (
            '<header><h1><a href="/">Site</a></h1></header><div class="post-header"><h1>T</h1>by x</div><p>b',
            "T b",
        ),
        ("<header><h1>Site</h1></header><div><h1>T</h1><p>body</div>", "T body"),
        (
            '<table><tr><td><a href="/a">menu</a><td><h1>T</h1><p>body<td>aside</table>',
            "T body",
        ),
        ("<nav>only a menu</nav><header><h1>Site</h1></header>", ""),
        ("&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", "� A"),
        ("<div>" * 50_000 + "deep", "deep"),
    ],
    ids=range(17),
)
def test_markup_only_extraction(page, text):
    assert extract_by_markup(page) == text


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "<span class=ad>", "</span>", "<main>", " ", '"']),
        max_size=25,
    ).map("".join)
)
def test_parses_arbitrary_markup_and_normalizes_whitespace(page):
    assert extract_by_markup(page) == " ".join(extract_by_markup(page).split())


def test_page_diff_removes_unmarked_boilerplate_per_site_section(spark):
    sections = [f"https://big.example/{name}" for name in ("news", "sport")] * 300 + [
        "http://small.example/x"
    ] * 2
    rows = [
        (n, f"{section}/{n:04d}#top", unmarked_page(section, generate_text(n, 20)))
        for n, section in enumerate(sections)
    ]
    assert texts(spark, rows) == as_multiset(
        (n, generate_text(n, 20)) for n in range(len(rows))
    )


def test_duplicates_versions_and_quotes_are_not_treated_as_boilerplate(spark):
    bodies = [
        generate_text(1),
        generate_text(1),
        generate_text(2),
        generate_text(3),
        generate_text(4),
    ]
    rows = [
        (n, f"https://a.example/{n}", unmarked_page("a", body))
        for n, body in enumerate(bodies)
    ]
    rows += [
        (10 + n, "https://b.example/same", f"<p>story</p><p>version {n}</p>")
        for n in range(2)
    ]
    quote_template = (
        "<article><p>{}</p><p>a quote</p><div class='box'>Follow us</div></article>"
    )
    rows += [
        (20 + n, f"https://c.example/{n}", quote_template.format(n)) for n in range(3)
    ]
    other_expected = [
        (10, "story version 0"),
        (11, "story version 1"),
        *((20 + n, f"{n} a quote") for n in range(3)),
    ]
    assert texts(spark, rows) == as_multiset([*enumerate(bodies), *other_expected])


def test_site_wide_paragraph_is_removed_as_boilerplate(spark):
    rows = [
        (
            n,
            f"https://a.example/{n}",
            f"<article><p>story {n}</p><p>Like this? Pay us.</p></article>",
        )
        for n in range(9)
    ]
    assert texts(spark, rows)[1:-1] == [(n, f"story {n}") for n in range(1, 8)]


def test_edge_cases_and_empty_table(spark):
    paragraphs = [generate_text(seed, 5) for seed in range(20_000)]
    rows = [
        (1, None, "<p>a"),
        (2, "no host", "<p>b"),
        (None, "http://x/1", None),
        (3, "http://x/2", ""),
        (None, None, None),
    ]
    rows += [
        (4, "http://x/3", "<p>c"),
        (4, "http://x/3", "<p>c"),
        (4, "http://x/3", "<p>d"),
        (5, "http://x/4", "<p>".join(paragraphs)),
    ]
    expected = [
        (1, "a"),
        (2, "b"),
        (None, ""),
        (3, ""),
        (None, ""),
        (4, "c"),
        (4, "c"),
        (4, "d"),
        (5, " ".join(paragraphs)),
    ]
    assert texts(spark, rows) == as_multiset(expected)
    assert texts(spark, []) == []


def test_report_matches_article_element_on_sample_data(spark, data_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.sub("</?b>", "", inner_html))
            ).split()
        )

    expected = [
        (page_id, url, extract_article_text(page))
        for page_id, url, page in sample_rows(
            data_dir, "pages", "page_id", "url", "html"
        )
    ]
    assert as_multiset(
        row[:3] for row in page_texts(spark, f"{data_dir}/sf0.01").collect()
    ) == as_multiset(expected)
