"""Tests for HTML main-text extraction. All pages and URLs are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hubloom.llm import queries
from hubloom.llm.html_extraction import extract_main_text, host_of
from hubloom.llm.html_page import Page
from tests.comparison import assert_rows_equal
from tests.frames import evaluate, create_df
from tests.llm.documents import random_text, stored_rows, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.mark.parametrize(
    "source, text",
    [
        ("", ""),
        ("plain  text", "plain text"),
        ("<p>a&amp;b &#233;&lt;i&gt;\n x<b>y</b><br>z<p>next", "a&b é<i> xy z|next"),
        (
            "<title>t</title><style>p{}</style><script>'</p>'</script><!-- c --><p>a",
            "a",
        ),
        ("<div>a<p>b</p>c</div><ul><li>d<li>e<ul><li>f</ul></ul>", "a|b|c|d|e|f"),
        ("<table><tr><td class=ad>x<td>a<tr><td>b</table>", "a|b"),
        (
            "<header><h1>x</h1></header><nav>x</nav><p>a</p><aside>x</aside><footer>x",
            "a",
        ),
        (
            "<p>a<span hidden>x</span><span style='display: none'>x</span><button>x</button>",
            "a",
        ),
        (
            "<div id=cookieBar>x</div><div class='a side_ad'>x</div><p class=reader>a",
            "a",
        ),
        ("<form><label>x</label></form><div role=navigation>x</div><p>a", "a"),
        (
            "<p>x</p><article><header><h1>a</h1></header><p>b<footer>x</footer></article>",
            "a|b",
        ),
        (
            "<article><h1>a</h1></article><div id=comments><article>x x x</article></div>",
            "a",
        ),
        ("<main><h1>a</h1><article><p>b</article></main><p>x", "a|b"),
        (
            "<form><div class=sidebar-left><h1>a</h1><p>b b b</div><p class=ad>x</form>",
            "a|b b b",
        ),
        ("<body class=cookie><div class=has-sidebar><h2 id=related-work>a</h2>", "a"),
        (
            "<div><a href=/>x</a> | <a href=/>xxxxxxxx</a></div><p><a>a</a> <a>b</a>",
            "a b",
        ),
        (
            "<div>x</div><div><div><h1>a title</h1></div><p>b b b</div><div>x x",
            "a title|b b b",
        ),
        ("<div>a long story</div><article>b</article>", "a long story|b"),
        ("<pre>a <span class=comment># b</span></pre>", "a # b"),
        pytest.param(
            f"&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA", id="endless numbers"
        ),
        ("</div><![if x]><![oops[ ]]><p>a</b></p></body><p>b", "a|b"),
    ],
)
def test_extracts_main_text_from_page(source, text):
    assert Page(source).main_text() == text.replace("|", "\n\n")


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>[]&#;=' pax", "</", "<!", "--", "li", "nav", "script", "h1"]
        )
    )
)
def test_parses_arbitrary_input_and_normalizes_whitespace(parts):
    text = Page("".join(parts)).main_text()
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_host_ignores_case_scheme_user_and_port(spark):
    urls = [
        "HTTPS://u@A.example:80/x",
        "//a.example?q",
        "http://[::1]/",
        "no host",
        None,
    ]
    hosts = ["a.example", "a.example", "[::1]", None, None]
    assert evaluate(spark, host_of, "url string", zip(urls)) == hosts


def test_removes_unlabelled_subtrees_only_when_repeated_across_a_host(spark):
    def build_page(n: int, *boilerplate: str) -> str:
        blocks = "".join(f"<p>{block}</p>" for block in (f"story {n}", *boilerplate))
        return f"<div data-n={n}>Welcome  <b>home</b></div><div>{blocks}</div>"

    boilerplate = [["Write to us."], ["Write to us.", "Well."]]
    rows = [
        *(
            (n, f"http://big.example/{n}", build_page(n, *boilerplate[n % 2]))
            for n in range(8)
        ),
        *(
            (n, f"http://small.example/{n}", build_page(n, "Write to us."))
            for n in (10, 11)
        ),
        *((n, f"http://mirror.example/{n}", build_page(20)) for n in range(20, 30)),
    ]
    expected = [
        *((n, f"story {n}" + "\n\nWell." * (n % 2)) for n in range(8)),
        *((n, f"Welcome home\n\nstory {n}\n\nWrite to us.") for n in (10, 11)),
        *((n, "Welcome home\n\nstory 20") for n in range(20, 30)),
    ]
    assert_rows_equal(
        extract_main_text(create_df(spark, PAGES_SCHEMA, rows)).drop("url"), expected
    )


def test_query_returns_exactly_the_article_blocks(spark, sample_dir):
    expected = []
    for page_id, url, source in stored_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.html_extraction(spark, sample_dir), expected)


def test_handles_nulls_long_pages_duplicates_and_column_collisions(spark):
    long_text = random_text(1, 200_000)
    url = "http://a.example/"
    rows = [(1, None, "<p>a"), (2, url, None), (3, url, ""), (3, url, "")]
    pages = create_df(
        spark, PAGES_SCHEMA, [*rows, (None, url, "<div>" * 20_000 + long_text)]
    )
    expected = [
        (1, None, "a"),
        (2, url, ""),
        (3, url, ""),
        (3, url, ""),
        (None, url, long_text),
    ]
    assert_rows_equal(extract_main_text(with_clashing_columns(pages)), expected)


def test_handles_empty_input(spark):
    assert extract_main_text(create_df(spark, PAGES_SCHEMA, [])).collect() == []
