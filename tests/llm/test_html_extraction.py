"""Test main text extraction on synthetic pages, with and without semantic markup."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from subtally.llm.html_blocks import Zone, parse_blocks
from subtally.llm.html_extraction import TemplateConfig, extract_main_text
from subtally.llm.queries import html_main_text
from tests.llm.support import (
    collect_by_id,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_page_texts(spark, pages, template=TemplateConfig(), host="site.example"):
    rows = [(n, f"https://{host}/{n}", page) for n, page in enumerate(pages)]
    rows_by_id = collect_by_id(
        extract_main_text(create_df(spark, PAGES_SCHEMA, rows), template)
    )
    return [rows_by_id[n].text for n in range(len(rows))]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a<b>b</b>c <i>d</i><br>e<p>f", ["abc d", "e", "f"]),
        (
            "<p> a &amp;amp; &lt;p&gt;\n&#233;&#xe9;&nbsp;1 < 2 ",
            ["a &amp; <p> éé 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p><p>x"</script><!-- <p>y --><STYLE>z</style >a',
            ["a"],
        ),
        ('<p title="a > b">c<p hidden>d<p style="display: none">e<p>f', ["c", "f"]),
        ("<nav><ul><li>a<li>b</nav>c</div></span>d<form>e</form><footer>f", ["c", "d"]),
        (
            '<div class="has-sidebar">a<span class="share-bar">b</span>c<div id=comments><article>d',
            ["ac"],
        ),
        ("<header>a</header><article><header>b</header><aside>c</aside>d", ["b", "d"]),
        (
            '<div><a href="/">Home</a> <a href="/a">About</a></div>see <a>this</a> page',
            ["see this page"],
        ),
        (f"a &#{'9' * 5000}; <p class='unclosed", ["a \ufffd"]),
    ],
    ids=[
        "inline",
        "references",
        "raw text",
        "hidden",
        "stray tags",
        "classes",
        "headers",
        "links",
        "broken",
    ],
)
def test_parses_content_blocks(page, expected):
    assert [
        block.text for block in parse_blocks(page) if block.zone != Zone.FURNITURE
    ] == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <b> </b> <li> </body> <nav> < > </ <!-- ' \" = & &# x <a".split()
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in parse_blocks("".join(fragments))
    )


@pytest.mark.parametrize("slice_bytes", [1 << 24, 3000])
def test_detects_template_without_semantic_markup_regardless_of_slice_size(
    spark, slice_bytes
):
    articles = [generate_text(n, 10 + 5 * n) for n in range(36)]
    articles += [articles[30]] * 3 + [replace_random_words(articles[30], 2, 1)]
    pages = [
        f"<div>{generate_text(100, 30)}</div><div>{article}</div><div>{generate_text(101 + n % 3, 12)}</div>"
        f"<div>{generate_text(200, 40)} page {n}</div>"
        for n, article in enumerate(articles)
    ]
    assert (
        extract_page_texts(spark, pages, TemplateConfig(slice_bytes=slice_bytes))
        == articles
    )


def test_removes_site_wide_notice_but_keeps_frequently_quoted_passage(spark):
    articles = [
        f"{generate_text(n, 80)}{f'<p>{generate_text(100, 30)}' * (n % 3 == 0)}"
        for n in range(12)
    ]
    notice = generate_text(200, 15)
    pages = [
        f"<article><p>{text}<p>{notice}</article><div>{generate_text(300 + n, 20)}"
        for n, text in enumerate(articles)
    ]
    assert extract_page_texts(spark, pages) == [
        article.replace("<p>", " ") for article in articles
    ]


def test_keeps_text_repeated_within_page_or_across_hosts(spark):
    texts = [
        f"{generate_text(n, 50)}<p>{generate_text(99, 20)}<p>{generate_text(99, 20)}"
        for n in range(3)
    ]
    rows_by_id = collect_by_id(
        extract_main_text(
            create_df(
                spark,
                PAGES_SCHEMA,
                [(n, f"http://{n}.example", t) for n, t in enumerate(texts)],
            )
        )
    )
    assert [rows_by_id[n].text for n in range(3)] == [
        text.replace("<p>", " ") for text in texts
    ]


def test_query_extracts_full_text_of_every_article(spark, data_dir):
    rows_by_id = collect_by_id(html_main_text(spark, str(data_dir / "sf0.01")))
    for page in pq.read_table(data_dir / "sf0.01" / "pages.parquet").to_pylist():
        article = page["html"].partition("<article>")[2].rpartition("</article>")[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert rows_by_id.pop(page["page_id"])[1:4] == (page["url"], text, len(text))
    assert not rows_by_id


def test_edge_case_rows(spark):
    long_text = generate_text(1, 120_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, None, "<nav>a"),
        (4, "::", "<a\xa0b><x\xa0y>" * 5000 + long_text),
    ]
    rows += [(None, "x", "x")]
    rows += [(5, "http://a.example", generate_text(2, 30))] * 2 + [
        (6, "HTTP://A.example:80/", generate_text(2, 30))
    ]
    rows_by_id = collect_by_id(
        extract_main_text(
            with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows))
        )
    )
    assert {n: row.text for n, row in rows_by_id.items()} == {
        1: "",
        2: "",
        3: "",
        4: long_text,
        5: generate_text(2, 30),
        6: generate_text(2, 30),
    }


def test_empty_input_and_host_without_text(spark):
    assert extract_page_texts(spark, []) == []
    assert extract_page_texts(spark, [None, "<p>"]) == ["", ""]
