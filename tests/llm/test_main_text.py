"""Test article extraction on synthetic pages with a variety of layouts."""

import re
import time
from html import unescape

import pytest

from emberline.llm import queries
from emberline.llm.main_text import extract_main_text, main_text
from emberline.operators.frames import create_small_dataframe
from tests.llm.corpus import make_prose, with_clashing_columns
from tests.support import assert_same_rows

LINES = [
    ", ".join(make_prose(9, 10 * line_idx + clause_idx) for clause_idx in range(3))
    + "."
    for line_idx in range(4)
]
FIRST, SECOND = (
    "".join(f"<p>{line}</p>" for line in half) for half in (LINES[:2], LINES[2:])
)
BODY = FIRST + SECOND
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{make_prose(5, n)}</a>' for n in range(12))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>reader</b><p>{', '.join(make_prose(8, n + k) for k in range(5))}</p></div>"
    for n in range(30)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article><aside>{COMMENTS_HTML}</aside>",
    "named": f'<div id="menu">x</div><div class="post">{BODY}</div><div class="userComments">{COMMENTS_HTML}</div>',
    "unnamed": f"<div>{LINKS}</div><div><div>{BODY}</div><div>{LINKS}<p>Buy now</p></div></div><div>All rights</div>",
    "table": f"<table><tr><td>{LINKS}<td>{'<br><br>'.join(LINES)}<td>Buy now<tr><td>All rights</table>",
    "split": f'<div><div class="a">{FIRST}</div><div class="b">Buy now</div><div class="a">{SECOND}</div></div>',
    "sections": f"<div>{LINKS}</div><div><section><div>{FIRST}</div></section><section>{SECOND}</section></div>",
    "divs as paragraphs": f"<div>Welcome</div><div>{''.join(f'<div>{line}</div>' for line in LINES)}</div>",
    "interrupted": f'<article>{FIRST}<div class="ad-slot">Buy</div><form><p>Join</p></form>{LINKS}{SECOND}</article>',
    "inner comments": f'<article>{BODY}<section id="comments"><article>{COMMENTS_HTML}</article></section></article>',
    "page in a form": f'<form><div class="sidebar-left"><main>{BODY}</main><div class="sidebar">x</div></div></form>',
    "unnamed comments": f"<main><article>{BODY}</article><div>Buy now</div><div>{COMMENTS_HTML}</div></main>",
    "hidden": f'<div role="dialog">{COMMENTS_HTML}</div><div>{BODY}<p hidden>x<p style="DISPLAY: none">y</div>',
    "unclosed": f"<head><title>t</title><body><div><p><b>{'<p><i>'.join(LINES)}",
    "plain": "<br>".join(LINES),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == LINES


def test_preserves_all_article_content():
    html = f"""<article class="tag-social"><header><h1 id="on-ads">On  ads</h1></header><p>a<b>b</b>
        c&nbsp;&amp;lt;&#x41;&#{"9" * 5000};<script>if (a<b) x("</p>")</script><!-- <p>no</p> --> 1 < 2
        <p><a href="/x" title="a > b">only a link</a></p><ul><li>one<li>two</ul><blockquote>{BODY}</blockquote>
        <table><tr><td>cell<td><a href="/y">linked cell</a></table><pre> x = 1 </pre></article>"""
    expected = [
        "On ads",
        "ab c &lt;A� 1 < 2",
        "only a link",
        "one",
        "two",
        *LINES,
        "cell",
        "linked cell",
        "x = 1",
    ]
    assert main_text(html).split("\n") == expected


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<b>x",
        "</b><p>",
        "<a ",
        '<a x="',
        "<!--",
        "<script>",
        "&",
        "<i><div></i>",
    ],
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    main_text(piece * 50_000)
    assert time.process_time() - start_time < 5


def test_handles_edge_case_pages(spark):
    paragraphs = [f"paragraph {i}" for i in range(60_000)]
    pages = [
        None,
        "",
        "<nav>menu</nav><footer>end</footer>",
        "word",
        "word",
        "<p>".join(["", *paragraphs]),
    ]
    pages_df = with_clashing_columns(
        create_small_dataframe(spark, list(enumerate(pages)), "text int, html string")
    )
    actual = (
        extract_main_text(pages_df.selectExpr("*", "text AS page"))
        .orderBy("page")
        .collect()
    )
    assert [row.text for row in actual] == [
        "",
        "",
        "",
        "word",
        "word",
        "\n".join(paragraphs),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_sample_matches_article_element_text(spark, sample):
    expected = []
    for page_id, url, html in sample.sql("SELECT page_id, url, html FROM pages"):
        blocks = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", html)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_articles(spark, sample.folder), expected)
