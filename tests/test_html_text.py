"""Tests for HTML text extraction. All pages are synthetic, including the malformed and adversarial ones."""

from html import unescape
from html.entities import html5

from hypothesis import given
from hypothesis import strategies as st

from emberline.functions.html_text import html_to_text
from tests import plain_python
from tests.support import assert_same_rows, evaluate

CASES = {
    None: "",
    "<p>a</p><P>b<b>c</b></P>": "a bc",
    "a<br/>b<span>c</span><param>d<pre>e": "a bcd e",
    '<script>x="</p>"</script>a &amp;lt; b': "a &lt; b",
    "<STYLE>p<q{}</STYLE >a<script>never closed": "a",
    "<script><!-- <script>a</script> b --></script>c": "c",
    "1 < 2 <3 <ann@mail.example> done<b": "1 < 2 <3 done",
    "<a href=\"x>y\" title='>' it's=ok>z</a>": "z",
    "<!DOCTYPE html>a<!-- <p> -->b<!-->c<?xml?>d</ x>e<!-- open": "abcde",
    "<title>a <b> &lt;</title>b": "a <b> < b",
    "<title>unclosed<p>text": "unclosed text",
    "<title>a<title>b</title>c<TITLE>d<b>e": "a<title>b c de",
    "<title>a</title><xmp><title></xmp>\x00\x04<textarea><title>&lt;": "a <title>\x00\x04<title><",
    "<xmp>a <b> c</xmp>": "a <b> c",
    "<IFRAME src=x><p>&amp;</iframe >&amp;<noembed><!--</noembed>-->": "<p>&amp;&<!---->",
    "a<noframes></noframe>&lt;<script>": "a</noframe>&lt;<script>",
    "<plaintext>&lt;</plaintext><p>": "&lt;</plaintext><p>",
    "&am<xmp>p;</xmp><textarea><textarea>&lt;<p>": "&amp;<textarea><<p>",
    "a\x00\x01b\x00<\x01c\x00&#1;\x00\x02": "a\x00\x01b\x00<\x01c\x00\x01\x00\x02",
    "<xmp>\x00\x02&lt;\x00\x03</xmp>": "\x00\x02&lt;\x00\x03",
    "&am<b>p; &lt;b&gt; &notit; &copy2024 &nosuch; & &#;": "&amp; <b> ¬it; ©2024 &nosuch; & &#;",
    "&#65&#x42;&#X1F642;&#128;&#0;&#xD800;&#99999999999999999999;": "AB🙂€���",
    " a&nbsp; \r\n\tb\x0bc d&#10;": "a b\x0bc d",
}
FRAGMENTS = [
    *(
        "<p>",
        "</P>",
        "<b>",
        "</b>",
        "<br/>",
        "<a href='>'>",
        '<div class="a b">',
        "<!-- <p> -->",
        "<!x>",
    ),
    *(
        "<script>1<2</script>",
        "<style>a{}</style>",
        "<title>t<i></title>",
        "< ",
        ">",
        " ",
        "\n",
        "word",
        "é",
    ),
    *("&amp;", "&amp", "&", "lt;", "&#228;", "&#x20ac", "&nbsp;", ";"),
]


def test_known_cases(spark):
    assert (
        dict(zip(CASES, evaluate(spark, html_to_text("value"), list(CASES)))) == CASES
    )


def test_decodes_all_named_entities(spark):
    pages = [f"[&{name}]" for name in html5 if not html5[name].isspace()]
    assert evaluate(spark, html_to_text("value"), pages) == [
        unescape(page) for page in pages
    ]


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=40,
        max_size=60,
    )
)
def test_matches_stdlib_parser(spark, pages):
    assert evaluate(spark, html_to_text("value"), pages) == [
        plain_python.html_to_text(page) for page in pages
    ]


def test_large_adversarial_pages_are_fully_parsed(spark):
    repeats = 100_000
    cases = {
        "<a " + "x='y' " * repeats + ">end": "end",
        "<!--" + "-" * repeats + "x-->end": "end",
        "<script><!--" + "<script>a</script>" * repeats + "--></script>end": "end",
        "<title>" * repeats + "end": "end",
        "<title>" * repeats + "</title>end": "<title>" * (repeats - 1) + " end",
        "<xmp>" * repeats + "end": "<xmp>" * (repeats - 1) + "end",
        "<b>\x00" * repeats + "end": "\x00" * repeats + "end",
        "<" * repeats + " end": "<" * repeats + " end",
        "&lt;" * repeats + " " * repeats + "end": "<" * repeats + " end",
    }
    assert evaluate(spark, html_to_text("value"), list(cases)) == list(cases.values())


def test_archived_pages_match_reference(archive):
    pages = archive.sql("SELECT page_id, html FROM pages")
    expected = [(page_id, plain_python.html_to_text(html)) for page_id, html in pages]
    assert_same_rows(archive.rows("html_to_text"), expected)
