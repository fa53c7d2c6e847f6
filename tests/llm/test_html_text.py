"""Tests for text extraction from well-formed and malformed synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given as given_examples
from hypothesis import settings
from hypothesis import strategies as st

from closecall.llm import queries
from closecall.llm.corpus import TABLE_SCHEMAS
from closecall.llm.html_text import extract_text, render
from tests.llm.support import read_input_rows, with_conflicting_columns
from tests.support import assert_rows, get_query_plan

RENDER_CASES = {
    "<h1>Title</h1><p>One\n  <b>bold</b>, two<p>a<br>b<br><br>c": "Title\n\nOne bold, two\n\na\nb\n\nc",
    "<div>a</div><div><div>b</div></div>c<span> d </span>e<hr>f": "a\nb\nc d e\n\nf",
    "<p><b>never closed<br><p>next": "never closed\n\nnext",
    "<b><p>one</b> line</p>": "one line",
    "<ul><li>a<ul><li>b<br>c</ul><li><p>d</ul>after": "* a\n  * b\n    c\n\n* d\n\nafter",
    "<ol start=9><li>a<li hidden>x<li>b<li value='20'>c<li></ol>": "9. a\n10. b\n20. c",
    "<dl><dt>term<dd>meaning<dt>other</dl><blockquote>quoted</blockquote>": "term\n  meaning\nother\n\n  quoted",
    "x<pre>\n  if a:\n      b\n</pre>y": "x\n\n  if a:\n      b\n\ny",
    "1 &lt; 2 &amp;&amp; a < b &copy; &#x41;&nbsp;&bogus;": "1 < 2 && a < b © A\u00a0&bogus;",
    "<head><title>t</title><style>p{}</style><script>a='</p><p>x'</script><body>seen<!-- <p>no -->": "seen",
    "<p hidden>a<p style='color: red; DISPLAY: none !important'>b<p>c<template><p>d</template>": "c",
    "<div style=visibility:hidden>a <i style='visibility:visible'>b</i></div>": "b",
    "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>": "a\nc",
    "<a title='1 > 0' href=x/>a</a><span style='display:block'>b</span><svg><path d='' /></svg>c": "a\nb\nc",
    "<table><caption>Stock<tr><th>Item<th>Count<tr><td>Blueberries<td align=right>7</table>": (
        "Stock\nItem         Count\nBlueberries      7"
    ),
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide cell<tr><td><td>d<br>e<td>f</table>": (
        "a  b  c\n   wide cell\n   d  f\n   e"
    ),
    "<table><tr><td>日本<td>x<tr hidden><td>gone<tr><td>a<td><table><td>y<td>z</table></table>": "日本  x\na     y  z",
    "text <!-- never closed": "text",
    "text <a href='never closed": "text",
}

# STYLESHEET_CASES maps each stylesheet to the expected visible text of this page.
STYLED_PAGE = "<div id=top class='box wide'>a <i class=x>b</i> <b><i class='x y' style=display:inline>c</i></b></div>d"
STYLESHEET_CASES = {
    "p {margin: 0} .other, #other, .X {display: none}": "a b c\nd",
    "@import 'x'; /* .box {} */ span, DIV.box.wide {DISPLAY: none}": "d",
    ".x {display: none}": "a c\nd",
    ".x {display: none !important} #top .x {display: inline}": "a\nd",
    "#top {display: inline} .box {display: none}": "a b cd",
    "div {display: none} div {display: block}": "a b c\nd",
    "html body .box i {visibility: hidden}": "a\nd",
    ".box > i {visibility: hidden}": "a c\nd",
    "div {visibility: hidden} .y {visibility: visible}": "c\nd",
    "div:hover, div[lang], i + b, body {display: none}": "a b c\nd",
    "@media print {div {display: none}} @media (max-width: 600px) {b {display: none}}": "a b c\nd",
    "div, b {display: none} @media screen and (min-width: 768px) {.wide {display: block}}": "a b\nd",
    "}} . {display: none} b {display: none": "a b c\nd",
}

TAGS = "p div b ul ol li table tr td th tbody caption colgroup pre br dd h1 a option form".split()
TAG_SOUP = st.lists(
    st.sampled_from(
        [
            *(f"<{tag}>" for tag in TAGS),
            *(f"</{tag}>" for tag in TAGS),
            *[" word "] * 12,
        ]
    )
)


@pytest.mark.parametrize("page", RENDER_CASES)
def test_renders_expected_layout(page):
    assert render(page) == RENDER_CASES[page]


@pytest.mark.parametrize("sheet", STYLESHEET_CASES)
def test_applies_css_cascade(sheet):
    assert render(f"{STYLED_PAGE}<style>{sheet}</style>") == STYLESHEET_CASES[sheet]
    assert render(f"<style media=print>{sheet}</style>{STYLED_PAGE}") == render(
        STYLED_PAGE
    )


@given_examples(
    st.lists(
        st.sampled_from(
            [*"{};:,>.#*! @", "/*", "@media", "div", "i", "text-align:left"]
        )
    )
)
@settings(max_examples=400, deadline=None)
def test_malformed_stylesheet_does_not_hide_text(fragments):
    assert render(f"<style>{''.join(fragments)}</style>{STYLED_PAGE}") == render(
        STYLED_PAGE
    )


def test_applies_every_rule_in_large_stylesheet():
    sheet = "".join(f".c{n} b {{display: none}}" for n in range(20_000))
    text = render(
        f"<style>{sheet}</style>"
        + "".join(f"<p class=c{n}>w<b>gone</b>" for n in range(20_000))
    )
    assert text.split() == ["w"] * 20_000


@given_examples(TAG_SOUP, st.text("<>/!-='\"&#; ap\n[?"))
@settings(max_examples=400, deadline=None)
def test_preserves_visible_words_in_malformed_html(fragments, noise):
    assert render("".join(fragments) + noise).count("word") == fragments.count(" word ")


@pytest.mark.parametrize(
    "unit",
    ["<div>w ", "<table><td>w ", "<ul><li>w ", "<td colspan=999>w", "w&#" + "9" * 5000],
)
def test_pathological_html_preserves_words_with_bounded_output_size(unit):
    text = render("<table>" + unit * 2000)
    assert text.count("w") == 2000 and len(text) < 2000 * 500


def test_handles_edge_case_rows_without_shuffle(spark):
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", "<p>a"),
        (2, "u", "<p>a"),
        (3, "u", "<p>long text" * 50_000),
    ]
    texts = extract_text(
        with_conflicting_columns(
            spark.createDataFrame(rows, TABLE_SCHEMAS["pages"]), "text"
        )
    )
    assert "Exchange" not in get_query_plan(texts)
    expected = [
        (None, ""),
        (1, ""),
        (2, "a"),
        (2, "a"),
        (3, "\n\n".join(["long text"] * 50_000)),
    ]
    assert_rows(texts.select("page_id", "text"), expected)
    assert extract_text(spark.createDataFrame([], TABLE_SCHEMAS["pages"])).isEmpty()


def test_page_texts_query_returns_exactly_the_visible_words(spark, data_dir):
    texts = {
        row["page_id"]: row["text"]
        for row in queries.page_texts(spark, data_dir).collect()
    }
    for page in read_input_rows(data_dir, "pages"):
        body = re.sub(
            r"<head>.*?</head>|<!--.*?-->", "", page["html"] or "", flags=re.DOTALL
        )
        stripped = re.sub(
            r"<[^>]*>?", " ", re.sub(r"<li>(?=<a[^>]*>[^<])", " * ", body)
        )
        assert texts[page["page_id"]].split() == html.unescape(stripped).split()
