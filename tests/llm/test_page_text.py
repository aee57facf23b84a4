from __future__ import annotations

import pytest

from ordermill.llm.page_text import extract_text, visible_text

PAGES = {
    "<p>One<p>Two <b>bold</b>\n text": "One\n\nTwo bold text",
    "<ul><li>a<li>b<ol><li>c<li>d</ol></ul>": "- a\n- b\n  1. c\n  2. d",
    "<table><tr><th>Name<th>N<tr><td>ann<td>1<tr><td>bo<td>22</table>": "Name | N\nann  | 1\nbo   | 22",
    "a<br>b<script>x()</script><style>p{}</style><!-- no -->": "a\nb",
    "<div style='display: none'>no</div><div hidden>no<p>no</div><div>yes &amp; &eacute;</div>": "yes & é",
    "<pre>  keep\n   this</pre>": "  keep\n   this",
    "<title>t</title><body>text</span></div></p> goes on <": "text goes on <",
    "<head><title>t</title><h1>A</h1><p>B": "A\n\nB",
    "<head> <meta charset=utf-8>\n<script>x()</script>Text<p>B": "Text\n\nB",
    "<p>A<head><p>B": "A\n\nB",
    "<table><td><p>One</p><p>Two</p><td>x<tr><td><ul><li>a<li>b</ul><td>y</table>": "One | x\n\nTwo\n- a | y\n- b",
    "<table><td><h1>T</h1><table><tr><td>a<td>b<tr><td>cc<td>d</table>end</table>": "T\n\na  | b\ncc | d\n\nend",
    "<table><form><tr><td>a<br>b<div><td>c<p>d</table>": "a | c\nb\n  | d",
    "<p style='backface-visibility: hidden; background: url(a;display:none)'>A": "A",
    "<div style='visibility: hidden'>no<p style='Visibility: visible'>yes<b>!</b></div>": "yes!",
    "<ul style='visibility:hidden'><li>no<li>no <i style='visibility:visible'>yes</i></ul>": "  yes",
    "<pre style='visibility:hidden'>no</pre><p hidden style='display:block'>A<p style='display:none;visibility:visible'>no": "A",
    "<p style='display:none !important; display:block'>no<p style='display:none; display:inline'>A": "A",
    "<table><tr><td>A<tr style='visibility:collapse'><td>no<td>no<tr><td>B</table>": "A\nB",
    "": "",
    None: "",
}


@pytest.mark.parametrize("html", PAGES)
def test_layout(html):
    assert visible_text(html) == PAGES[html]


def test_deep_nesting_and_long_pages():
    assert visible_text("<div>" * 5_000 + "deep") == "deep"
    assert visible_text("<table><tr><td>" * 1_000 + "deep") == "deep"
    assert len(visible_text("<p>word</p>" * 20_000).split()) == 20_000


def test_cells_below_a_cell_that_spans_rows():
    html = "<table><tr><td rowspan=3>all<td>a<td>1<tr><td>b<td>2<tr><td colspan=2>c<tr><td>next<td>d<td>4</table>"
    assert visible_text(html) == "all  | a | 1\n     | b | 2\n     | c |\nnext | d | 4"
    assert visible_text("<table><td rowspan=99999>x<td>y<tr><td>z</table>") == "x | y\n  | z"


def test_a_long_cell_does_not_widen_its_column():
    page = "<table><tr><td>" + "long " * 10_000 + "<td>1" + "<tr><td>a<td>2" * 3_000 + "</table>"
    text = visible_text(page)
    assert len(text) < 2 * len(page) and text.count("long") == 10_000
    assert text.splitlines()[1:] == ["a | 2"] * 3_000


def test_table_of_pages(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old"), (1, "<p>a", "old"), (2, None, None)], "page_id long, html string, text string")
    got = extract_text(pages)
    assert got.columns == ["page_id", "text"]
    assert sorted(map(tuple, got.collect())) == [(1, "a"), (1, "a"), (2, "")]
    assert extract_text(pages.limit(0)).count() == 0
