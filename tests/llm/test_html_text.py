"""Tests for HTML-to-text rendering. All markup is synthetic, and much of it is intentionally malformed."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_df, get_physical_plan, table_rows
from touchline.llm import queries
from touchline.llm.html_layout import render
from touchline.llm.html_text import render_pages
from touchline.llm.html_tree import Page

LAYOUT_CASES = {
    "<h1>Title</h1><p>One\n  <b>bold</b>ly <p>Two<br>lines<div>a</div><div>b</div>": (
        "Title\n\nOne boldly\n\nTwo\nlines\n\na\nb"
    ),
    "a<br><br><br>b</p>c<hr>d": "a\n\nb\n\nc\n\nd",
    "<pre>\n  x &lt; 1\n\n\ty</pre>1 < 2 &amp 3&nbsp;&#x41;": "  x < 1\n\n\ty\n\n1 < 2 & 3 A",
    "<ul><li>a<li>b<br>c<ol start=9><li>d<li><p>e</ol><li>f</ul>g": "- a\n- b\n  c\n  9. d\n\n  10. e\n\n- f\n\ng",
    "<ol reversed><li>a<li>b</ol><ol><li hidden>x<li>c<li value=7>d<li>e": "2. a\n1. b\n\n1. c\n7. d\n8. e",
    "<dl><dt>term<dd>sense<dt>next</dl><blockquote>said<br>so</blockquote>": "term\n  sense\nnext\n\n  said\n  so",
    "<table><th>Name<th>N<tr><td>Bartholomew<td>1<tr><td>日本<td>22</table>": (
        "Name        | N\nBartholomew | 1\n日本        | 22"
    ),
    "<table><tr><td rowspan=2>a<td>bb<td>c<tr><td>d<td>e<tr><td colspan=2>wide one<td>f": (
        "a | bb   | c\n  | d    | e\nwide one | f"
    ),
    "<table>stray<tfoot><td>foot<tbody><td>two<br>lines<td>x<caption>Top</table>": (
        "stray\n\nTop\ntwo   | x\nlines |\nfoot"
    ),
    "<table><td>out<td><table><td>a<td>b<tr><td>ccc<td>d</table><td>z</table>": "out | a   | b | z\n    | ccc | d |",
    "<td>no</td> <tr>table<span style='display:block'>own</span><div style='display: inline'>line</div>s": (
        "no table\nown\nlines"
    ),
    "<b><p>bold</b> goes on<p>next</i></div>": "bold goes on\n\nnext",
}

VISIBILITY_CASES = {
    "<!DOCTYPE html><head><title>t</title><script>'</p>'</SCRIPT><style>p{}</style>a<!-- <p>b --><?x?>c": "ac",
    "<a title='x > y' href=/b?c=d>link</a><template><p>x</template><noscript>x</noscript>": "link",
    "<p hidden>x<p>a<li style='DISPLAY : none'>x<li>b": "a\n\n- b",
    "<div style='visibility:hidden'>x<i style='visibility:visible'>a</i></div><i style='opacity:0'>x</i>": "a",
    "<i style='opacity:0.5;font-size:0.9em' aria-hidden=true>a</i><i style='font-size:0px'>x</i>": "a",
    "<p class='x y'>x<p class=y id=z>a<p class=y style='display:block'>b<style>.y{display:none} #z{display:block}": (
        "a\n\nb"
    ),
    "<style>/* p{display:none} */ @media print { p{display:none} } nav p{display:none}</style><p>a": "a",
    "<details><summary>a</summary>x</details><details open>b</details><dialog>x</dialog>": "a\nb",
    "<input type=hidden value=x><input type=submit value='A &amp; B'><svg><title/><desc>x</desc></svg>": "A & B",
    "<p><b hidden>x<p>x</b>a<table><tr hidden><td>x<tr><td hidden>x<td>b": "a\n\nb",
    "<body hidden>x": "",
    "a<p class='never closed>x": "a",
}


@pytest.mark.parametrize(("markup", "text"), (LAYOUT_CASES | VISIBILITY_CASES).items())
def test_render_matches_browser_layout_and_visibility(markup, text):
    assert render(Page(markup)) == text


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                f"<{slash}{tag}>"
                for slash in ("", "/")
                for tag in "table caption tbody tr td p div ul li dd h1 b pre button select".split()
            ]
            + [
                "<a href=x>",
                "</a>",
                "<td colspan=2 rowspan=0>",
                "<option>",
                "<br>",
                "<col>",
                *["{}"] * 9,
            ]
        ),
        max_size=40,
    )
)
def test_malformed_html_never_drops_or_duplicates_words(fragments):
    words = [f"w{index}x" for index in range(fragments.count("{}"))]
    assert sorted(
        re.findall(r"w\d+x", render(Page("".join(fragments).format(*words))))
    ) == sorted(words)


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<ul><li>x",
        "<table><td>x",
        "<p><b id=1>x",
        "<i>x</u>",
        "x<td>",
        "x<tr><td rowspan=0>",
    ],
)
def test_runtime_and_output_size_stay_linear_on_adversarial_pages(unit):
    start_time = time.process_time()
    text = render(
        Page("<table><td>" + unit * 20_000 + "&#" + "9" * 9999 + "<a " * 20_000)
    )
    assert (
        text.count("x") == 20_000
        and len(text) < 100 * 20_000
        and time.process_time() - start_time < 20
    )


def test_query_extracts_all_text_from_every_page(spark, sample_dir):
    def extract_word_chars(markup):
        return re.sub(
            r"\W",
            "",
            html.unescape(
                re.sub(r"(?s)<head>.*</head>|<!--.*?-->|<[^>]*>", "", markup)
            ),
        )

    result_df = queries.page_texts(spark, sample_dir)
    actual = {row.page_id: re.sub(r"\W", "", row.text) for row in result_df.collect()}
    assert actual == {
        page["page_id"]: extract_word_chars(page["html"])
        for page in table_rows(sample_dir, "pages")
    }
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("rendered(") == 1
    )


def test_handles_nulls_duplicates_column_name_collisions_and_empty_input(spark):
    page = (1, "<title> A\nB </title>x", 1, "kept")
    pages_df = make_df(
        spark,
        "page_id long, html string, text long, shown string",
        [page, page, (None, None), (2, "")],
    )
    assert [
        (row.page_id, row.shown, row.title, row.text)
        for row in render_pages(pages_df).collect()
    ] == [
        (1, "kept", "A B", "x"),
        (1, "kept", "A B", "x"),
        (None, None, None, ""),
        (2, None, None, ""),
    ]
    assert render_pages(pages_df.limit(0)).collect() == []
