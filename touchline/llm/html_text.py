"""Extract the visible text of web pages, preserving its layout."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from touchline.llm.frames import unwrap_columns, wrap_columns
from touchline.llm.html_layout import render
from touchline.llm.html_tree import Page

_RENDERED_PAGE_TYPE = pa.struct({"title": pa.string(), "text": pa.string()})


def render_pages(pages: DataFrame) -> DataFrame:
    """Extract the ``title`` and visible ``text`` from each row's ``html``, replacing columns of the same names.

    Blocks start on a new line and paragraphs are separated by a blank line. List items get markers and indents,
    table cells are aligned in columns, and preformatted text is preserved. Scripts, styles and content hidden by
    attributes, inline styles or simple stylesheet rules are dropped; menus and footers are kept.

    Malformed HTML is repaired with browser-style error recovery and never raises. A null or empty page yields
    empty text, and a missing title yields null. Rows are processed within their partitions, without a shuffle
    or deduplication.
    """

    @arrow_udf("title string, text string")
    def render_html(html_batch: pa.Array) -> pa.Array:
        parsed_pages = (
            Page((html.as_py() or b"").decode(errors="replace")) for html in html_batch
        )
        return pa.array(
            [(page.title, render(page)) for page in parsed_pages], _RENDERED_PAGE_TYPE
        )

    rendered_pages = wrap_columns(pages, html="CAST(html AS BINARY)").withColumn(
        "shown", render_html("html")
    )
    return unwrap_columns(rendered_pages, title="shown.title", text="shown.text")
