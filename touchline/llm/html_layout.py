"""Render the visible content of an HTML element tree as plain text."""

import re
from collections.abc import Iterator
from itertools import count, zip_longest
from typing import NamedTuple
from unicodedata import combining, east_asian_width

from touchline.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    ROW_GROUP_TAGS,
    Element,
    Page,
)

# Elements whose content is not displayed by a browser with scripting and media enabled.
_HIDDEN_TAGS = frozenset("""
    audio canvas datalist defs desc iframe metadata noembed noframes noscript object rp script style symbol template
    title video""".split())
_LIST_TAGS = frozenset("dir menu ol ul".split())
_PREFORMATTED_TAGS = frozenset("listing plaintext pre textarea xmp".split())
_SPACED_TAGS = (
    HEADING_TAGS | _LIST_TAGS | frozenset("blockquote dl figure hr p pre table".split())
)

_CSS_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|opacity|font-size|white-space)\s*+:\s*+([\w.%-]++)(\s*+!)?"
)
_SIMPLE_SELECTOR = re.compile(r"[\w-]*+(?:[.#][\w-]++)?")
_CSS_ZERO = re.compile(r"0*+\.?0*+(?<=0)[a-z%]*+")
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")

# These limits keep the output size linear. Text beyond them is rendered in full, but no longer indented or aligned.
_MAX_INDENT_DEPTH = 16
_MAX_TABLE_DEPTH = 4
_MAX_COLUMN_WIDTH = 60
_MAX_COLUMNS = 64


class _LayoutContext(NamedTuple):
    """Layout state that an element inherits from its ancestors."""

    is_visible: bool = True
    has_size: bool = True
    keeps_spaces: bool = False
    in_list: bool = False
    numbers: list[int] | None = None
    tables: int = 0


class _LineBuffer:
    """Output buffer that handles whitespace collapsing, block spacing and hanging indents."""

    def __init__(self):
        self._lines: list[list[str]] = []
        self._indents: list[list[str]] = []
        self._breaks, self._space = 1, False

    def gap(self, breaks: int) -> None:
        self._breaks = max(self._breaks, breaks)

    def line_break(self) -> None:
        self._breaks = min(self._breaks + 1, 2)

    def indent(self, marker: str) -> None:
        self._indents.append([marker, " " * len(marker)])

    def dedent(self) -> None:
        self._indents.pop()

    def words(self, text: str) -> None:
        text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self.verbatim(stripped)
            self._space = text.endswith(" ")

    def verbatim(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            self._breaks += index > 0
            if line and self._breaks:
                indents = self._indents[:_MAX_INDENT_DEPTH]
                self._lines += [[]] * (self._breaks - 1 if self._lines else 0)
                self._lines.append([*(indent[0] for indent in indents), line])
                for indent in indents:
                    indent[0] = indent[1]
                self._breaks, self._space = 0, False
            elif line:
                self._lines[-1].append(f" {line}" if self._space else line)
                self._space = False

    def finish(self) -> list[str]:
        return ["".join(parts).rstrip(" ") for parts in self._lines]


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def render(page: Page) -> str:
    """Return the visible text of a page. Traversal uses an explicit stack to support arbitrarily deep nesting."""
    out = _LineBuffer()
    stack = [
        _render_element(
            page.root, _LayoutContext(), out, _parse_style_rules(page.styles)
        )
    ]
    while stack:
        if child_renderer := next(stack[-1], None):
            stack.append(child_renderer)
        else:
            stack.pop()
    return "\n".join(out.finish()).replace("\xa0", " ").replace("\xad", "")


def _parse_style_rules(stylesheets: list[str]) -> dict[str, dict[str, tuple]]:
    """Map simple selectors (``p``, ``.a``, ``p#b``) outside at-rules to ``{property: (*precedence, value)}``."""
    rules = {}
    depth = 0
    selectors = []
    order = count()
    for text, brace in re.findall(
        r"([^{}]*+)([{}]|\Z)",
        re.sub(r"(?s)/\*.*?(?:\*/|\Z)", "", " ".join(stylesheets)),
    ):
        if brace == "{":
            depth, selectors = depth + 1, (
                []
                if depth
                else [name.strip() for name in text.rpartition(";")[2].split(",")]
            )
            continue
        declarations = {
            name: (bool(important), value)
            for name, value, important in _CSS_DECLARATION.findall(text.lower())
        }
        for selector in filter(_SIMPLE_SELECTOR.fullmatch, selectors):
            specificity = ("#" in selector, "." in selector, selector[:1].isalpha())
            for name, (important, value) in declarations.items():
                rule = rules.setdefault(selector, {})
                rule[name] = max(
                    rule.get(name, ()),
                    (important, False, specificity, next(order), value),
                )
        depth, selectors = max(depth - 1, 0), []
    return rules


def _resolve_style(
    element: Element, rules: dict[str, dict[str, tuple]]
) -> dict[str, str]:
    """Resolve an element's own CSS properties by importance, inline over stylesheet, specificity and source order."""
    tag, attributes = element.tag, element.attributes
    style = (
        {"display": "none"}
        if "hidden" in attributes or tag == "dialog" and "open" not in attributes
        else {}
    )
    if rules or "style" in attributes:
        qualifiers = [
            f"#{attributes.get('id', '')}",
            *(f".{name}" for name in attributes.get("class", "").split()),
        ]
        selectors = [tag, *qualifiers, *(tag + qualifier for qualifier in qualifiers)]
        declarations = [
            (rank, name)
            for selector in selectors
            for name, rank in rules.get(selector, {}).items()
        ]
        inline = enumerate(
            _CSS_DECLARATION.findall(attributes.get("style", "").lower())
        )
        declarations += [
            ((bool(important), True, (), order, value), name)
            for order, (name, value, important) in inline
        ]
        style |= {name: rank[-1] for rank, name in sorted(declarations)}
    return style


def _inherit_context(
    element: Element, style: dict[str, str], context: _LayoutContext | None
) -> _LayoutContext | None:
    """Return the layout context for an element's content, or None if its whole subtree is hidden."""
    is_hidden = style.get("display") == "none" or _CSS_ZERO.fullmatch(
        style.get("opacity", "1")
    )
    if not context or element.tag in _HIDDEN_TAGS or is_hidden:
        return None
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(is_visible=style["visibility"] == "visible")
    if "font-size" in style:
        context = context._replace(has_size=not _CSS_ZERO.fullmatch(style["font-size"]))
    if "white-space" in style or element.tag in _PREFORMATTED_TAGS:
        context = context._replace(
            keeps_spaces=style.get("white-space", "pre").startswith("pre")
        )
    return context


def _render_element(
    element: Element, parent_context: _LayoutContext, out: _LineBuffer, rules: dict
) -> Iterator:
    """Render one element, yielding a generator per child element that the caller must exhaust before resuming."""
    tag, attributes, children, style = (
        element.tag,
        element.attributes,
        element.children,
        _resolve_style(element, rules),
    )
    if not (context := _inherit_context(element, style, parent_context)):
        return
    display = style.get(
        "display",
        "block" if tag in BLOCK_TAGS or tag in ("caption", "option") else "inline",
    )
    is_spaced = tag in _SPACED_TAGS and not (
        parent_context.in_list and tag in _LIST_TAGS
    )
    gap = 0 if display.startswith(("inline", "contents")) else 1 + is_spaced
    marker = _get_block_marker(element, context) if gap else None
    if tag in _LIST_TAGS:
        context = context._replace(in_list=True, numbers=_get_list_numbering(element))
    elif tag == "details" and "open" not in attributes:
        children = [
            child
            for child in children
            if not isinstance(child, str) and child.tag == "summary"
        ][:1]
    elif tag == "input" and attributes.get("type", "text").lower() in (
        "text",
        "submit",
        "button",
        "reset",
    ):
        children = [f" {attributes.get('value', '')} "]
    elif tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        children = [children[0].removeprefix("\n"), *children[1:]]
    elif tag == "br":
        out.line_break()

    out.gap(gap)
    if marker:
        out.indent(marker)
    if tag == "table":
        yield _render_table(
            element,
            context._replace(tables=context.tables + 1, in_list=False),
            out,
            rules,
        )
    else:
        for child in children:
            if not isinstance(child, str):
                yield _render_element(child, context, out, rules)
            elif not (context.is_visible and context.has_size):
                out.words(" ")
            else:
                (out.verbatim if context.keeps_spaces else out.words)(child)
    if marker:
        out.dedent()
    out.gap(gap)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    digits = re.match(r"\s*+(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(digits[1]) if digits else default


def _get_list_numbering(element: Element) -> list[int] | None:
    """Return ``[next_number, step]`` for an ordered list, or None for any other element."""
    if element.tag != "ol":
        return None
    if "reversed" not in element.attributes:
        return [_get_int_attribute(element, "start", 1), 1]
    return [
        _get_int_attribute(
            element,
            "start",
            sum(getattr(child, "tag", "") == "li" for child in element.children),
        ),
        -1,
    ]


def _get_block_marker(element: Element, context: _LayoutContext) -> str | None:
    """Return the first-line prefix of an indented block, advancing the counter for ordered list items."""
    if element.tag != "li":
        return "  " if element.tag in ("blockquote", "dd") else None
    if context.numbers is None:
        return "- "
    number = _get_int_attribute(element, "value", context.numbers[0])
    context.numbers[0] = number + context.numbers[1]
    return f"{number}. "


def _render_table(
    table: Element, context: _LayoutContext, out: _LineBuffer, rules: dict
) -> Iterator:
    """Render each cell separately, position it according to row and column spans, and write the rows."""
    rows: list[list[_Cell]] = []
    for group in sorted(
        table.children,
        key=lambda part: ("caption", "thead", "tbody", "tfoot").index(part.tag),
    ):
        if group.tag not in ROW_GROUP_TAGS:
            yield _render_element(group, context, out, rules)
            continue
        group_context = _inherit_context(group, _resolve_style(group, rules), context)
        next_free_row = {}
        for row in group.children:
            if not (
                row_context := _inherit_context(
                    row, _resolve_style(row, rules), group_context
                )
            ):
                continue
            cells, column = [], 0
            for cell in (
                cell
                for cell in row.children
                if _resolve_style(cell, rules).get("display") != "none"
            ):
                while next_free_row.get(column, 0) > len(rows):
                    column += 1
                yield _render_element(
                    cell, row_context, content := _LineBuffer(), rules
                )
                cells.append(
                    _Cell(
                        column,
                        min(
                            max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_COLUMNS
                        ),
                        content.finish(),
                    )
                )
                rowspan_end = len(rows) + (
                    _get_int_attribute(cell, "rowspan", 1) or len(group.children)
                )
                next_free_row |= dict.fromkeys(
                    range(column, min(column + cells[-1].span, _MAX_COLUMNS)),
                    rowspan_end,
                )
                column += cells[-1].span
            rows.append(cells)
    if context.tables <= _MAX_TABLE_DEPTH and all(
        cell.column < _MAX_COLUMNS for cells in rows for cell in cells
    ):
        lines = _align_columns(rows)
    else:
        lines = (" | ".join(" ".join(cell.lines) for cell in cells) for cells in rows)
    for line in lines:
        out.gap(1)
        out.verbatim(line)


def _align_columns(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield the lines of a table with each column padded to its widest cell. Supports multiline cells."""
    cells = sorted(
        (cell for cells in rows for cell in cells), key=lambda cell: cell.span
    )
    widths = [0] * max((cell.column + 1 for cell in cells), default=0)

    def get_span_width(cell: _Cell) -> int:
        return sum(
            width + len(" | ")
            for width in widths[cell.column : cell.column + cell.span]
        ) - len(" | ")

    for cell in cells:
        required_width = min(
            max(map(_display_width, cell.lines), default=0), _MAX_COLUMN_WIDTH
        )
        widths[min(cell.column + cell.span, len(widths)) - 1] += max(
            required_width - get_span_width(cell), 0
        )
    for cells in rows:
        slots, column = [], 0
        for cell in cells:
            slots += [
                *(_Cell(skipped, 1, []) for skipped in range(column, cell.column)),
                cell,
            ]
            column = cell.column + cell.span
        for parts in zip_longest(*(cell.lines for cell in slots), fillvalue=""):
            yield " | ".join(
                part + " " * (get_span_width(cell) - _display_width(part))
                for cell, part in zip(slots, parts)
            )


def _display_width(text: str) -> int:
    """Return the width of the text in monospace columns."""
    return (
        len(text)
        if text.isascii()
        else sum(1 + (east_asian_width(c) in "WF") for c in text if not combining(c))
    )
