"""Parse HTML into an element tree in linear time, inferring omitted tags."""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = HEADING_TAGS | _tag_set(
    """
    address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main menu nav ol p plaintext pre search section summary table ul xmp"""
)
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("thead tbody tfoot")
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | _tag_set("table tr")
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _tag_set("caption tr")
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript plaintext script style textarea title xmp"
)
_FOREIGN_TAGS = _tag_set("math svg")
_SCOPE_TAGS = CELL_TAGS | _tag_set(
    "applet button caption marquee object table template"
)
_FORMATTING_TAGS = _tag_set("a b big code em font i nobr s small strike strong tt u")

# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (["li"], ["ol", "ul", "menu", "dir", "#scope"]),
    "dd": (["dd", "dt"], ["dl", "#scope"]),
    "dt": (["dd", "dt"], ["dl", "#scope"]),
    "option": (["option"], ["select"]),
    "optgroup": (["option", "optgroup"], ["select"]),
    "a": (["a"], ["#block"]),
    "button": (["button"], ["#scope"]),
    "table": (["table"], [*CELL_TAGS, "caption", "template"]),
    **{heading: (HEADING_TAGS, ["#block"]) for heading in HEADING_TAGS},
}
_MAX_REOPENED_TAGS = 8

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)(>?)|[!?/][^>]*+>?)""",
    re.ASCII | re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)


class Element:
    """An HTML element with a tag, attributes and children (elements or text strings)."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str] | None = None):
        self.tag = tag
        self.attributes = attributes or {}
        self.children = []


class Page:
    """A parsed HTML page with its element tree in ``root``, its ``title`` and its stylesheet text in ``styles``.

    Missing end tags, table rows and row groups are inferred. Misplaced content between table cells is moved
    before the table (foster parenting), and formatting elements closed by a block are reopened in the next one.
    """

    def __init__(self, html: str):
        self.root = Element("body")
        self.title = None
        self.styles = []
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._strays: dict[Element, Element] = {}
        self._interrupted: list[Element] = []
        self._read(
            html.replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
            .removeprefix("\ufeff")
        )

    def _read(self, html: str) -> None:
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._text(html[pos : markup.start()])
            pos = markup.end()
            is_end_tag, tag, attribute_text, is_complete = markup.groups()
            if not is_complete:
                continue
            tag = tag.lower()
            if is_end_tag and tag != "br":
                self._end(tag)
                continue
            attributes = reversed(_ATTRIBUTE.findall(attribute_text))
            element = Element(
                tag,
                {
                    name.lower(): _decode_char_refs("".join(value))
                    for name, *value in attributes
                },
            )
            is_self_closing = attribute_text.endswith("/") and (
                tag in _FOREIGN_TAGS or self._depth(_FOREIGN_TAGS)
            )
            if tag in _RAW_TEXT_TAGS and not is_self_closing:
                end = (
                    re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
                    .search(html, pos)
                    .start()
                )
                self._raw_text(element, html[pos:end])
                pos = end
            self._start(element, is_empty=tag in _VOID_TAGS or is_self_closing)
        self._text(html[pos:])

    def _raw_text(self, element: Element, text: str) -> None:
        element.children.append(
            _decode_char_refs(text) if element.tag in ("title", "textarea") else text
        )
        if (
            element.tag == "style"
            and element.attributes.get("media") != "print"
            and not self._depths["template"]
        ):
            self.styles.append(text)
        elif (
            element.tag == "title"
            and self.title is None
            and not self._depth(_FOREIGN_TAGS)
        ):
            self.title = " ".join(element.children[0].split())

    def _text(self, text: str) -> None:
        if text and not (
            self._open[-1].tag in _TABLE_STRUCTURE_TAGS and text.isspace()
        ):
            self._reopen()
            self._parent().children.append(_decode_char_refs(text))

    def _start(self, element: Element, is_empty: bool) -> None:
        tag = element.tag
        if tag in ("html", "body"):
            self.root.attributes.update(element.attributes)
        if (
            tag in ("html", "head", "body", "colgroup")
            or tag in _TABLE_PART_TAGS
            and not self._enter_table(tag)
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(["p"], ["#scope"])
        elif tag not in _TABLE_PART_TAGS:
            self._reopen()
        if tag == "table":
            self._parent().children.append(
                self._strays.setdefault(element, Element("span"))
            )
        self._push(element)
        if is_empty:
            self._pop_to(len(self._open) - 1)

    def _end(self, tag: str) -> None:
        if any(element.tag == tag for element in self._interrupted):
            self._interrupted = [
                element for element in self._interrupted if element.tag != tag
            ]
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close([tag], ["table", "template"])
            self._interrupted = []
        elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS:
            boundaries = (
                []
                if tag == "template"
                else ["#scope", "ol", "ul"] if tag == "li" else ["#scope"]
            )
            if (
                not self._close(
                    HEADING_TAGS if tag in HEADING_TAGS else [tag], boundaries
                )
                and tag == "p"
            ):
                self._parent().children.append(Element("p"))
        elif not self._close([tag], ["#block"]) and tag in _FORMATTING_TAGS:
            self._end_across_blocks(tag)

    def _end_across_blocks(self, tag: str) -> None:
        """Close a misnested formatting element and reparent its open blocks, keeping their existing content formatted."""
        depth = self._depth([tag])
        if (
            depth <= self._depth(["#scope"])
            or len(self._open) - depth > _MAX_REOPENED_TAGS
        ):
            return
        open_elements = self._open[depth:]
        self._pop_to(depth)
        for parent in open_elements[:-1]:
            parent.children.pop()
        for element in open_elements[1:]:
            wrapper = Element(tag, open_elements[0].attributes)
            wrapper.children, element.children = element.children, [wrapper]
            self._push(element)

    def _enter_table(self, tag: str) -> bool:
        """Close elements and open implied parents as needed for a table part. Return False if no table is open."""
        if not (depth := self._depth(["table"])) or depth < self._depth(["template"]):
            return False
        required_ancestors = [(ROW_GROUP_TAGS, "tbody"), (["tr"], "tr")][
            : 2 if tag in CELL_TAGS else tag == "tr"
        ]
        for depth, (allowed_tags, implied_tag) in enumerate(
            required_ancestors, depth + 1
        ):
            if depth >= len(self._open) or self._open[depth].tag not in allowed_tags:
                self._pop_to(depth)
                self._push(Element(implied_tag))
        self._pop_to(depth + 1)
        self._interrupted = []
        return True

    def _close(self, tags: Iterable[str], boundaries: Iterable[str]) -> bool:
        if not (depth := self._depth(tags)) or depth < self._depth(boundaries):
            return False
        to_reopen = [
            element
            for element in self._open[depth + 1 :]
            if element.tag in _FORMATTING_TAGS and element.attributes
        ]
        self._interrupted = (to_reopen + self._interrupted)[:_MAX_REOPENED_TAGS]
        self._pop_to(depth)
        return True

    def _reopen(self) -> None:
        while self._interrupted:
            element = self._interrupted.pop(0)
            self._push(Element(element.tag, element.attributes))

    def _parent(self) -> Element:
        current = self._open[-1]
        return (
            self._strays[self._open[self._depth(["table"])]]
            if current.tag in _TABLE_STRUCTURE_TAGS
            else current
        )

    def _depth(self, categories: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching these tags or categories, or 0 if there is none."""
        return max(
            (
                self._depths[category][-1]
                for category in categories
                if self._depths[category]
            ),
            default=0,
        )

    def _push(self, element: Element) -> None:
        (
            self._open[-1] if element.tag in _TABLE_PART_TAGS else self._parent()
        ).children.append(element)
        for category in _get_tag_categories(element.tag):
            self._depths[category].append(len(self._open))
        self._open.append(element)

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth:
            for category in _get_tag_categories(self._open.pop().tag):
                self._depths[category].pop()


def _get_tag_categories(tag: str) -> tuple[str, ...]:
    return (
        (tag, "#block", "#scope")
        if tag in _SCOPE_TAGS
        else (tag, "#block") if tag in BLOCK_TAGS else (tag,)
    )


def _decode_char_refs(text: str) -> str:
    """Decode character references, replacing oversized numeric ones first to avoid Python's integer digit limit."""
    return unescape(re.sub(r"&#\d{20,};?", "\ufffd", text) if "&#" in text else text)
