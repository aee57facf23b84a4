"""The visible text of web pages, laid out as a reader sees it.

A tree builder closes tags that HTML leaves implied and a renderer walks the
tree: hidden elements are left out, blocks stand on their own lines with a blank
line around paragraphs, headings and tables, list items carry their bullets or
numbers, and table cells, each laid out like a page of its own, stand side by
side in padded columns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head script style template noscript title meta link object iframe svg canvas audio video datalist select".split())
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
# Blocks with a blank line around them, and blocks that only stand on lines of their own.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr form fieldset".split())
BLOCKS = SPACED | set(
    "html body div article section header footer nav main aside address li dt dd tr caption figcaption details summary legend option".split()
)
# An opening tag closes an open one of these kinds, but looks no further out than the given containers.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}
# A part of a table closes everything up to the innermost of these, where it belongs.
SECTIONS = {"thead", "tbody", "tfoot"}
TABLE_PARTS = {
    "td": {"tr", "table"} | SECTIONS, "th": {"tr", "table"} | SECTIONS, "tr": {"table"} | SECTIONS,
    "thead": {"table"}, "tbody": {"table"}, "tfoot": {"table"}, "caption": {"table"},
}
TABLE_INSIDES = {"tr", "td", "th", "form"} | SECTIONS
COMMENTS = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
# Semicolons in quotes and brackets do not end a declaration.
DECLARATIONS = re.compile(r"""(?:"[^"]*"|'[^']*'|\([^()]*\)|[^;])+""")
VALUES = {"display": re.compile(r"[a-z][a-z -]*"), "visibility": re.compile("visible|hidden|collapse|inherit|initial|unset|revert")}
GAPS = re.compile(r"[ \t\n\r\f\v]+")
# The longest line of a table cell, in characters, that the cells above and below are padded to.
ALIGNED_WIDTH = 100


@dataclass
class Element:
    tag: str
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    def style(self, name: str) -> str | None:
        """The value of `display` or `visibility` in the element's own style: the last valid one, or the last important one."""
        text = self.attributes.get("style") or ""
        if name not in text.lower():
            return None
        found, held = None, False
        for declaration in DECLARATIONS.findall(COMMENTS.sub(" ", text)):
            key, _, value = declaration.lower().partition(":")
            value, important, _ = value.partition("!")
            if key.strip() == name and VALUES[name].fullmatch(value.strip()) and (important or not held):
                found, held = value.strip(), bool(important)
        return found

    def hidden(self) -> bool:
        """Whether the element is left out with all that it holds."""
        return self.tag in UNSEEN or (self.style("display") or ("none" if "hidden" in self.attributes else "")) == "none"

    def visible(self, outer: bool) -> bool:
        """Whether text right inside is seen, given whether text around the element is."""
        value = self.style("visibility")
        return value in {"visible", "initial"} if value in {"visible", "initial", "hidden", "collapse"} else outer


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("html")]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "html" or (tag == "head" and self._begun()):
            return
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.open.pop()
        kinds, containers = CLOSES.get(tag, ({"p"} if tag in BLOCKS else set(), {"table", "td", "th", "button"}))
        if tag in CLOSES and any(e.tag == "p" for e in self.open):
            self._close({"p"}, {"table", "td", "th", "li", "dd"} - kinds)
        self._close(kinds, containers)
        if tag in TABLE_PARTS:
            inner = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag in TABLE_PARTS[tag]), len(self.open))
            del self.open[inner + 1 :]
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, {"table"} if tag not in {"table", "body"} else set())

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and GAPS.sub("", data):
            self.open.pop()
        self.open[-1].children.append(data)

    def _begun(self) -> bool:
        """Whether anything but white space has come, after which no head can start."""
        return any(isinstance(c, Element) or GAPS.sub("", c) for c in self.open[0].children)

    def _close(self, kinds: set, containers: set) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in kinds:
                del self.open[i:]
                return
            if self.open[i].tag in containers:
                return


class _Page:
    """Lines of text as they are laid out."""

    def __init__(self, seen: bool = True) -> None:
        self.seen = seen  # whether the page itself is visible, whatever stands on it
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.gap = False  # white space is due before the next inline text
        self.blank = False  # a blank line is due before the next line
        self.prefix, self.indent = "", ""

    def inline(self, text: str) -> None:
        words = GAPS.sub(" ", text)
        if words.startswith(" "):
            self.gap, words = True, words[1:]
        if words:
            if self.gap and self.parts:
                self.parts.append(" ")
            self.gap = words.endswith(" ")
            self.parts.append(words.rstrip(" "))

    def end_line(self, spaced: bool = False, keep_empty: bool = False) -> None:
        if self.parts or keep_empty:
            self.put("".join(self.parts))
            self.parts = []
        self.gap, self.blank = False, self.blank or spaced

    def put(self, line: str) -> None:
        if self.blank and self.lines:
            self.lines.append("")
        self.blank = False
        self.lines.append((self.prefix or self.indent) + line if line else "")
        self.prefix = ""

    def finished(self) -> list[str]:
        """All lines, without empty ones at the start and the end."""
        self.end_line()
        text = [i for i, line in enumerate(self.lines) if line]
        return self.lines[text[0] : text[-1] + 1] if text else []


def _render(root: Element, page: _Page) -> None:
    """Walk the tree without recursion, so that deep nesting is no problem.

    Each step has the page it writes to, whether text is visible there and, right
    inside a table, the table's rows.
    """
    todo: list = [(root, page, True, None)]
    while todo:
        node, page, seen, rows = todo.pop()
        if callable(node):
            node()
        elif isinstance(node, str):
            if seen:
                page.inline(node)
        elif node.hidden():
            continue
        elif rows is not None and node.tag in TABLE_INSIDES:
            _enter_part(node, page, node.visible(seen), rows, todo)
        elif node.tag == "br":
            page.end_line(keep_empty=seen)
        elif node.tag == "pre":
            page.end_line(spaced=True)
            text = _all_text(node, seen)
            for line in text.strip("\n").split("\n") if text or seen else []:
                page.put(line)
            page.blank = True
        elif node.tag == "table":
            _enter_table(node, page, node.visible(seen), todo)
        else:
            _enter(node, page, node.visible(seen), todo)


def _enter(node: Element, page: _Page, seen: bool, todo: list) -> None:
    spaced, outer = node.tag in SPACED, page.indent
    if node.tag in BLOCKS:
        nested = node.tag in {"ul", "ol"} and bool(outer)
        page.end_line(spaced=spaced and not nested)

        def leave() -> None:
            page.end_line(spaced=spaced and not nested)
            page.indent, page.prefix = outer, ""

        todo.append((leave, page, seen, None))
    if node.tag in {"ul", "ol"}:
        number = 0
        for child in node.children:
            if isinstance(child, Element) and child.tag == "li" and not child.hidden():
                number += 1
                child.attributes["marker"] = f"{number}. " if node.tag == "ol" else "- "
    if node.tag == "li":
        marker = node.attributes.get("marker", "- ")
        page.indent = outer + " " * len(marker)
        page.prefix = outer + marker if seen else page.indent
    todo.extend((child, page, seen, None) for child in reversed(node.children))


def _all_text(node: Element, seen: bool) -> str:
    parts, todo = [], [(node, seen)]
    while todo:
        at, seen = todo.pop()
        if isinstance(at, str):
            parts.append(at if seen else "")
        elif at.tag == "br":
            parts.append("\n" if seen else "")
        elif not at.hidden():
            inside = at.visible(seen)
            todo.extend((child, inside) for child in reversed(at.children))
    return "".join(parts)


class _Rows(list):
    """A table's rows of cells. A cell that spans rows keeps its columns free in the rows below."""

    def __init__(self):
        super().__init__()
        self._taken_until: dict[int, int] = {}

    def add(self, cell: Element, page: _Page) -> None:
        if not self:
            self.append([])
        row, number = self[-1], len(self) - 1
        while self._taken_until.get(len(row), -1) >= number:
            row.append(_Page(page.seen))
        columns, rows = _span(cell, "colspan"), _span(cell, "rowspan")
        if rows > 1:
            self._taken_until.update(dict.fromkeys(range(len(row), len(row) + columns), number + rows - 1))
        row += [page] + [_Page(page.seen) for _ in range(columns - 1)]


def _enter_table(table: Element, page: _Page, seen: bool, todo: list) -> None:
    """Lay the cells out row by row once they are rendered; text outside cells goes before the rows."""
    rows = _Rows()
    page.end_line(spaced=True)

    def leave() -> None:
        page.end_line()
        _put_rows(rows, page)
        page.blank = True

    todo.append((leave, page, seen, None))
    todo.extend((child, page, seen, rows) for child in reversed(table.children))


def _enter_part(node: Element, page: _Page, seen: bool, rows: _Rows, todo: list) -> None:
    if node.tag in {"td", "th"}:
        page = _Page(seen)
        rows.add(node, page)
        todo.extend((child, page, seen, None) for child in reversed(node.children))
        return
    if node.tag == "tr":
        rows.append([])
    todo.extend((child, page, seen, rows) for child in reversed(node.children))


def _put_rows(rows: list[list[_Page]], page: _Page) -> None:
    """The cells' lines side by side; below a row's first line, no column is drawn after the last text.

    Lines longer than `ALIGNED_WIDTH` are kept whole, but other rows aren't
    padded to their length, so that the text grows no faster than the page.
    """
    cells = [[cell.finished() for cell in row] for row in rows if not row or any(cell.seen or cell.lines or cell.parts for cell in row)]
    widths = [0] * max(map(len, cells), default=0)
    for row in cells:
        for i, lines in enumerate(row):
            widths[i] = max(widths[i], max((len(line) for line in lines if len(line) <= ALIGNED_WIDTH), default=0))
    for row in cells:
        for k in range(max(map(len, row), default=0) or 1):
            line = [lines[k] if k < len(lines) else "" for lines in row]
            while k and line and not line[-1]:
                line.pop()
            page.put(" | ".join(c.ljust(w) for c, w in zip(line, widths, strict=False)).rstrip())


def _span(cell: Element, direction: str) -> int:
    value = cell.attributes.get(direction) or ""
    return min(1000, max(1, int(value))) if value.isascii() and value.isdigit() else 1


def visible_text(html: str | None) -> str:
    """The visible text of one page; empty for a NULL or empty page. Broken markup gives the text it still shows."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    page = _Page()
    _render(builder.open[0], page)
    return "\n".join(page.finished())


def visible_text_of(html: Column) -> Column:
    """`visible_text` as a column."""

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([visible_text(p) for p in pages], dtype="object")

    return texts(html.cast("string"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the column `html` of `pages` by `text`, its visible text; an earlier column `text` is replaced too."""
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("html", "text")]
    return pages.select(*kept, visible_text_of(F.col("html")).alias("text"))
