"""Visible text of web pages, laid out as a browser would show it.

A tree builder closes elements that the markup leaves open (a paragraph ends
where a block begins, an item where the next begins), and visibility rules
drop what is never shown. The renderer keeps blocks apart, marks list items,
and aligns the cells of tables.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A quote begins a value only right after the equals sign; one that is never closed ends with its tag.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|
    <(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*+)?+|[^>=])*+)>|[^<]+|<""", re.S | re.X)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?""")
_MAY_HIDE = re.compile(r"hidden|style", re.I)
_HIDING_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
_NUMBER = re.compile(r"\s*(\d{1,4})")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
NOT_SHOWN = set("head title script style template noscript iframe object audio video canvas svg datalist".split())
#: What may stand in a head; anything else begins the body.
IN_HEAD = set("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Their content is text up to their own end tag.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I | re.A) for tag in "script style title textarea noscript iframe".split()}
#: Blocks with an empty line around them, and blocks that only begin a line.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure fieldset".split())
BLOCKS = SPACED | set("""address article aside body center details dialog dd div dt figcaption footer form header hgroup
    hr html legend li main menu nav option section summary caption tr td th thead tbody tfoot""".split())
#: What a start tag closes if it is open, and the elements beyond which it does not look.
_ITEMS, _CELLS = {"ul", "ol", "menu"}, {"table"}
CLOSES = {
    "li": ({"li"}, _ITEMS), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, _CELLS), "th": ({"td", "th"}, _CELLS), "tr": ({"tr"}, _CELLS),
    "thead": ({"thead", "tbody", "tfoot"}, _CELLS), "tbody": ({"thead", "tbody", "tfoot"}, _CELLS),
    "tfoot": ({"thead", "tbody", "tfoot"}, _CELLS), "body": ({"head"}, set()),
}
#: Cells wider than this are not padded, and tables nested deeper are shown as plain blocks.
WIDEST_CELL, DEEPEST_TABLE = 60, 8


@dataclass
class Node:
    tag: str
    attributes: str = ""
    children: list = field(default_factory=list)


def build_tree(html: str) -> Node:
    """The elements of a page, with those closed that the markup leaves open."""
    root = Node("html")
    stack, at = [root], 0
    opened: dict[str, int] = {}

    def close(to: int) -> None:
        while len(stack) > to:
            opened[stack.pop().tag] -= 1

    def close_open(tags: set[str], beyond: set[str]) -> None:
        if any(opened.get(tag) for tag in tags):
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in beyond:
                    return
                if stack[depth].tag in tags:
                    return close(depth)

    while at < len(html):
        token = _TOKEN.match(html, at)
        at = token.end()
        tag = (token[2] or "").lower()
        if stack[-1].tag == "head" and (tag not in IN_HEAD | {"html"} and not token[1] if tag else
                                        token[0].strip() and not token[0].startswith(("<!", "<?"))):
            close(len(stack) - 1)
        if not tag:
            if not token[0].startswith(("<!", "<?")):
                stack[-1].children.append(unescape(token[0]))
        elif token[1]:
            if tag == "br":
                stack[-1].children.append(Node("br"))
            elif opened.get(tag):
                close_open({tag}, {"table"} - {tag})
        elif tag != "html":
            if tag in BLOCKS:
                close_open({"p"}, {"table", "td", "th", "button", "object"})
            if tag in CLOSES:
                close_open(*CLOSES[tag])
            node = Node(tag, token[3])
            stack[-1].children.append(node)
            if tag in RAW:
                ended = RAW[tag].search(html, at)
                end = ended.start() if ended else len(html)
                node.children.append(unescape(html[at:end]) if tag in ("title", "textarea") else html[at:end])
                at = end
                ended = _TOKEN.match(html, at)
                at = ended.end() if ended else at
            elif tag not in VOID and not token[3].endswith("/") or tag in BLOCKS - VOID:
                stack.append(node)
                opened[tag] = opened.get(tag, 0) + 1
    return root


class _Page:
    """Text laid out so far; gaps are owed until more text comes."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.gap, self.blank, self.indent, self.marker = 0, False, 0, ""

    def rest(self, lines: int) -> None:
        self.gap, self.blank = max(self.gap, lines), False

    def write(self, text: str) -> None:
        if self.gap or not self.parts:
            self.parts.append("\n" * (self.gap if self.parts else 0))
            self.parts.append(" " * max(0, self.indent - len(self.marker)) + self.marker)
        elif self.blank:
            self.parts.append(" ")
        self.parts.append(text)
        self.gap, self.blank, self.marker = 0, False, ""

    def flow(self, text: str) -> None:
        words = text.split()
        self.blank |= text[:1].isspace()
        if words:
            self.write(" ".join(words))
            self.blank = text[-1:].isspace()

    def keep(self, text: str) -> None:
        for i, line in enumerate(text.split("\n")):
            if i:
                self.gap += 1
            if line.strip():
                self.write(line.rstrip())


def _attributes(node: Node) -> dict[str, str]:
    """Values by lower-case name; of repeated attributes the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(node.attributes):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def _hidden(node: Node) -> bool:
    if node.tag in NOT_SHOWN:
        return True
    if not node.attributes or not _MAY_HIDE.search(node.attributes):
        return False
    found = _attributes(node)
    return "hidden" in found or bool(_HIDING_STYLE.search(found.get("style", "")))


def _number(node: Node, name: str) -> int:
    number = _NUMBER.match(_attributes(node).get(name, "")) if node.attributes else None
    return int(number[1]) if number else 1


def _rows(table: Node) -> tuple[list[Node], list]:
    """The rows of a table, and what stands outside of its cells."""
    rows, rest, waiting = [], [], [table]
    while waiting:
        node = waiting.pop()
        for child in node.children:
            if isinstance(child, Node) and not _hidden(child):
                if child.tag == "tr":
                    rows.append(child)
                elif child.tag in ("thead", "tbody", "tfoot"):
                    rows.extend(x for x in child.children if isinstance(x, Node) and x.tag == "tr" and not _hidden(x))
                    rest.extend(x for x in child.children if not (isinstance(x, Node) and x.tag == "tr"))
                else:
                    rest.append(child)
            elif isinstance(child, str):
                rest.append(child)
    return rows, rest


def _table(table: Node, page: _Page, depth: int) -> None:
    rows, rest = _rows(table)
    _render(rest, page, depth)
    grid = []
    for row in rows:
        cells: list[list[str]] = []
        for cell in row.children:
            if isinstance(cell, Node) and _hidden(cell):
                continue
            cells.append(layout([cell], depth + 1).split("\n"))
            if isinstance(cell, Node):
                cells.extend([[""]] * (min(_number(cell, "colspan"), 1000) - 1))
            elif cells[-1] == [""]:
                cells.pop()
        grid.append(cells)
    widths = [0] * max(map(len, grid), default=0)
    for cells in grid:
        for i, lines in enumerate(cells):
            widths[i] = max(widths[i], *(len(line) for line in lines if len(line) <= WIDEST_CELL), 0)
    for cells in grid:
        page.rest(1)
        for n in range(max(map(len, cells), default=0)):
            line = "  ".join((lines[n] if n < len(lines) else "").ljust(widths[i]) for i, lines in enumerate(cells))
            if line.strip():
                page.rest(1)
                page.write(line.rstrip())


def _render(nodes: list, page: _Page, depth: int) -> None:
    # Each entry: what is to be shown, whether white space is kept, and the numbering of the list around it.
    waiting: list = [(node, False, None) for node in reversed(nodes)]
    while waiting:
        node, kept, numbers = waiting.pop()
        if callable(node):
            node()
        elif isinstance(node, str):
            (page.keep if kept else page.flow)(node)
        elif node.tag == "br":
            page.gap, page.blank = page.gap + 1, False
        elif not _hidden(node):
            lines = 2 if node.tag in SPACED else 1 if node.tag in BLOCKS else 0
            if node.tag in _ITEMS and page.indent:
                lines = 1
            if lines:
                page.rest(lines)
                waiting.append(((lambda n=lines: page.rest(n)), kept, None))
            if node.tag == "table" and depth < DEEPEST_TABLE:
                _table(node, page, depth)
                continue
            if node.tag in _ITEMS:
                numbers = [_number(node, "start")] if node.tag == "ol" else None
                page.indent += 2 if numbers is None else 3
                waiting.append(((lambda n=page.indent, m=numbers: setattr(page, "indent", n - (2 if m is None else 3))), kept, None))
            elif node.tag == "li":
                page.marker = "- " if numbers is None else f"{numbers[0]}. "
                if numbers:
                    numbers[0] += 1
            kept = kept or node.tag in ("pre", "textarea")
            waiting.extend((child, kept, numbers) for child in reversed(node.children))


def layout(nodes: list, depth: int = 0) -> str:
    """The visible text of some nodes."""
    page = _Page()
    _render(nodes, page, depth)
    return "".join(page.parts)


def visible_text(html: str) -> str:
    """The visible text of a page."""
    return layout([build_tree(html)])


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without the markup but with ``text``, all that a page shows.

    NULL and empty pages, and pages that show nothing, give an empty text. An input column
    named ``text`` is replaced; repeated pages stay repeated.
    """

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return html.map(visible_text)

    return pages.withColumn("text", text(F.coalesce(html_col, F.lit("")))).drop(*({html_col} - {"text"}))
