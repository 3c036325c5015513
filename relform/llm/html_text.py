"""Visible text of HTML pages, laid out as a reader would see it.

A tree is built first: start tags close elements that cannot contain them, so lists,
table parts and paragraphs without end tags nest as intended.  Rendering then walks
the visible part of the tree: blocks start on their own lines, paragraphs and
headings are set apart by an empty line, list items carry their marker and table
cells line up in columns.  All visible text is kept, menus and footers included.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title datalist iframe object audio video canvas mjx-assistive-mml".split())
#: Inside drawings and formulas: what describes or prepares them and is not shown itself.
UNDRAWN = {
    "svg": frozenset("desc metadata defs symbol clippath mask marker pattern".split()),
    "math": frozenset("annotation annotation-xml mphantom".split()),
}
#: Elements of drawings and formulas that hold ordinary markup.
_MARKUP = frozenset("foreignobject desc title annotation-xml mtext".split())
#: Shown at a place of their own, so their text does not join the words around.
SPACED = frozenset("text td th mtd".split())
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote hr figure".split())
BLOCKS = APART | frozenset(
    "html body address article aside dd details dialog div dt fieldset figcaption footer form header legend li main nav "
    "section summary caption thead tbody tfoot tr".split())
#: A start tag on the left ends open elements on the right, up to the nearest boundary.
ENDS = {
    "li": ("li", ("ul", "ol")), "dt": ("dt dd", ("dl",)), "dd": ("dt dd", ("dl",)),
    "tr": ("tr td th caption", ("table",)), "td": ("td th", ("tr", "table")), "th": ("td th", ("tr", "table")),
    "thead": ("thead tbody tfoot tr td th caption", ("table",)), "tbody": ("thead tbody tfoot tr td th caption", ("table",)),
    "tfoot": ("thead tbody tfoot tr td th caption", ("table",)), "option": ("option", ("select",)),
    "body": ("head", ("html",)),
}
#: What can stand in a head; anything else ends it.
IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template".split())
#: A start tag on the left ends whatever is open inside the nearest of the elements on the right.
ROW_GROUPS = ("table", "thead", "tbody", "tfoot")
TABLE_PLACES = {"tr": ROW_GROUPS, "td": ("tr", *ROW_GROUPS), "th": ("tr", *ROW_GROUPS),
                **dict.fromkeys(("thead", "tbody", "tfoot", "caption", "colgroup"), ("table",))}
DEEPEST = 50
#: Widest cell, in characters, that sets the width of its column, and last column from which cells reach down.
WIDEST = 100
#: Most characters of padding for each character of a table's text.
MOST_PADDING = 50
_SPACE = re.compile(r"[ \t\n\r\f]+")
_UNSEEN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\s*(?:!important\s*)?(?:;|$)", re.I)


class Node:
    """An element: its tag, attributes, and children that are nodes or strings.

    ``around`` is "svg" or "math" inside a drawing or formula, ``inside`` the same for the children.
    """

    __slots__ = ("tag", "attrs", "children", "around", "inside")

    def __init__(self, tag: str, attrs: dict[str, str | None], around: str = ""):
        self.tag, self.attrs, self.children, self.around = tag, attrs, [], around
        self.inside = tag if tag in UNDRAWN else "" if tag in _MARKUP else around

    @property
    def hidden(self) -> bool:
        # KaTeX writes each formula twice; the copy of this class is for screen readers.
        return (self.tag in HIDDEN or self.tag in UNDRAWN.get(self.around, ()) or "hidden" in self.attrs
                or self.attrs.get("class") == "katex-mathml" or bool(_UNSEEN.search(self.attrs.get("style") or "")))


class _Open(list[Node]):
    """The open elements, outermost first, and how many of each tag there are besides the outermost."""

    def __init__(self, root: Node):
        super().__init__([root])
        self.count: Counter[str] = Counter()

    def append(self, node: Node) -> None:
        self.count[node.tag] += 1
        super().append(node)

    def pop(self) -> Node:
        self.count[self[-1].tag] -= 1
        return super().pop()

    def __delitem__(self, part: slice) -> None:
        self.count.subtract(node.tag for node in self[part])
        super().__delitem__(part)


class TreeBuilder(HTMLParser):
    """Builds a tree from any markup; unmatched end tags are dropped and open elements end with the page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = _Open(self.root)

    def _end(self, names: set[str], boundary: tuple[str, ...] = ()) -> None:
        """End the outermost open element of ``names`` that lies above the nearest boundary."""
        at, left = None, sum(self.open.count[name] for name in names)
        for k in range(len(self.open) - 1, 0, -1):
            if not left or self.open[k].tag in boundary:
                break
            if self.open[k].tag in names:
                at, left = k, left - 1
        if at is not None:
            del self.open[at:]

    def _end_head(self) -> None:
        if self.open[-1].tag == "head":
            self.open.pop()

    def _to_table_place(self, tag: str) -> None:
        """Go back to where a part of a table belongs; a cell outside a row starts one."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in TABLE_PLACES[tag]:
                del self.open[k + 1 :]
                if tag in ("td", "th") and self.open[k].tag != "tr":
                    self.open.append(Node("tr", {}))
                    self.open[k].children.append(self.open[-1])
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag not in IN_HEAD:
            self._end_head()
        if tag == "form" and self.open[-1].tag in ("tr", *ROW_GROUPS):
            return  # A form between the parts of a table cannot hold them.
        if tag in ENDS:
            names, boundary = ENDS[tag]
            self._end(set(names.split()), boundary)
            if tag in TABLE_PLACES:
                self._to_table_place(tag)
        elif tag in BLOCKS:
            self._end({"p"}, ("td", "th", "li", "table", "div", "button"))
            while self.open[-1].inside:
                self.open.pop()
        node = Node(tag, dict(attrs), self.open[-1].inside)
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if (self.open[-1].around or self.open[-1].tag in UNDRAWN) and self.open[-1].tag == tag:
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        if not self.open.count[tag]:
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return
            if self.open[k].tag in ("td", "th", "table") and tag not in ("table", "tr", "tbody", "thead", "tfoot", "body"):
                return

    def handle_data(self, data: str) -> None:
        if _SPACE.sub("", data):
            self._end_head()
        self.open[-1].children.append(data)


def _width(text: str) -> int:
    """Columns a text takes in a fixed-width font."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


class _Lines:
    """Output lines; inline text gathers in the last one until a block ends it.

    ``depth`` counts the lists and tables around; beyond ``DEEPEST`` they are laid
    out as plain blocks, so markup of any depth is rendered.
    """

    def __init__(self, depth: int = 0) -> None:
        self.depth = depth
        self.done: list[str] = []
        self.parts: list[str] = []
        self.gap = False

    def text(self, data: str) -> None:
        self.parts.append(data)

    def flush(self, apart: bool = False) -> None:
        line = _SPACE.sub(" ", "".join(self.parts)).strip(" ")
        self.parts = []
        if line:
            self.line(line)
        self.gap |= apart

    def line(self, line: str) -> None:
        if self.gap and self.done:
            self.done.append("")
        self.gap = False
        self.done.append(line)


def _rows(table: Node) -> Iterator[list[Node]]:
    for node in table.children:
        if isinstance(node, Node) and not node.hidden:
            if node.tag == "tr":
                yield [c for c in node.children if isinstance(c, Node) and c.tag in ("td", "th") and not c.hidden]
            elif node.tag in ROW_GROUPS[1:]:
                yield from _rows(node)


def _loose(part: Node) -> Iterator[Node | str]:
    """What stands in a table, its row groups and rows without being a part of it."""
    for node in part.children:
        if isinstance(node, str) or node.tag not in ("tr", "td", "th", "colgroup", *ROW_GROUPS[1:]):
            yield node
        elif node.tag not in ("td", "th") and not node.hidden:
            yield " "
            yield from _loose(node)
            yield " "


def _span(cell: Node, name: str) -> int:
    text = cell.attrs.get(name) or ""
    return max(1, min(int(text), 1000)) if re.fullmatch("[0-9]{1,5}", text) else 1


def _grid(table: Node) -> Iterator[list[tuple[int, int, Node]]]:
    """(column, columns taken, cell) for each row; cells that reach down from earlier rows keep their columns."""
    held: dict[int, tuple[int, int]] = {}
    for number, row in enumerate(_rows(table)):
        column, placed = 0, []
        for cell in row:
            while column in held and held[column][1] > number:
                column = held[column][0]
            width, rows = _span(cell, "colspan"), _span(cell, "rowspan")
            placed.append((column, width, cell))
            if rows > 1 and column < WIDEST:
                held[column] = (column + width, number + rows)
            column += width
        yield placed


def _table(table: Node, out: _Lines) -> None:
    """Captions and stray text first, then one line per row (more for cells with several lines), columns aligned.

    Cells wider than ``WIDEST`` reach over what follows them.  A table that would be mostly
    padding is not aligned, so the text stays in proportion to the page.
    """
    _render([*_loose(table)], out)
    out.flush()
    widths: dict[int, int] = {}
    lines: list[list[tuple[int, str]]] = []
    for row in _grid(table):
        first = len(lines)
        for column, taken, cell in row:
            shown = render(cell, out.depth)
            fitting = [w for w in map(_width, shown) if w <= WIDEST] if taken == 1 else []
            widths[column] = max(widths.get(column, 0), *fitting, 0)
            lines += [[] for _ in range(first + len(shown) - len(lines))]
            for line, text in enumerate(shown, first):
                if text:
                    lines[line].append((column, text))
    starts = dict(zip(sorted(widths), accumulate((widths[c] + 2 for c in sorted(widths)), initial=0), strict=False))
    text_size = sum(len(text.replace(" ", "")) for line in lines for _, text in line)
    aligned = sum(starts[line[-1][0]] for line in lines if line) <= MOST_PADDING * text_size
    for line in lines:
        parts, end = [], 0
        for column, text in line:
            gap = max(starts[column] - end if aligned else 0, 2 if parts else 0)
            parts += [" " * gap, text]
            end += gap + _width(text)
        if parts:
            out.line("".join(parts).rstrip(" "))


def _chosen(select: Node) -> list[Node | str]:
    """What a selection field shows: its chosen option, or every option if it is a list box."""
    options, stack = [], [(c, False) for c in reversed(select.children)]
    while stack:
        node, off = stack.pop()
        if isinstance(node, Node):
            off = off or "disabled" in node.attrs
            if node.tag == "option":
                options.append((node, off))
            else:
                stack += [(c, off) for c in reversed(node.children)]
    size = select.attrs.get("size") or ""
    if "multiple" in select.attrs or (re.fullmatch("[0-9]{1,9}", size) and int(size) > 1):
        shown = [node for node, _ in options if not node.hidden]
    else:
        shown = [node for node, _ in options if "selected" in node.attrs][-1:] or [node for node, off in options if not off][:1]
    return [part for node in shown for part in (" ", *([node.attrs["label"]] if node.attrs.get("label") else node.children), " ")]


def _content(node: Node) -> list[Node | str]:
    """The children of an inline element as they are shown."""
    if node.tag == "select":
        return _chosen(node)
    if node.tag in SPACED or (node.tag == "tspan" and node.attrs.keys() & {"x", "y", "dy"}):
        return [" ", *node.children, " "]
    return node.children


def _render(children: list[Node | str], out: _Lines) -> None:
    """Render siblings in order; the stack holds what is left, so deep nesting needs no recursion."""
    stack: list[tuple[str, object]] = [("node", c) for c in reversed(children)]
    while stack:
        step, item = stack.pop()
        if step == "flush":
            out.flush(apart=bool(item))
        elif isinstance(item, str):
            out.text(item)
        elif not item.hidden:
            tag = item.tag
            if tag == "br":
                out.flush()
            elif tag == "img":
                out.text(item.attrs.get("alt") or "")
            elif tag in _SPECIAL and out.depth < DEEPEST:
                out.flush(apart=True)
                out.depth += 1
                _SPECIAL[tag](item, out)
                out.depth -= 1
                out.gap = True
            elif tag in BLOCKS:
                out.flush(apart=tag in APART)
                stack.append(("flush", tag in APART))
                stack += [("node", c) for c in reversed(item.children)]
            else:
                stack += [("node", c) for c in reversed(_content(item))]


def _list(node: Node, out: _Lines) -> None:
    start = node.attrs.get("start") or ""
    number = int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1
    for child in node.children:
        if isinstance(child, Node) and child.tag == "li" and not child.hidden:
            marker = f"{number}. " if node.tag == "ol" else "- "
            number += 1
            for k, line in enumerate(render(child, out.depth)):
                if line:
                    out.line((" " * len(marker) if k else marker) + line)
        else:
            _render([child], out)
            out.flush()


def _pre(node: Node, out: _Lines) -> None:
    parts, stack = [], [*reversed(node.children)]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            parts.append(item)
        elif item.tag == "br":
            parts.append("\n")
        elif not item.hidden:
            stack += reversed(_content(item))
    for line in "".join(parts).strip("\n").splitlines():
        out.line(line.rstrip())


_SPECIAL = {"table": _table, "pre": _pre, "ul": _list, "ol": _list}


def render(node: Node, depth: int = 0) -> list[str]:
    """Lines of an element's visible content."""
    out = _Lines(depth)
    _render(node.children, out)
    out.flush()
    return out.done


def visible_text(html: str | None) -> str:
    """The visible text of a page; empty for NULL, empty or invisible pages."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(render(builder.root))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_lines) for ``pages(page_id, url, html)``.

    Every row is rendered on its own: repeated rows give repeated results, NULL or
    empty html gives an empty text with 0 lines, and other columns are ignored.
    """

    def visible(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(visible_text, na_action=None)

    text = F.pandas_udf(visible, "string")(F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).select(
        "*", F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", "\n"))).alias("n_lines"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))
