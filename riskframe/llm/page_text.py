"""Visible text of HTML pages, laid out as a browser would show it.

A tree is built from the page's tags, closing those that HTML lets authors leave open.
Walking it gives all visible text, with blocks on lines of their own, marked
lists and tables in aligned columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head script style template noscript iframe object svg canvas audio video "
             "datalist title annotation annotation-xml".split())
# Any other tag, and any text, ends a head that is still open.
IN_HEAD = set("html head base basefont bgsound link meta title style script template noscript "
              "noframes".split())
SECTIONS = {"tbody", "thead", "tfoot"}
# Start tags of table parts close all that is open inside these.
TABLE_PARENTS = {"td": {"tr", "table"} | SECTIONS, "th": {"tr", "table"} | SECTIONS,
                 "tr": {"table"} | SECTIONS, **{tag: {"table"} for tag in SECTIONS}}
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = PARAGRAPHS | set("address article aside body center dd details dialog div dt fieldset "
                          "figcaption footer form header html legend li main menu nav optgroup "
                          "option search section summary tr caption tbody thead tfoot".split())
# A start tag closes these open tags, as far as the nearest tag of the second set.
SCOPE = {"table", "td", "th", "html", "body"}
IMPLIED = {
    "li": ({"li"}, SCOPE | {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, SCOPE | {"dl"}), "dd": ({"dt", "dd"}, SCOPE | {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    "body": ({"head"}, set()),
    **{tag: ({"tbody", "thead", "tfoot", "caption"}, {"table"})
       for tag in ("tbody", "thead", "tfoot")},
}
UNSEEN_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))",
                          re.IGNORECASE)
MOST_DEPTH = 200
WIDE_CELL = 40
MOST_PADDING = 50
COMMENT_END = re.compile("--!?>")


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict | None = None):
        self.tag, self.attributes, self.children = tag, attributes or {}, []


class TreeBuilder(HTMLParser):
    """Nodes of a page; tags deeper than ``MOST_DEPTH`` join their ancestor there."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Node("#page")]

    def _close(self, tags: set[str], scope: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return
            if self.open[depth].tag in scope:
                return

    def _open_table_part(self, tag: str) -> None:
        """Go back to where the part belongs in its table, and open a row for a cell without one."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in TABLE_PARENTS[tag]:
                if any(node.tag == "table" for node in self.open[1:depth + 1]):
                    del self.open[depth + 1:]
                    if tag in ("td", "th") and self.open[-1].tag != "tr":
                        self.handle_starttag("tr", [])
                return

    # What nothing ends hides the rest of the page, as in browsers. So each part of a broken
    # page is looked through only once.

    def parse_comment(self, i: int, report: int = True) -> int:
        ending = COMMENT_END.search(self.rawdata, i + 2)
        return ending.end() if ending else len(self.rawdata)

    def parse_html_declaration(self, i: int) -> int:
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    parse_pi = parse_html_declaration

    def parse_starttag(self, i: int) -> int:
        end = super().parse_starttag(i)
        return end if end >= 0 else len(self.rawdata)

    def parse_endtag(self, i: int) -> int:
        end = super().parse_endtag(i)
        return end if end >= 0 else len(self.rawdata)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.open.pop()
        if tag in BLOCKS:
            self._close({"p"}, SCOPE | {"button"})
        if tag in IMPLIED:
            self._close(*IMPLIED[tag])
        if tag in TABLE_PARENTS:
            self._open_table_part(tag)
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        # Between rows and cells, a form holds nothing.
        empty = tag in VOID or tag == "form" and self.open[-1].tag in TABLE_PARENTS["td"]
        if not empty and len(self.open) < MOST_DEPTH:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # outside SVG, "<p/>" opens a paragraph

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.open[-1].children.append(Node("br"))
        self._close({tag}, set() if tag in SCOPE else {"table", "td", "th"} - {tag})

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.open.pop()
        self.open[-1].children.append(data)


class Lines:
    """Text under construction: runs of white space are one space, gaps one empty line."""

    def __init__(self):
        self.done: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def add(self, text: str) -> None:
        self.line.append(text)

    def end_line(self, gap: bool = False) -> None:
        text = " ".join("".join(self.line).split())
        self.line = []
        if text:
            self.put([text])
        self.gap |= gap

    def put(self, lines: list[str]) -> None:
        if self.gap and self.done:
            self.done.append("")
        self.gap = False
        self.done.extend(lines)


def _visible(node: Node) -> bool:
    attributes = node.attributes
    return not (node.tag in HIDDEN or "hidden" in attributes
                or UNSEEN_STYLE.search(attributes.get("style") or ""))


def _span(cell: Node, name: str, most: int) -> int:
    """``colspan`` or ``rowspan``, within the bounds that HTML sets."""
    digits = re.match(r"\s*0*(\d{1,9})", cell.attributes.get(name) or "")
    return min(max(int(digits[1]), 1), most) if digits else 1


def _rows(table: Node) -> Iterator[list[tuple[int, int, str]]]:
    """First column, end column and text of the cells of every row.

    A cell that spans rows keeps its columns in the rows below, up to the end of its section.
    """
    taken: list[tuple[int, int, int]] = []  # columns that a cell above fills, and in how many rows
    for child in table.children:
        if isinstance(child, Node) and _visible(child):
            if child.tag == "tr":
                column, row, above = 0, [], iter(sorted(taken))
                taken = [(start, end, rows - 1) for start, end, rows in taken if rows > 1]
                barrier = next(above, None)
                for cell in child.children:
                    if isinstance(cell, Node) and cell.tag in ("td", "th") and _visible(cell):
                        while barrier and barrier[0] <= column:
                            column = max(column, barrier[1])
                            barrier = next(above, None)
                        end = column + _span(cell, "colspan", 1000)
                        if (rows := _span(cell, "rowspan", 65534)) > 1:
                            taken.append((column, end, rows - 1))
                        row.append((column, end, " ".join(filter(None, _lines(cell)))))
                        column = end
                yield row
            elif child.tag in SECTIONS:
                yield from _rows(child)


def _outside_cells(part: Node) -> Iterator[Node | str]:
    """What stands in a table but in none of its cells. It shows even if its row is hidden."""
    for child in part.children:
        if isinstance(child, Node) and (child.tag == "tr" or child.tag in SECTIONS):
            yield from _outside_cells(child)
            yield " "
        elif isinstance(child, str) or not (child.tag in ("colgroup", "col")
                                            or part.tag == "tr" and child.tag in ("td", "th")):
            yield child


def _places(rows: list[list[tuple[int, int, str]]]) -> dict[int, int]:
    """Where on the line each column starts, so that cells end before the next column.

    Cells wider than ``WIDE_CELL`` don't push columns away; what follows them takes a new line.
    """
    ends: dict[int, dict[int, int]] = {}
    for start, end, text in (cell for row in rows for cell in row):
        if len(text) <= WIDE_CELL:
            widths = ends.setdefault(start, {})
            widths[end] = max(widths.get(end, 0), len(text) + 2 if text else 0)
    places, least, at = {}, {}, 0
    for column in sorted({edge for row in rows for start, end, _ in row for edge in (start, end)}):
        places[column] = at = max(at, least.get(column, 0))
        for end, width in ends.get(column, {}).items():
            least[end] = max(least.get(end, 0), at + width)
    return places


def _table(node: Node) -> list[str]:
    """The rows of a table with cells under their column, a wide one ending its line.

    A table that would be nearly all padding has its cells two spaces apart instead.
    """
    rows = [row for row in _rows(node) if any(text for _, _, text in row)]
    places = _places(rows)
    filled = [[(places[start], text) for start, _, text in row if text] for row in rows]
    if sum(place for row in filled for place, _ in row) > MOST_PADDING * (
            1000 + sum(len(text) for row in filled for _, text in row)):
        return ["  ".join(text for _, text in row) for row in filled]
    lines = []
    for row in filled:
        line, width = [], 0
        for place, text in row:
            if line and width + 2 > place:
                lines.append("".join(line))
                line, width = [], 0
            line += [" " * (place - width), text]
            width = place + len(text)
        lines.append("".join(line))
    return lines


def _walk(node: Node, out: Lines) -> None:
    number = int(start) if (start := node.attributes.get("start") or "1").isdecimal() else 1
    for child in node.children:
        if isinstance(child, str):
            out.add(child)
        elif not _visible(child):
            continue
        elif child.tag == "br":
            out.end_line()
        elif child.tag == "table":
            out.end_line(gap=True)
            before = Node("#before")
            before.children = sorted(_outside_cells(child), key=lambda part: isinstance(part, Node)
                                     and part.tag == "caption")
            _walk(before, out)
            out.end_line()
            out.put(_table(child) or [])
            out.gap = True
        elif child.tag == "pre":
            out.end_line(gap=True)
            out.put("".join(_strings(child)).strip("\n").split("\n"))
            out.gap = True
        elif child.tag == "li":
            mark = "- " if node.tag != "ol" else f"{number}. "
            number += 1
            out.end_line()
            if lines := _lines(child):
                indent = " " * len(mark)
                out.put([mark + lines[0], *(line and indent + line for line in lines[1:])])
        elif child.tag in ("td", "th"):
            _walk(child, out)
            out.add(" ")
        elif child.tag == "img":
            out.add(child.attributes.get("alt") or "")
        else:
            gap = child.tag in PARAGRAPHS and node.tag != "li"
            if child.tag in BLOCKS:
                out.end_line(gap)
            _walk(child, out)
            if child.tag in BLOCKS:
                out.end_line(gap)


def _strings(node: Node) -> Iterator[str]:
    for child in node.children:
        if isinstance(child, str):
            yield child
        elif child.tag == "br":
            yield "\n"
        elif _visible(child):
            yield from _strings(child)


def _lines(node: Node) -> list[str]:
    out = Lines()
    _walk(node, out)
    out.end_line()
    return out.done


def visible_text(html: str | None) -> str:
    """All text that a reader of the page sees. Broken markup gives what can be read of it."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return "\n".join(_lines(builder.open[0]))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """``id``, ``url`` and visible ``text`` of every page; null and empty pages have empty text."""
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.col(html_col).cast("string").alias("html"))

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(html.as_py()) for html in batch.column("html")],
                             pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), texts],
                                             names=["id", "url", "text"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"id {id_type}, url string, text string")
