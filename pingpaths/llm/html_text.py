"""The visible text of web pages, laid out as a reader sees it.

A tree builder keeps the open elements and closes those whose end tags are implied. Each element decides how
its text is set: blocks stand on lines of their own, paragraphs apart, list items behind marks, table cells in
aligned columns. What a browser does not show is left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(r"""<!--(?:.*?-->|.*)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)>""",
                     re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.IGNORECASE)
_SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = set("head script style title template noscript iframe noembed noframes datalist object audio video canvas "
             "select".split())
#: What may stand in a head; anything else ends it.
HEAD = set("html head base basefont bgsound link meta title noscript noframes style script template".split())
DRAWINGS = {"svg", "math"}
#: Elements of drawings and formulas that hold pages again, that show nothing, and page elements that end a drawing.
HOLDERS = set("foreignobject desc title mi mo mn ms mtext annotation-xml".split())
UNDRAWN = set("defs desc metadata symbol clippath mask pattern marker annotation annotation-xml mphantom".split())
ENDS_DRAWING = set("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing "
                   "menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure".split())
BLOCKS = APART | set("address article aside body center dd details dialog div dt fieldset figcaption footer form header "
                     "hgroup hr html legend li main menu nav search section summary tr caption".split())
#: The elements that a start tag closes, and those that protect what lies outside them.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "caption"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "thead": ({"caption", "tbody"}, {"table"}), "body": ({"head"}, set()), "option": ({"option"}, {"select"}),
}
SCOPES = {"table", "td", "th", "caption", "button", "body"}
WIDEST_COLUMN = 60  # a longer cell runs over instead of widening all rows


class _Flow:
    """Lines of text as they are set, for the page or for one table cell."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.words: list[str] = []
        self.gap = False
        self.indents: list[str] = []
        self.mark = ""

    def end_line(self, apart: bool = False) -> None:
        text = _SPACE.sub(" ", "".join(self.words)).strip(" ")
        self.words.clear()
        if text:
            self.put(text)
        self.gap |= apart and bool(self.lines)

    def put(self, line: str) -> None:
        if self.gap:
            self.lines.append("")
            self.gap = False
        indent = "".join(self.indents)
        if self.mark:
            indent = indent[:-len(self.mark)] + self.mark
            self.mark = ""
        self.lines.append((indent + line).rstrip())


def _aligned(rows: list[list[list[str]]]) -> Iterator[str]:
    """The lines of a table whose cells are lists of lines."""
    widths: dict[int, int] = {}
    for row in rows:
        for i, cell in enumerate(row):
            widths[i] = max(widths.get(i, 0), *(min(len(x), WIDEST_COLUMN) for x in cell), 0)
    for row in rows:
        for n in range(max(map(len, row), default=0)):
            yield "  ".join((cell[n] if n < len(cell) else "").ljust(widths[i]) for i, cell in enumerate(row)).rstrip()


class _Page:
    def __init__(self) -> None:
        self.flows = [_Flow()]
        self.open: list[tuple[str, bool]] = []  # tag and whether the element hides its text
        self.count: Counter[str] = Counter()
        self.hidden = 0
        self.tables: list[list[list[list[str]]]] = []
        self.items: list[int | None] = []  # the next number of each open list

    def text(self, text: str) -> None:
        if self.count["head"] and self.open[-1][0] == "head" and text.strip():
            self._close()
        if self.hidden or self.count["svg"] and not (self.count["text"] or self.count["foreignobject"]):
            return
        text = html.unescape(text)
        if self.count["pre"]:
            *whole, last = text.expandtabs().split("\n")
            for line in whole:
                flow = self.flows[-1]
                flow.put("".join(flow.words) + line)
                flow.words.clear()
            text = last
        self.flows[-1].words.append(text)

    def _draws(self) -> bool:
        """Whether the innermost open element belongs to a drawing or formula."""
        if not (self.count["svg"] or self.count["math"]):
            return False
        return next(tag for tag, _ in reversed(self.open) if tag in DRAWINGS or tag in HOLDERS) in DRAWINGS

    def start(self, tag: str, attributes: str) -> None:
        if self.count["head"] and self.open[-1][0] == "head" and tag not in HEAD:
            self._close()
        drawn = self._draws()
        if drawn and tag in ENDS_DRAWING:
            while self._draws():
                self._close_within(DRAWINGS, set())
            drawn = False
        drawn |= tag in DRAWINGS
        ends, guards = IMPLIED_ENDS.get(tag, (set(), set()))
        if ends and any(self.count[t] for t in ends):
            self._close_within(ends, guards)
        if tag in BLOCKS and self.count["p"]:
            self._close_within({"p"}, SCOPES)
        if tag in ("td", "th", "tr") and not self.tables:
            tag = "div"  # cells outside a table are plain blocks
        given = list(_ATTRIBUTE.finditer(attributes)) if attributes else []
        values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in given}
        hides = tag in UNSEEN or "hidden" in values or bool(_HIDING.search(values.get("style", "")))
        if drawn:
            if attributes.endswith("/") and not (given and given[-1][4] and given[-1].end() == len(attributes)):
                return  # closed by itself; a slash that ends a value without quotes belongs to the value
            hides |= (tag in UNDRAWN or values.get("display") == "none"
                      or values.get("visibility") in ("hidden", "collapse"))
        if tag in VOID:
            if not self.hidden and tag in ("br", "hr"):
                self.flows[-1].end_line(tag == "hr")
            return
        self.open.append((tag, hides))
        self.count[tag] += 1
        self.hidden += hides
        if self.hidden:
            return
        flow = self.flows[-1]
        if tag in BLOCKS:
            flow.end_line(tag in APART and not (tag in ("ul", "ol") and self.items))
        if tag in ("ul", "ol", "menu"):
            first = values.get("start", "1")
            self.items.append((int(first) if first.isdecimal() else 1) if tag == "ol" else None)
        elif tag == "li":
            number = self.items[-1] if self.items else None
            flow.mark = "- " if number is None else f"{number}. "
            flow.indents.append(" " * len(flow.mark))
            if number is not None:
                self.items[-1] = number + 1
        elif tag in ("dd", "blockquote"):
            flow.indents.append("  ")
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag in ("td", "th"):
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.flows.append(_Flow())
        elif tag == "q":
            flow.words.append('"')
        elif tag == "text" and drawn:
            flow.words.append(" ")

    def end(self, tag: str) -> None:
        if self.count[tag]:
            self._close_within({tag}, {"table"} if tag not in ("table", "body", "html") else set())

    def _close_within(self, tags: set[str], guards: set[str]) -> None:
        """Close the innermost element of `tags` and all inside it, unless a guard lies between."""
        for i in range(len(self.open) - 1, -1, -1):
            tag = self.open[i][0]
            if tag in tags:
                while len(self.open) > i:
                    self._close()
                return
            if tag in guards:
                return

    def _close(self) -> None:
        tag, hides = self.open.pop()
        self.count[tag] -= 1
        shown = not self.hidden
        self.hidden -= hides
        if not shown:
            return
        flow = self.flows[-1]
        if tag in ("td", "th"):
            flow.end_line()
            self.flows.pop()
            self.tables[-1][-1].append(flow.lines)
            return
        if tag == "q":
            flow.words.append('"')
        if tag == "text" and self.count["svg"]:
            flow.words.append(" ")
        if tag in BLOCKS:
            flow.end_line(tag in APART and not (tag in ("ul", "ol") and len(self.items) > 1))
        if tag in ("ul", "ol", "menu"):
            self.items.pop()
        elif tag == "li":
            flow.mark = ""
            flow.indents.pop()
        elif tag in ("dd", "blockquote"):
            flow.indents.pop()
        elif tag == "table":
            for line in _aligned(self.tables.pop()):
                flow.put(line)
            flow.gap = bool(flow.lines)

    def finish(self) -> str:
        while self.open:
            self._close()
        self.flows[0].end_line()
        return "\n".join(self.flows[0].lines)


def visible_text(page: str | None) -> str:
    """All text that a browser would show, block by block."""
    out, at, page = _Page(), 0, page or ""
    while match := _MARKUP.search(page, at):
        if match.start() > at:
            out.text(page[at:match.start()])
        at = match.end()
        if match[2]:
            tag = match[2].lower()
            if match[1]:
                out.end(tag)
                continue
            out.start(tag, match[3])
            if tag in RAW and out.open and out.open[-1][0] == tag:
                close = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.IGNORECASE).search(page, at)
                until = close.start() if close else len(page)
                out.text(page[at:until])
                at = until
    out.text(page[at:])
    return out.finish()


def page_texts(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The id and visible `text` of each page.

    Null and empty pages, and pages that show nothing, have an empty text. Broken markup is read as far as it
    makes sense. Rows that repeat an id are read each for itself. Other columns are not read.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(
                {"id": batch["id"], "text": pa.array([visible_text(p) for p in batch["html"].to_pylist()], pa.string())})

    return (pages.select(F.col(id_col).alias("id"), F.col(html_col).cast("string").alias("html"))
            .mapInArrow(extract, f"id {pages.schema[id_col].dataType.simpleString()}, text string")
            .withColumnRenamed("id", id_col))
