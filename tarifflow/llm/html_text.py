"""Visible text of web pages, laid out as a browser shows it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.sources import read_table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head title script style template noscript iframe object audio video canvas datalist annotation annotation-xml".split())
# What these hold never ends an element around them.
SEALED = {"template", "noscript", "iframe"}
IN_HEAD = set("title meta link base script style noscript template".split())
# Blocks that stand apart from their neighbours by an empty line, and other blocks.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = SPACED | set("html body div article section nav header footer main aside li dt dd tr td th thead tbody tfoot "
                      "caption form fieldset address details summary dialog figcaption legend option center".split())
# A start tag first ends these open elements, unless one of the second set lies between.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
        "option": ({"option"}, {"select"})}
# Drawings and formulas end where one of these begins, unless it lies in an element that holds HTML.
FOREIGN = {"svg", "math"}
HTML_ONLY = set("b big blockquote br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 hr i img li menu nobr ol p pre ruby s "
                "small span strong strike sub sup table tt u ul var".split())
HOLDS_HTML = set("foreignobject desc title mi mo mn ms mtext annotation-xml".split())
# Elements nested deeper than this become siblings, as browsers do it too.
DEEPEST = 200
# Longer cells don't widen their column.
WIDEST_CELL = 60
BREAK = object()


class Element:
    """A tag with its attributes and children, which are elements and strings."""

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children = tag, attributes, []

    @property
    def visible(self) -> bool:
        style = re.sub(r"\s", "", self.attributes.get("style") or "").lower()
        return not (self.tag in HIDDEN or "hidden" in self.attributes or "display:none" in style
                    or "visibility:hidden" in style or self.tag == "dialog" and "open" not in self.attributes)


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, with the end tags that its author left out."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        self.feed(html)
        self.close()

    def _end(self, tags: set[str], within: set[str]) -> None:
        """Closes the innermost open element of these tags, if none of ``within`` lies inside it."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in within or self.open[i].tag in SEALED:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end({"head"}, BLOCKS)
        if tag in HTML_ONLY:
            self._end(FOREIGN, BLOCKS | HOLDS_HTML)
        if tag in BLOCKS:
            self._end({"p"}, BLOCKS - {"p"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag in ("html", "body"):
            return
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID and len(self.open) < DEEPEST:
            self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN or tag in FOREIGN:
            self._end({tag}, set())
        elif tag not in ("html", "body"):
            self._end({tag}, {"table"} if tag in BLOCKS and tag != "table" else BLOCKS - {tag})

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.open.pop()
        self.open[-1].children.append(data)


def _flow(element: Element) -> Iterator:
    """Strings, line breaks and block elements of an element, in order, through its inline elements."""
    for child in element.children:
        if isinstance(child, str):
            yield child
        elif not child.visible:
            continue
        elif child.tag == "br":
            yield BREAK
        elif child.tag in BLOCKS:
            yield child
        elif child.tag == "svg":
            yield from _drawn(child)
        else:
            yield from _flow(child)


def _drawn(element: Element, in_text: bool = False) -> Iterator:
    """What a drawing shows as text: its text elements, and the HTML in it, each apart from the others."""
    for child in element.children:
        if isinstance(child, str):
            if in_text:
                yield child
        elif child.visible and child.tag not in ("desc", "metadata"):
            apart = child.tag in ("text", "foreignobject")
            if apart:
                yield " "
            yield from _flow(child) if child.tag == "foreignobject" else _drawn(child, in_text or apart)
            if apart:
                yield " "


def _rows(part_of_table: Element, loose: list[str]) -> list[list[list[str]]]:
    """The rows of a table, each a list of cells, each a list of lines; other content goes to ``loose``."""
    rows, row = [], None
    for part in _flow(part_of_table):
        tag = part.tag if isinstance(part, Element) else None
        if tag in ("td", "th"):
            if row is None:
                rows.append(row := [])
            span = part.attributes.get("colspan") or ""
            row += [layout(part), *[[]] * (min(int(span), 100) - 1 if re.fullmatch("[0-9]{1,4}", span) else 0)]
        elif tag in ("tr", "thead", "tbody", "tfoot"):
            rows += _rows(part, loose)
            row = None
        elif tag:
            loose += layout(part)
        elif part is not BREAK and part.strip():
            loose.append(" ".join(part.split()))
    return rows


def _table(table: Element) -> list[str]:
    """The lines of a table, its cells in aligned columns two blanks apart."""
    lines: list[str] = []
    rows = _rows(table, lines)
    sizes = ([max((len(line) for line in cell if len(line) <= WIDEST_CELL), default=0) for cell in row] for row in rows)
    widths = [max(column) for column in zip_longest(*sizes, fillvalue=0)]
    for row in rows:
        for line in zip_longest(*row, fillvalue=""):
            lines.append("  ".join(text.ljust(width) for text, width in zip(line, widths)).rstrip())
    return lines


def layout(element: Element) -> list[str]:
    """The lines of a block element. An empty string is an empty line."""
    if element.tag == "table":
        return _table(element)
    lines: list[str] = []
    run: list[str] = []
    number, apart = 0, False

    def end_run() -> None:
        nonlocal apart
        text = "".join(run)
        run.clear()
        if element.tag == "pre":
            own = text.strip("\n").split("\n") if text.strip() else []
        else:
            own = [line for line in (" ".join(line.split()) for line in text.split("\0")) if line]
        if own:
            lines.extend([""] * (apart and bool(lines)) + own)
            apart = False

    for part in _flow(element):
        if part is BREAK:
            run.append("\n" if element.tag == "pre" else "\0")
        elif isinstance(part, str):
            run.append(part.replace("\0", ""))
        else:
            end_run()
            own = layout(part)
            if part.tag == "li":
                number += 1
                mark = f"{number}. " if element.tag == "ol" else "- "
                own = [(" " * len(mark) if i else mark) + line if line else "" for i, line in enumerate(own)]
            if own:
                spaced = part.tag in SPACED and element.tag != "li"
                lines.extend([""] * ((apart or spaced) and bool(lines)) + own)
                apart = spaced
    end_run()
    return lines


def visible_text(html: str | None) -> str:
    """All text of a page that a reader sees, one line per line of text."""
    return "\n".join(layout(TreeBuilder(html or "").root))


def extract_text(pages: DataFrame) -> DataFrame:
    """The visible text of every page: ``page_id`` and ``text``.

    Missing end tags are implied as browsers do it. Scripts, styles, the head and hidden elements are left
    out; formulas and the text of drawings are kept. Paragraphs, headings, lists and tables stand apart by an empty line, list items carry their mark,
    and table cells are aligned in columns. A null or empty page gives an empty text; repeated rows are
    rendered again; an empty table gives no rows.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(map(visible_text, batch.column(1).to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], names=["page_id", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("html").cast("string")).mapInArrow(
        extract, "page_id long, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages"))
