"""Visible text of HTML pages, laid out as a reader sees it.

A tree builder follows the markup, supplying the end tags that authors leave out. Elements that a
browser doesn't show are dropped with all they hold; everything else is rendered: blocks on lines of
their own, paragraphs with a blank line around them, list items with their marks, and table cells in
aligned columns. No text is judged as boilerplate.
"""

from __future__ import annotations

import html
import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from flightlens.llm.word_hashes import text_blocks

HIDDEN = frozenset("head script style template noscript title meta link iframe object svg canvas audio video select datalist dialog".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT = frozenset("script style title textarea noscript iframe".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCKS = SPACED | frozenset(
    "html body div article section main header footer nav aside address form fieldset li dt dd tr td th thead tbody tfoot caption hr figcaption details summary center".split()
)
#: An opening tag ends these open elements, as far as they lie inside the nearest of the bounds.
IMPLIED_ENDS: dict[str, tuple[frozenset[str], frozenset[str]]] = {
    "li": (frozenset({"li"}), frozenset({"ul", "ol"})),
    "dt": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "dd": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "tr": (frozenset({"tr"}), frozenset({"table"})),
    "td": (frozenset({"td", "th"}), frozenset({"tr", "table"})),
    "th": (frozenset({"td", "th"}), frozenset({"tr", "table"})),
    **{tag: (frozenset({"thead", "tbody", "tfoot", "caption"}), frozenset({"table"})) for tag in ("thead", "tbody", "tfoot")},
}
#: Elements nested deeper than this are laid out as part of the deepest that counts; browsers stop at 512.
MOST_DEPTH = 2_000

_NAME = re.compile(r"/?[a-zA-Z][^\s/>]*")
#: What follows a tag's name up to its end; a quote opens a value only after an equals sign.
_REST = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+>""")
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_MAY_HIDE = re.compile(r"hidden|style", re.I)
_SPACES = re.compile(r"[ \t\n\r\f]+")


@dataclass(slots=True)
class Element:
    tag: str
    children: list[Element | str] = field(default_factory=list)
    hidden: bool = False
    #: Of a table cell: how many rows and columns it covers.
    spans: tuple[int, int] = (1, 1)


def _values(attributes: str) -> dict[str, str]:
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value))
    return values


def _spans(attributes: str) -> tuple[int, int]:
    """The rows and columns that a table cell covers, within the limits of the HTML standard; 0 rows are all that follow."""
    if "span" not in attributes.lower():
        return 1, 1
    values = _values(attributes)
    number = lambda name: int(found[0]) if (found := re.match(r"\s*[0-9]{1,9}", values.get(name, ""))) else 1
    return min(number("rowspan") or 65_534, 65_534), min(number("colspan") or 1, 1_000)


def _hides(attributes: str) -> bool:
    """Whether a tag's attributes keep its element from being shown: ``hidden``, or a style that says so."""
    if not _MAY_HIDE.search(attributes):
        return False
    values = _values(attributes)
    style = {}
    for declaration in html.unescape(values.get("style", "")).lower().split(";"):
        name, _, value = declaration.partition(":")
        style[name.strip()] = value.replace("!important", "").strip()
    return "hidden" in values or style.get("display") == "none" or style.get("visibility") == "hidden"


def _next_tag(markup: str, at: int) -> tuple[int, str, str, int]:
    """Where the next tag or comment starts, its name (with a slash in front if it ends an element), its attributes, and its end.

    Comments have no name. A tag that never ends takes all that follows with it, as in browsers.
    """
    while (start := markup.find("<", at)) >= 0:
        if markup.startswith("<!--", start):
            end = markup.find("-->", start + 4)
            return start, "", "", end + 3 if end >= 0 else len(markup)
        if name := _NAME.match(markup, start + 1):
            rest = _REST.match(markup, name.end())
            if not rest:
                return start, "", "", len(markup)
            return start, name[0].lower(), markup[name.end() : rest.end() - 1], rest.end()
        if markup[start + 1 : start + 2] in ("!", "?", "/"):
            return start, "", "", markup.find(">", start) + 1 or len(markup)
        at = start + 1  # a plain less-than sign
    return len(markup), "", "", len(markup)


def parse(markup: str) -> Element:
    """The tree of visible elements; end tags that are missing are implied, unmatched ones ignored.

    Hidden elements are opened and closed like all others, but they and what they hold stay out of the tree.
    """
    root = Element("html")
    stack, at, end = [root], 0, len(markup)
    opened: Counter[str] = Counter()

    def close(tags: frozenset[str], bounds: frozenset[str]) -> None:
        if not any(opened[tag] for tag in tags):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                opened.subtract(element.tag for element in stack[i:])
                del stack[i:]
                return
            if stack[i].tag in bounds:
                return

    def add(child: Element | str) -> None:
        if not stack[-1].hidden:
            stack[-1].children.append(child)

    while at < end:
        start, tag, attributes, after = _next_tag(markup, at)
        if start > at:
            add(html.unescape(markup[at:start]))
        at = after
        if not tag:
            continue
        if tag.startswith("/"):
            tag = tag[1:]
            if tag == "br":
                add(Element("br"))
            else:
                close(frozenset({tag}), frozenset({"table"}) if tag not in ("table", "body", "html") else frozenset())
            continue
        hides = _hides(attributes)
        if tag in ("html", "body", "head"):
            root.hidden |= hides and tag != "head"
            continue
        invisible = tag in HIDDEN or hides
        if tag in RAW_TEXT and not opened["svg"]:
            at, inside = _past(markup, tag, at)
            if not invisible:
                add(Element(tag, [html.unescape(inside)]))
            continue
        if tag in IMPLIED_ENDS:
            close(*IMPLIED_ENDS[tag])
        if tag in BLOCKS:
            close(frozenset({"p"}), frozenset({"td", "th", "li", "div", "table"}))
        element = Element(tag, hidden=invisible or stack[-1].hidden)
        if tag in ("td", "th"):
            element.spans = _spans(attributes)
        if not element.hidden:
            add(element)
        # Hidden elements are never laid out, so they may nest as deep as they like.
        if tag not in VOID and not attributes.endswith("/") and (element.hidden or len(stack) < MOST_DEPTH):
            stack.append(element)
            opened[tag] += 1
    return root


def _past(markup: str, tag: str, at: int) -> tuple[int, str]:
    """Where an element ends that holds text without markup, and that text."""
    match = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(markup, at)
    return (match.end(), markup[at : match.start()]) if match else (len(markup), markup[at:])


def _lines(element: Element) -> list[str]:
    """The element's lines; an empty one stands for the space between paragraphs."""
    lines: list[str] = []
    inline: list[str] = []

    def flush() -> None:
        for line in _SPACES.sub(" ", "".join(inline)).split("\v"):
            if line := line.strip():
                lines.append(line)
        inline.clear()

    def walk(parent: Element, number: int = 0) -> None:
        for child in parent.children:
            if isinstance(child, str):
                inline.append(child.replace("\v", " "))
            elif child.tag == "br":
                inline.append("\v")
            elif child.tag not in BLOCKS:
                walk(child)
            else:
                flush()
                if child.tag == "table":
                    block = _table(child)
                elif child.tag == "pre":
                    block = _text(child).strip("\n").split("\n")
                else:
                    block = _lines(child)
                if child.tag == "li":
                    number += 1
                    mark = f"{number}. " if parent.tag == "ol" else "- "
                    block = [(mark if i == 0 else " " * len(mark)) + line if line else "" for i, line in enumerate(block)]
                space = [""] if child.tag in SPACED and block else []
                lines.extend(space + block + space)

    walk(element)
    flush()
    return lines


def _text(element: Element) -> str:
    """The text of an element as it is, white space included."""
    found, rest = [], [element]
    while rest:
        child = rest.pop()
        if isinstance(child, str):
            found.append(child)
        elif child.tag == "br":
            found.append("\n")
        else:
            rest.extend(reversed(child.children))
    return "".join(found)


def _table(table: Element) -> list[str]:
    """One line per row, each cell in the column where a browser puts it; text outside cells comes first."""
    rows: list[list[Element]] = []
    outside = Element("div")

    def collect(parent: Element) -> None:
        for child in parent.children:
            if isinstance(child, Element) and child.tag in ("thead", "tbody", "tfoot"):
                collect(child)
            elif isinstance(child, Element) and child.tag == "tr":
                rows.append([])
                for cell in child.children:
                    (rows[-1] if isinstance(cell, Element) and cell.tag in ("td", "th") else outside.children).append(cell)
            elif isinstance(child, Element) and child.tag in ("td", "th"):
                rows.append([child])
            else:
                outside.children.append(child)

    collect(table)
    taken: dict[int, int] = {}  # by column, the first row that no cell from above reaches into
    placed: list[list[tuple[int, int, str]]] = []
    for number, row in enumerate(rows):
        column = 0
        placed.append([])
        for cell in row:
            while taken.get(column, 0) > number:
                column += 1
            down, across = cell.spans
            if down > 1:
                taken.update(dict.fromkeys(range(column, column + across), number + down))
            content = _lines(cell)
            placed[-1].append((column, across, " ".join([line for line in content if line])))
            column += across
    widths: dict[int, int] = {}
    for column, across, text in sorted([cell for row in placed for cell in row], key=itemgetter(1)):
        before = sum([widths.get(i, 0) + 2 for i in range(column, column + across - 1)])
        last = column + across - 1
        widths[last] = max(widths.get(last, 0), len(text) - before)
    starts, at = {}, 0
    for column in range(max(widths, default=-1) + 1):
        starts[column] = at
        at += widths.get(column, 0) + 2
    laid = []
    for row in placed:
        line = ""
        for column, _, text in row:
            if text:
                line = line.ljust(starts[column]) + text
        laid.append(line)
    return _lines(outside) + [line for line in laid if line]


def render(markup: str | None) -> str | None:
    """The page's visible text; null for null, empty for a page that shows nothing."""
    if markup is None:
        return None
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 5 * MOST_DEPTH))  # each level takes up to four calls
    out: list[str] = []
    for line in _lines(parse(markup)):
        if line or (out and out[-1]):
            out.append(line)
    return "\n".join(out).strip("\n")


def extract_text(pages: DataFrame, markup: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the markup column replaced by its visible ``text``; a column of that name is replaced.

    Each row is rendered by itself, so repeated rows give repeated texts and null markup a null text.
    """
    kept = [name for name in pages.columns if name not in (markup, text)]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, markup):
                texts = pa.array([render(value) for value in block.column(markup).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*(block.column(name) for name in kept), texts], [*kept, text])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name in kept), f"`{text}` string"])
    return pages.select(*(pages[name] for name in kept), pages[markup]).mapInArrow(convert, schema)
