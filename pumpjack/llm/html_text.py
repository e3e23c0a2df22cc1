"""The main text of web pages, by two passes of rules over their blocks.

The first pass decides the clear blocks.  Text with enough words, enough of them stop words and
few of them links is main text.  Mostly links is boilerplate, and so is whatever stands in an
element for menus, forms, comments and the like.  The second pass gives every other block, such
as a heading, a short paragraph or a table row, the label of its nearest decided neighbour.
Blocks are nearer the smaller the element that holds both, then the fewer blocks lie between.
"""

from __future__ import annotations

import html
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpjack.llm import flat

# The most frequent short words of each language.
STOP_WORDS = {
    "de": "das dem den der des die ein eine er es für im in ist mit nicht sich sie und von zu auf",
    "en": "a and are as at be by for from in is it of on that the this to was with he you",
    "es": "a con de del el en es la las lo los no para por que se su un una y",
    "fr": "au aux dans de des du elle en est et il la le les par pas pour que qui sur un une",
    "it": "al che con da dei del della di e gli i il in la le non per si sono un una",
    "nl": "aan dat de een en het in is met niet op te van voor zijn",
    "pt": "a ao as com da de do dos e em mais na no o os para por que se um uma",
}
STOP_WORDS = {lang: frozenset(words.split()) for lang, words in STOP_WORDS.items()}

# A block of this many words and this share of stop words is main text, unless over this share
# of its letters stands in links.
MIN_WORDS = 10
MIN_STOP_WORDS = 0.1
MAX_LINKS = 0.33

# Elements that only mark up a part of a line; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Ended by the next element of their kind, if not before; a paragraph ends with any other block.
REPEATED = frozenset("dd dt li option td th tr".split())
# Their content isn't markup and never shown as text.
RAW = frozenset("iframe noembed noframes noscript script style template textarea title xmp".split())

# Parts of a page that aren't its main text, whatever they hold.  An article may still begin
# within those of the first kind, which also wrap whole pages or are left open.
AROUND = frozenset("form head header nav".split())
ASIDE = frozenset("aside button canvas datalist dialog footer menu object select svg".split())
MAIN = frozenset("article main".split())
ASIDE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
# The first or last word of a class or an id that names such a part.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promotion replies share sharing sidebar signup sponsor sponsored subscribe "
    "topbar".split())
# Beside one of these words, the name tells how a page is laid out.
LAYOUT_NAMES = frozenset("has no open closed with without".split())

TAG = re.compile(r"<(?:(/?)([A-Za-z][^\s/>]*)|!--|[!?/])")
# The rest of a tag; a quoted value may hold ">".
REST = re.compile(r"""(?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?)*+>""")
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*+(?:=\s*+("[^"]*"|'[^']*'|[^\s>]*))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
WORD = re.compile(r"\w+")

# How firmly a part is set aside.
SHOWN, WRAPPED, FIRM = range(3)


class Block(NamedTuple):
    """A run of text without a break, and how much of it is linked.  ``level`` counts the elements
    that hold both this block and the one before."""

    text: str
    linked: int
    level: int
    aside: bool
    main: bool
    heading: bool


def _aside(name: str, attributes: str) -> int:
    """How firmly a start tag sets its part of the page aside."""
    kind = FIRM if name in ASIDE else WRAPPED if name in AROUND else SHOWN
    if name in ("html", "body", "main") or not attributes.strip(" /"):
        return kind
    given = {key.lower(): value.strip("\"'") for key, value in ATTRIBUTE.findall(attributes)}
    if ("hidden" in given or given.get("role", "").lower() in ASIDE_ROLES
            or re.search(r"display\s*:\s*none", given.get("style", ""))):
        return FIRM
    for given_name in f"{given.get('class', '')} {given.get('id', '')}".split():
        words = [word.lower() for word in NAME_PART.findall(given_name)]
        if words and not ASIDE_NAMES.isdisjoint((words[0], words[-1])) and LAYOUT_NAMES.isdisjoint(words):
            return FIRM
        if words in (["header"], ["site", "header"]):
            kind = max(kind, WRAPPED)
    return kind


class Outline:
    """Collects the blocks of one page while its tags are read."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.opened = [("", SHOWN, False)]  # name, how firmly aside, whether in a main part
        self.counts: dict[str, int] = {}  # how often each name is open
        self.pieces: list[str] = []
        self.linked = self.level = 0

    def add(self, text: str, in_link: bool) -> None:
        self.pieces.append(text)
        self.linked += len(text) if in_link else 0

    def finish_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            name, aside, main = self.opened[-1]
            self.blocks.append(Block(text, self.linked, self.level, aside != SHOWN, main, name in HEADINGS))
            self.level = len(self.opened)
        self.pieces, self.linked = [], 0

    def open(self, name: str, attributes: str) -> None:
        self.finish_block()
        last = self.opened[-1][0]
        if last in ("p", "head") or (last == name and name in REPEATED):
            self.close(last)
        _, outer, in_main = self.opened[-1]
        own = _aside(name, attributes)
        if name == "header" and own == WRAPPED and in_main:
            own = SHOWN
        if name in MAIN and outer == WRAPPED:
            outer = SHOWN
        self.opened.append((name, max(own, outer), in_main or name in MAIN))
        self.counts[name] = self.counts.get(name, 0) + 1

    def close(self, name: str) -> None:
        self.finish_block()
        closed = None if self.counts.get(name) else name
        while closed != name:
            closed = self.opened.pop()[0]
            self.counts[closed] -= 1
        self.level = min(self.level, len(self.opened))


def blocks(page: str) -> list[Block]:
    """The blocks of text in a page, in order.

    Broken markup is read much as browsers do: end tags without a start are ignored, what is left
    open ends with the element around it, and a tag that the page's end cuts off is dropped.
    """
    outline = Outline()
    at, last, in_link = 0, page.rfind(">"), False
    while at < len(page):
        tag = TAG.search(page, at)
        outline.add(html.unescape(page[at:tag.start() if tag else len(page)]), in_link)
        if not tag or tag.start() > last:
            break
        if not tag[2]:
            end = "-->" if tag[0] == "<!--" else ">"
            at = page.find(end, tag.start() + 2) + len(end)
            if at < len(end):
                break
            continue
        name, starts = tag[2].lower(), not tag[1]
        rest = REST.match(page, tag.end())
        at = rest.end() if rest else page.index(">", tag.end()) + 1
        attributes = page[tag.end():at - 1]
        if name == "a":
            in_link = starts and "href" in attributes.lower()
        if name in RAW:
            end = re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE).search(page, at) if starts else None
            if starts and not end:
                break
            at = end.start() if end else at
        elif name in ("br", "img"):
            outline.add(" ", in_link)
        elif name in VOID and name not in INLINE:
            outline.finish_block()
        elif name not in INLINE:
            outline.open(name, attributes) if starts else outline.close(name)
    outline.finish_block()
    return outline.blocks


def _by_words(block: Block) -> bool | None:
    """Whether a block's own words make it main text; None if they don't tell."""
    if block.linked > MAX_LINKS * len(block.text):
        return None if block.heading else False
    words = WORD.findall(block.text.lower())
    if len(words) < MIN_WORDS:
        return None
    stop_words = max(sum(word in known for word in words) for known in STOP_WORDS.values())
    return True if stop_words >= MIN_STOP_WORDS * len(words) else None


def _decided_before(levels: Iterable[int], labels: Iterable[bool | None]) -> Iterator[tuple]:
    """The last decided block before each one: the level of the smallest element that holds
    both, the number of blocks back as a negative, and the label."""
    level, back, label = -1, 0, None
    for own_level, own_label in zip(levels, labels):
        level, back = min(level, own_level), back - 1
        yield level, back, label
        if own_label is not None:
            level, back, label = sys.maxsize, 0, own_label


def main_blocks(found: list[Block]) -> list[bool]:
    """Which of a page's blocks are its main text.

    Where a page marks an article or a main part, the rest isn't main text.  If no block is clear
    main text, all are that aren't clearly something else.
    """
    marked = any(block.main and not block.aside for block in found)
    outside = [block.aside or (marked and not block.main) for block in found]
    labels = [None if out else _by_words(block) for out, block in zip(outside, found)]
    if True not in labels:
        return [not out and label is None for out, label in zip(outside, labels)]
    # In a marked part, what stands around it says nothing about its short blocks.
    known = labels if marked else [False if out else label for out, label in zip(outside, labels)]
    levels = [block.level for block in found]
    before = _decided_before(levels, known)
    after = [*_decided_before([0, *levels[:0:-1]], known[::-1])][::-1]
    result = []
    for block, out, label, last, following in zip(found, outside, labels, before, after):
        if not out and label is None:
            # Of two equally near ones, a heading belongs to what follows.
            near = [(level, block.heading and side, back, told)
                    for side, (level, back, told) in enumerate((last, following)) if told is not None]
            label = max(near)[-1]
        result.append(not out and label)
    return result


def main_text(page: str | None) -> str:
    """The main text of a page, its blocks parted by empty lines; empty if there is none."""
    found = blocks(page or "")
    return "\n\n".join(block.text for block, kept in zip(found, main_blocks(found)) if kept)


def extract(pages: DataFrame, html_column: str = "html", id_columns: Sequence[str] = ("page_id", "url")) -> DataFrame:
    """One row per row of ``pages``: its ``id_columns`` and the main ``text`` of its HTML.

    A page that is null, empty or without main text gives an empty text, an empty table an empty
    table.  Repeated rows stay, and other columns may have any name.  Pages of any length are read
    whole, in time in proportion to their length, each by itself.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in flat.slices(batches, "html"):
            texts = pa.array([main_text(page.as_py()) for page in part.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([part.column("ids"), texts], ["ids", "text"])

    rows = pages.select(F.struct(*id_columns).alias("ids"), F.col(html_column).alias("html"))
    kind = rows.schema["ids"].dataType.simpleString()
    return rows.mapInArrow(task, f"ids {kind}, text string").select("ids.*", "text")
