"""Main text of web pages by the distribution of text over their lines.

Markup is stripped and every block becomes a line.  Lines of menus, adverts and
the like count as silent.  Where the text in a sliding window of lines surges,
the main text starts; where it dives to nothing, the main text ends.  Text that
the page marks as an article weighs more than other text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kedai.llm.batches import by_size, texts
from kedai.session import ship_package

#: Lines whose text is summed.
WINDOW = 3

#: Elements without main text.
SILENT = frozenset(
    "head title script style noscript template svg iframe object nav header footer aside form menu dialog button select textarea".split()
)
#: Words in a class, id or role that mark an element without main text.
SILENT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "footer header menu modal nav navbar navigation navigation-menu newsletter notice popup promo promoted promotion related share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that hold a page's main text.
MAIN = frozenset(("article", "main"))
#: How much more text weighs inside of them.
MAIN_WEIGHT = 4
#: Elements and names of elements whose own parts may be marked as articles, such as reader comments and teasers.
LISTING = frozenset("aside comment comments promo promoted recommended related sidebar widget".split())
#: Elements that start and end a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text no reader sees.
UNSEEN = frozenset("head title script style noscript template svg".split())
#: Elements whose lines stand side by side in the page's layout.
HOLDERS = frozenset(("div", "td", "th"))
#: Elements that tags inside of them do not end, unless it is their own end tag or that of a table around them.
SCOPES = MAIN | frozenset("table caption td th button object template noscript svg".split())
_TABLE = MAIN | {"table"}
_TABLE_PARTS = frozenset("caption tbody td tfoot th thead tr".split())
#: For a start tag, the open elements that it ends although their end tags are left out, and the elements that shield them.
IMPLIED_ENDS = {tag: [(("p", "head"), SCOPES)] for tag in BLOCKS - _TABLE_PARTS - {"html", "legend", "option"} | {"dialog"}}
for _tags, _ended, _shields in (
    ("li", "li", SCOPES | {"ul", "ol", "menu"}),
    ("dt dd", "dt dd", SCOPES | {"dl"}),
    ("td th", "td th caption", _TABLE | {"tr"}),
    ("tr", "tr td th caption", _TABLE),
    ("tbody thead tfoot", "tbody thead tfoot tr td th caption", _TABLE),
    ("option optgroup", "option", SCOPES | {"select"}),
):
    for _tag in _tags.split():
        IMPLIED_ENDS.setdefault(_tag, []).append((tuple(_ended.split()), _shields))
#: Elements that part a page even if they hold few lines.
PARTING = frozenset(("nav", "header", "footer"))
#: A silent line parts the texts around it like so many characters at most.
SILENCE = 20


class _Line(NamedTuple):
    text: str
    #: Length of the text, or 0 if the line is silent.
    length: int
    #: How much it parts the texts around it.
    silence: int
    #: Whether the line is inside a main element.
    inside: bool
    #: Number of the outermost main element around the line, or else of the innermost holder.
    holder: int


class _Lines(HTMLParser):
    """Collects the lines of a page; two tags that meet make none."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self._text: list[str] = []
        self._linked = self._main = self._links = self._count = 0
        #: Open elements, where each tag occurs among them, and the numbers of the holders.
        self._open: list[str] = []
        self._places: dict[str, list[int]] = {}
        self._holders = [0]
        #: Place of the outermost silent element, and whether articles in it are silent as well.
        self._silent: int | None = None
        self._listing = False

    def end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            # A line that is mostly links belongs to a menu, unless the article has it.
            self._add(text, len(text) if self._main or 2 * self._linked < len(text) else 0)
        self._text, self._linked = [], 0

    def _add(self, text: str, length: int) -> None:
        self.lines.append(_Line(text, length, 0 if length else min(len(text), SILENCE), self._main > 0, self._holder()))

    def _holder(self) -> int:
        return self._outermost if self._main else self._holders[-1]

    def _last(self, tags: Iterable[str]) -> int:
        return max((self._places[tag][-1] for tag in tags if self._places.get(tag)), default=-1)

    def _begin(self, tag: str) -> None:
        self._places.setdefault(tag, []).append(len(self._open))
        self._open.append(tag)
        if tag in MAIN:
            self._main += 1
            if self._main == 1:
                self._count += 1
                self._outermost = self._count
        if tag in HOLDERS:
            self._count += 1
            self._holders.append(self._count)

    def _end(self, place: int) -> None:
        """End the element at this place and all elements in it."""
        while len(self._open) > place:
            tag = self._open.pop()
            self._places[tag].pop()
            self._main -= tag in MAIN
            if tag in HOLDERS:
                self._holders.pop()
        if self._silent is not None and self._silent >= place:
            self._silent, self._listing = None, False

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_line()
        for ended, shields in IMPLIED_ENDS.get(tag, ()):
            places = [self._places[e][-1] for e in ended if self._places.get(e)]
            if places:
                shield = self._last(shields.difference(ended))
                places = [place for place in places if place > shield]
                if places:
                    self._end(min(places))
        if tag == "br" and self._silent is None:
            self._text.append(" ")
        if tag in VOID or tag in ("html", "body"):
            return
        if tag in MAIN and not self._listing:
            # An element before the article that was never closed does not hide it.
            self._silent = None
        if self._silent is None and (names := self._silent_names(tag, attrs)):
            if tag not in MAIN or tag == "article" and names & LISTING:
                self._silent, self._listing = len(self._open), bool(names & LISTING)
                if tag in PARTING:
                    self.lines += [_Line("", 0, SILENCE, self._main > 0, self._holder())] * WINDOW
        elif self._silent is None and tag == "a":
            self._links += 1
        if self._silent is not None or tag in BLOCKS:
            self._begin(tag)

    def _silent_names(self, tag, attrs) -> set[str]:
        """The tag's own name and those of its class, id and role that mark it as silent."""
        if tag in SILENT:
            return set() if tag == "header" and self._main else {tag}
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        return {n for name in names.split() for n in (name, *name.replace("_", "-").split("-")[:1]) if n in SILENT_NAMES}

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_line()
        if tag == "a" and self._silent is None:
            self._links = max(0, self._links - 1)
        shields = () if tag in MAIN else _TABLE if tag in _TABLE_PARTS else SCOPES
        place = self._last((tag,))
        if place > self._last(s for s in shields if s != tag):
            self._end(place)

    def handle_data(self, data):
        if self._silent is None:
            self._text.append(data)
            if self._links:
                self._linked += len(data.strip())
        elif not self._text and not UNSEEN & {self._open[self._silent], self._open[-1]} and data.strip():
            # Hidden text still takes its place in the distribution.
            self._add(data.strip(), 0)


def _main_stretch(lines: list[_Line]) -> list[_Line]:
    """The lines of the main text.

    It has the stretch with most text, and on both sides further stretches that
    are longer than the silence before them or stand in the same element.  Text
    inside an article and text outside of one do not belong together.
    """
    lengths = np.array([line.length for line in lines], np.int64)
    silence = np.array([line.silence for line in lines], np.int64)
    inside = np.array([line.inside for line in lines], bool)
    heard = np.flatnonzero(lengths)
    # A window without text lies between two stretches, or the border of an article.
    dives = (np.diff(heard) > WINDOW) | (np.diff(inside[heard].astype(int)) != 0)
    stretches = np.split(heard, np.flatnonzero(dives) + 1)
    weights = lengths * np.where(inside, MAIN_WEIGHT, 1)
    main = stretches[int(np.argmax([weights[s].sum() for s in stretches]))]
    chosen = inside[main[0]]
    holders = {lines[i].holder for i in main}
    gain = np.concatenate([[0], np.cumsum(lengths - silence)])
    start, end = int(main[0]), int(main[-1])
    alike = [s for s in stretches if inside[s[0]] == chosen]
    for stretch in (s for s in alike if s[0] > main[-1]):
        own = {lines[i].holder for i in stretch}
        if gain[stretch[-1] + 1] > gain[end + 1] or own & holders:
            end = int(stretch[-1])
            holders |= own
    for stretch in (s for s in reversed(alike) if s[-1] < main[0]):
        own = {lines[i].holder for i in stretch}
        if gain[start] > gain[stretch[0]] or own & holders:
            start = int(stretch[0])
            holders |= own
    return [line for line in lines[start : end + 1] if line.length and line.inside == chosen]


def main_text(html: str) -> str:
    """The page's main text: its blocks joined by line feeds; empty if there is none."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    if not any(line.length for line in parser.lines):
        return ""
    return "\n".join(line.text for line in _main_stretch(parser.lines))


def extract(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """The pages' other columns and their main text; a null page has an empty text."""
    ship_package(pages.sparkSession)
    others = [F.col(c) for c in pages.columns if c not in (html_col, text_col)]
    source = pages.select(*others, F.col(html_col).cast("string").alias("the page"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "the page"):
            found = pa.array(map(main_text, texts(batch, "the page")), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*batch.schema.names[:-1], text_col])

    return source.mapInArrow(run, StructType([*source.schema[:-1], StructField(text_col, StringType())]))
