"""Main text of web pages.

A page goes through the standard library's event parser once.  Its text falls
into lines, one for each block element, and every line has a ratio of text
characters to tags.  The ratios are smoothed over neighbouring lines with a
Gaussian; lines above a threshold form the content clusters, which are long
text with little markup.

The clusters select regions: the article or main elements they lie in, or, in a page
without those, the lines from the first cluster to the last.  Within a region every line
stays, however short, except where the markup says that it is something else, such as
navigation, a form, an advert or reader comments.  Markup is not always right:

* A navigation or aside without an end tag would take in all that follows, so only
  lines outside the clusters go with it.
* A class or id that merely contains a telling word is not believed of an element with most
  of the page's content, and one that is such a word not of an element with all of it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.sources.tables import read_table

SMOOTHING_LINES = 1.0
THRESHOLD = 0.5

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
REGIONS = frozenset(("article", "main"))
# Elements that never hold main text.
SKIPPED = frozenset("aside audio button canvas dialog footer form head header iframe menu nav noscript object "
                    "script search select style svg template textarea title video".split())
# Elements that may stand in a head; any other ends it, with or without an end tag.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
# Words of class, id and role values that mark other parts of a page.
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer footer form header login menu menubar modal nav navbar navigation newsletter notice notices "
    "notification pagination popup promo promotion recommended related replies respond search share sharing "
    "sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
# Skipped elements that pages forget to end.
LEFT_OPEN = frozenset("aside dialog footer form header menu nav noscript".split())
_NAME = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")
_CUT_TAG = re.compile(r"<[A-Za-z/!?][^>]*")
_KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / SMOOTHING_LINES) ** 2)


class PageLines(HTMLParser):
    """Splits a page into lines of text with their tags and surroundings."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int, int, int]] = []
        self.names: Counter[str] = Counter()
        # Skipped elements by number from 1: the one around each, 0 for none, and
        # whether it surely ends where it seems to.
        self.outside, self.ended = [0], [False]
        self.skipped = 0
        # Elements named as another part of the page, by number from 1: the named
        # element around each, 0 for none.
        self.around, self.plain = [0], [False]
        self.part = 0
        self.region = self.regions = 0
        self.texts: list[str] = []
        self.facts: list[tuple[int, int, int, int, int]] = []
        self._new_line()

    def _new_line(self) -> None:
        self.parts: list[str] = []
        self.tags = self.linked = 0

    def end_line(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.texts.append(text)
            self.facts.append((self.tags, self.linked, self.region, self.skipped, self.part))
        self._new_line()

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.end_line()
            self._leave(len(self.open) - 1)

    def _leave(self, depth: int) -> None:
        """Close the open element at ``depth`` and all inside it."""
        _, self.skipped, self.region, self.part, _ = self.open[depth]
        self.names.subtract(name for name, *_ in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if tag in VOID:
            return
        before = tag, self.skipped, self.region, self.part
        self.names[tag] += 1
        if tag in REGIONS and not self.region:
            self.regions += 1
            self.region = self.regions
        whole = tag in ("html", "body", "main")
        if tag in SKIPPED or not whole and _marks_other_part(attrs):
            self.outside.append(self.skipped)
            self.ended.append(tag not in LEFT_OPEN)
            self.skipped = len(self.outside) - 1
        if not whole and tag != "article" and _names_other_part(attrs, ("class", "id")):
            self.around.append(self.part)
            self.plain.append(any(name in ("class", "id") and not SKIPPED_NAMES.isdisjoint((value or "").lower().split())
                                  for name, value in attrs))
            self.part = len(self.around) - 1
        self.open.append((*before, self.skipped if self.skipped != before[1] else 0))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if self.names[tag] > 0:
            depth = next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag)
            if self.open[depth][-1]:
                self.ended[self.open[depth][-1]] = True
            self._leave(depth)

    def surely_skipped(self) -> np.ndarray:
        """By number, whether an element or one around it is skipped for sure."""
        sure = [False]
        for number in range(1, len(self.outside)):
            sure.append(self.ended[number] or sure[self.outside[number]])
        return np.array(sure)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        self.parts.append(data)
        if self.open and self.open[-1][0] == "a":
            self.linked += len(data)


def _names_other_part(attrs: list[tuple[str, str | None]], names: tuple[str, ...]) -> bool:
    return any(name in names and value and not SKIPPED_NAMES.isdisjoint(_NAME.findall(value.lower()))
               for name, value in attrs)


def _marks_other_part(attrs: list[tuple[str, str | None]]) -> bool:
    return _names_other_part(attrs, ("role",)) or any(
        name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)


def _clusters(lengths: np.ndarray, linked: np.ndarray, tags: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Which of the ``kept`` lines are in content clusters."""
    ratio = np.where(kept, (lengths - linked) / np.maximum(tags, 1), 0)
    smooth = np.convolve(ratio, _KERNEL / _KERNEL.sum())[3:-3]
    return kept & (smooth >= THRESHOLD * smooth.mean())


def _in_other_parts(around: list[int], plain: list[bool], parts: np.ndarray, regions: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Which lines lie in elements named as another part of the page.

    ``content`` has each line's characters in content clusters.  An element with
    more than half of them is no other part, unless its name is ``plain``; then one
    with all of them is none.  If articles
    outside such elements have content, only theirs counts.
    """
    believed = np.ones(len(around), dtype=bool)
    believed[0] = False
    while True:
        outermost = [0]
        for number in range(1, len(around)):
            outermost.append(outermost[around[number]] or (number if believed[number] else 0))
        outer = np.array(outermost)[parts]
        own = content * ((outer == 0) & (regions > 0))
        own = own if own.any() else content
        held = np.bincount(outer, own, len(around))
        held[0] = 0
        held[np.array(plain) & (held < own.sum())] = 0
        if 2 * held.max() <= own.sum():
            return outer > 0
        believed[held.argmax()] = False


def main_text(html: str) -> str:
    """The main text of one page: white space in a line as one space, lines in
    page order joined by one space.  Empty for a page without main text."""
    page = PageLines()
    last = html.rfind("<")
    page.feed(html[:last] if _CUT_TAG.fullmatch(html, max(last, 0)) else html)
    page.close()
    page.end_line()
    if not page.texts:
        return ""
    tags, linked, regions, skipped, parts = np.array(page.facts).T
    lengths = np.array([len(t) for t in page.texts])
    kept = ~page.surely_skipped()[skipped]
    unsure = kept & (skipped > 0)
    if unsure.any():
        kept &= ~unsure | (2 * linked <= lengths) & _clusters(lengths, linked, tags, kept)
    if parts.any():
        content = _clusters(lengths, linked, tags, kept)
        kept &= ~_in_other_parts(page.around, page.plain, parts, regions, lengths * content)
    content = _clusters(lengths, linked, tags, kept)
    chosen = np.unique(regions[content & (regions > 0)])
    if len(chosen):
        kept &= np.isin(regions, chosen)
    elif content.any():
        first, last = np.flatnonzero(content)[[0, -1]]
        kept[:first] = kept[last + 1:] = False
        near = np.concatenate([[False], content, [False]])
        kept &= (2 * linked <= lengths) | (near[:-2] & content & near[2:])
    return " ".join(t for t, keep in zip(page.texts, kept.tolist()) if keep)


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page.

    ``pages`` also needs ``html``; a null or empty page has an empty text.  Each
    row stands for itself, and pages never leave the task that reads them.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py() or "") for h in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts],
                                             ["page_id", "url", "text"])

    return (pages.selectExpr("cast(page_id as long) page_id", "url", "html")
            .mapInArrow(extract, "page_id long, url string, text string"))


def main_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length in characters for every page."""
    return main_texts(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
