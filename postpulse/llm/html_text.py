"""Main text of web pages from the ratio of text to tags.

The standard library's parser streams its events. Each block of text becomes a
line with the number of tags met on the way to it. The ratio of the two is
nothing for a line in an element whose tag or name says that it stands around
the content. The ratios are smoothed with a Gaussian and split into two
clusters, and the lines in the upper one show which regions hold the content:
the article or main element with nearly all of them, or else every region with
one of them and what lies between. Titles and short paragraphs in a region stay.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr br img".split())
CONTAINERS = frozenset("article main section div td body".split())
NEVER_TEXT = frozenset("head title script style noscript template iframe object svg math canvas button select option "
                       "textarea".split())
AROUND_CONTENT = frozenset("nav footer aside dialog menu".split())
COMMENT_NAMES = frozenset("comment comments comment-body comment-list comments-area comments-section respond disqus "
                          "disqus_thread".split())
AROUND_CONTENT_NAMES = COMMENT_NAMES | frozenset(
    "ad ads ad-box ad-banner ad-container advert adverts advertisement advertising sponsor sponsored banner promo sidebar "
    "side-bar cookie cookies cookie-bar cookie-banner cookie-consent cookie-notice consent notice alert popup modal newsletter "
    "newsletter-signup subscribe menu main-menu nav navbar main-nav navigation breadcrumb breadcrumbs header site-header "
    "masthead footer site-footer social social-share share share-buttons sharing related related-articles related-posts "
    "recommended widget widget-area".split())
NAMED_BY_HEADING = frozenset("section h1 h2 h3 h4 h5 h6".split())  # their ids are often made from the heading's words
AROUND_CONTENT_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
CUT_OFF_TAG = re.compile(r"<[A-Za-z/!?][^<]*\Z")
SIGMA = 1.5          # lines that smoothing reaches
MOST_OF_CONTENT = 0.9


@dataclass
class Line:
    text: str
    tags: int            # met since the line before
    block: int           # the innermost block around it that can be a region
    link_share: float
    title: bool


@dataclass
class Block:
    parent: int
    article: str = ""      # its tag, if an article or main
    around: str = ""       # whether its "tag" or "name" says that it stands around the content


class _Lines(HTMLParser):
    """Collects the lines of a page and the blocks they lie in, each after its parent."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block(0)]
        self.open: list[tuple[str, bool, int]] = []  # tag, whether it hides its text, innermost block
        self.count: Counter[str] = Counter()         # open elements of each tag
        self.text: list[str] = []
        self.tags = self.hidden = self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in VOID:
            self._void(tag)
            return
        if tag not in INLINE:
            self.end_line()
            for closed in {"li": ("li",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
                           "dt": ("dt", "dd"), "dd": ("dt", "dd")}.get(tag, ()) + ("p",):
                self._close(closed, within=CONTAINERS - {closed} | {"ul", "ol", "table", "dl"})
        named = dict(attrs)
        around = self._stands_around(tag, named)
        hidden = tag in NEVER_TEXT or tag not in ("html", "body") and "hidden" in named or bool(around) and tag in INLINE
        block = self.open[-1][2] if self.open else 0
        if tag not in INLINE and (around or tag in CONTAINERS):
            self.blocks.append(Block(block, tag if tag in ("article", "main") and not around else "", around))
            block = len(self.blocks) - 1
        self.hidden += hidden
        self.count[tag] += 1
        self.open.append((tag, hidden, block))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.tags += 1
            self._void(tag)
        else:
            self.handle_starttag(tag, attrs)

    def _void(self, tag: str) -> None:
        if tag in ("br", "wbr", "img", "input"):
            self.text.append(" " * (tag == "br"))
        else:
            self.end_line()

    def _stands_around(self, tag: str, attrs: dict[str, str | None]) -> str:
        """What says that this is no content: the "tag" or role, or a whole class or id, the "name"."""
        names = set((attrs.get("class") or "").lower().split())
        in_article = self.count["article"] + self.count["main"] > 0
        if tag in ("html", "body", "main"):
            return ""
        if tag == "article":
            return "" if names.isdisjoint(COMMENT_NAMES) else "name"
        if tag == "header":  # the page's own; an article's holds its title
            return "" if in_article else "tag"
        if tag in AROUND_CONTENT or (attrs.get("role") or "").lower() in AROUND_CONTENT_ROLES:
            return "tag"
        if tag not in NAMED_BY_HEADING and "section" not in names:
            names.add((attrs.get("id") or "").lower())
        bad = (names & AROUND_CONTENT_NAMES) - ({"header"} if in_article else set())
        return "name" if bad or tag == "form" else ""

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        self._close(tag)

    def _close(self, tag: str, within: frozenset[str] | set[str] = frozenset()) -> None:
        """Close the innermost such element and what is open in it, but none beyond those of ``within``."""
        if not self.count[tag]:
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                for name, hidden, _ in self.open[at:]:
                    self.hidden -= hidden
                    self.count[name] -= 1
                del self.open[at:]
                return
            if self.open[at][0] in within:
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            self.linked += len(data) if self.count["a"] else 0

    def drop_cut_off_tail(self) -> None:
        """Forget a comment or tag that the page ends in, but not text after a tag with a broken quote."""
        rest = self.rawdata  # what the parser couldn't finish
        if not self.cdata_elem and (rest.startswith("<!--") or CUT_OFF_TAG.match(rest)):
            self.rawdata = ""

    def end_line(self) -> None:
        if self.text:
            raw = "".join(self.text)
            text = " ".join(raw.split())
            if text:
                self.lines.append(Line(text, self.tags, self.open[-1][2] if self.open else 0, self.linked / len(raw),
                                       self.count["h1"] > 0))
                self.tags = 0
            self.text, self.linked = [], 0


def _held(blocks: list[Block], lines: list[Line], sizes: np.ndarray) -> list[float]:
    """The sizes of the lines in each block, inner blocks included."""
    held = [0.0] * len(blocks)
    for line, size in zip(lines, sizes.tolist()):
        held[line.block] += size
    for number in range(len(blocks) - 1, 0, -1):
        held[blocks[number].parent] += held[number]
    return held


def _inside(blocks: list[Block], chosen: set[int]) -> list[bool]:
    """Whether each block is one of the chosen ones or lies in one."""
    inside = [0 in chosen]
    for number, block in enumerate(blocks[1:], 1):
        inside.append(number in chosen or inside[block.parent])
    return inside


def around_content(blocks: list[Block], lines: list[Line]) -> list[bool]:
    """Which blocks stand around the content by their tag or name, or lie in such a block.

    A name doesn't count if the block holds an article or a main, or most of the
    text of a page that has neither.
    """
    if not any(block.around for block in blocks):
        return [False] * len(blocks)
    wrapped = [0.0] * len(blocks)
    if any(block.article for block in blocks):
        for block in blocks:
            wrapped[block.parent] += bool(block.article)
        for number in range(len(blocks) - 1, 0, -1):
            wrapped[blocks[number].parent] += wrapped[number]
        enough = 0.0
    else:
        wrapped = _held(blocks, lines, np.array([len(line.text) for line in lines]))
        enough = wrapped[0] / 2
    return _inside(blocks, {number for number, block in enumerate(blocks)
                            if block.around == "tag" or block.around and wrapped[number] <= enough})


def smoothed_ratios(lines: list[Line], around: np.ndarray) -> np.ndarray:
    """Text for each tag on a log scale, smoothed over neighbouring lines; zero for the lines around the content.

    Text in links counts for a tenth, and a title for as much as the best line.
    """
    ratio = np.array([math.log1p(len(line.text) * (1 - 0.9 * line.link_share) / max(1, line.tags)) for line in lines])
    ratio[around] = 0
    ratio[np.array([line.title for line in lines]) & ~around] = ratio.max()
    reach = np.arange(-math.ceil(3 * SIGMA), math.ceil(3 * SIGMA) + 1)
    weights = np.exp(-reach ** 2 / (2 * SIGMA ** 2))
    near = slice(len(reach) // 2, len(reach) // 2 + len(lines))
    smooth = np.convolve(ratio, weights)[near] / np.convolve(np.ones(len(lines)), weights)[near]
    return np.where(around, 0, smooth)


def upper_cluster(values: np.ndarray) -> np.ndarray:
    """Which values belong to the upper of two clusters; all, if they hardly differ."""
    low, high = values.min(), values.max()
    for _ in range(20):
        cut = (low + high) / 2
        if (values < cut).any():
            low, high = values[values < cut].mean(), values[values >= cut].mean()
    return values >= (low + high) / 2


def content_lines(blocks: list[Block], lines: list[Line], ratios: np.ndarray) -> np.ndarray:
    """Which lines lie in the regions that the upper cluster of ratios shows."""
    upper = upper_cluster(ratios) & (ratios > 0)
    if not upper.any():
        return upper
    held = _held(blocks, lines, np.array([len(line.text) for line in lines]) * upper)
    bound = next((number for number, block in enumerate(blocks)
                  if block.article and held[number] >= MOST_OF_CONTENT * held[0]), None)
    if bound is not None:
        inside = _inside(blocks, {bound})
        return np.array([inside[line.block] for line in lines]) & (ratios > 0)
    first, last = np.flatnonzero(upper)[[0, -1]]
    region = np.array([held[line.block] > 0 or first < at < last for at, line in enumerate(lines)])
    links = np.array([line.link_share >= 0.5 for line in lines])
    return region & (ratios > 0) & (upper | ~links)


def main_text(html: str | None) -> str:
    """Blocks of the page's main text joined by blank lines; empty if there is none."""
    parser = _Lines()
    parser.feed(html or "")
    parser.drop_cut_off_tail()
    parser.close()
    parser.end_line()
    blocks, lines = parser.blocks, parser.lines
    if not lines:
        return ""
    around = around_content(blocks, lines)
    ratios = smoothed_ratios(lines, np.array([around[line.block] for line in lines]))
    return "\n\n".join(line.text for line, fits in zip(lines, content_lines(blocks, lines, ratios)) if fits)


def extract_main_text(html: Column) -> Column:
    """Main text of an html column; null or empty pages give an empty text.

    Character references are decoded, white space in a block is one space, and
    blocks are joined by two line feeds in page order.
    """
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extract(html)
