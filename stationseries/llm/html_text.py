"""Extract the main text of web pages."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul""".split())
#: Elements that hold no part of an article.
DROPPED = frozenset("""aside button dialog footer form head iframe menu nav noscript object script select style svg template
    textarea title""".split())
#: Words in the class, id or role of elements that hold no part of an article, unless they are around it.
DROPPED_NAMES = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo
    cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo promoted recommended related
    replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
WHITE_SPACE = re.compile(r"[ \t\n\r\f\v\xa0]+")


#: Elements that a new block ends, each with those that shield an outer one from it.
ENDED = (("p", BLOCKS - {"p"}), ("li", frozenset({"ul", "ol", "menu"})))


@dataclass
class Block:
    text: str
    tags: int
    link_characters: int
    #: Its place among all blocks of the page.
    place: int
    heading: bool
    in_article: bool


class Region(NamedTuple):
    """An element that holds the blocks from place first up to place end."""

    first: int
    end: int
    article: bool


class _Piece(NamedTuple):
    text: str
    linked: bool
    #: The innermost element around it whose name is among DROPPED_NAMES, or 0.
    named: int


class _Open(NamedTuple):
    """An open element, with what holds for all text in it."""

    tag: str
    #: Its place in regions, or -1.
    region: int = -1
    dropped: bool = False
    named: int = 0
    heading: bool = False
    in_article: bool = False


class _Blocks(HTMLParser):
    """Collects the blocks of text outside dropped elements from the stream of parser events.

    Elements with dropped names are only noted: whether they are around the article shows at the end. What
    an element inherits is handed on from the one around it, so that unclosed elements, which nest without
    bound, cost no more than others.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        #: The pieces of each block, its tags, and whether it is a heading and in an article.
        self.found: list[tuple[list[_Piece], int, bool, bool]] = []
        self.open = [_Open("")]
        self.n_open: Counter[str] = Counter()
        self.regions: list[Region] = []
        #: For each element with a dropped name, counted from 1, the one around it.
        self.outer_named = [0]
        #: The innermost element with a dropped name around each article and main element without such a name.
        self.around_articles: dict[int, int] = {}
        self.tags = 0
        self.parts: list[_Piece] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self._end_block()
            # A block ends an open paragraph, and a list item the one before it.
            for closed, borders in ENDED:
                if closed == "p" or tag == closed:
                    self._close(closed, borders)
        elif tag == "br":
            self.parts.append(_Piece(" ", False, 0))
        if tag in VOID:
            return
        around, named, region = self.open[-1], self.open[-1].named, -1
        article, has_name = tag in ("article", "main"), self._has_dropped_name(attrs)
        if article and not has_name:
            self.around_articles[len(self.regions)] = named
        elif has_name and not article and tag not in ("html", "body") and tag not in HEADINGS:
            self.outer_named.append(named)
            named = len(self.outer_named) - 1
        if tag in BLOCKS and tag not in ("p", "li"):
            region = len(self.regions)
            self.regions.append(Region(len(self.found), -1, article))
        self.n_open[tag] += 1
        self.open.append(_Open(tag, region, around.dropped or self._dropped(tag, attrs), named, around.heading or tag in HEADINGS,
                               around.in_article or article))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self._end_block()
            self._close(tag, frozenset())
        else:
            self._close(tag, BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].dropped:
            self.parts.append(_Piece(data, any(element.tag == "a" for element in self.open[-4:]), self.open[-1].named))

    def close(self) -> None:
        super().close()
        self._end_block()
        self._leave(1)

    def _dropped(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in DROPPED or tag == "header" and not self.open[-1].in_article:
            return True
        if tag in ("html", "body", "article", "main") or tag in HEADINGS:
            return False
        values = dict(attrs)
        return "hidden" in values or values.get("aria-hidden") == "true"

    def _has_dropped_name(self, attrs: list[tuple[str, str | None]]) -> bool:
        names = " ".join(value or "" for key, value in attrs if key in ("class", "id", "role"))
        return not DROPPED_NAMES.isdisjoint(re.split(r"[^a-z0-9]+", names.lower()))

    def _close(self, tag: str, borders: frozenset[str]) -> None:
        """Close the innermost such element, unless a border lies between."""
        if not self.n_open[tag]:
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                self._leave(k)
                return
            if self.open[k].tag in borders:
                return

    def _leave(self, k: int) -> None:
        """Close the open elements from the k-th one on."""
        for element in self.open[k:]:
            self.n_open[element.tag] -= 1
            if element.region >= 0:
                self.regions[element.region] = self.regions[element.region]._replace(end=len(self.found))
        del self.open[k:]

    def _end_block(self) -> None:
        if self.parts:
            self.found.append((self.parts, self.tags, self.open[-1].heading, self.open[-1].in_article))
            self.parts = []
        self.tags = 0

    def blocks(self) -> list[Block]:
        """The blocks of text, without elements that have dropped names and are not around the article."""
        return self._kept(self._wrappers())

    def _kept(self, named: set[int]) -> list[Block]:
        return [block for place, found in enumerate(self.found) if (block := _block(place, *found, named))]

    def _wrappers(self) -> set[int]:
        """The elements with dropped names around the longest article, or without any around most of the dense text.

        An advert or the comments can be longer than a brief article, so the length counts only without one.
        Whatever is around such an element is one too. 0 stands for text without such elements.
        """
        if len(self.outer_named) == 1:
            return {0}
        blocks = self._kept(set(range(len(self.outer_named))))
        if self.around_articles:
            upto = np.zeros(len(self.found) + 1, np.int64)
            upto[[block.place + 1 for block in blocks]] = [len(block.text) for block in blocks]
            upto = np.cumsum(upto)
            lengths = {article: upto[self.regions[article].end] - upto[self.regions[article].first] for article in self.around_articles}
            longest = max(lengths, key=lengths.__getitem__)
            if lengths[longest]:
                inner, found = self.around_articles[longest], {0}
                while inner:
                    found.add(inner)
                    inner = self.outer_named[inner]
                return found
        dense = dense_lengths(blocks)
        within = [0] * len(self.outer_named)
        for block, length in zip(blocks, dense):
            for piece in self.found[block.place][0] if length else ():
                within[piece.named] += 0 if piece.linked else len(piece.text)
        for inner in range(len(within) - 1, 0, -1):  # an inner element has a greater number
            if self.outer_named[inner]:
                within[self.outer_named[inner]] += within[inner]
        return {0} | {element for element, length in enumerate(within) if length > dense.sum() / 2}


def _block(place: int, pieces: list[_Piece], tags: int, heading: bool, in_article: bool, kept: set[int]) -> Block | None:
    """The block of those pieces that are in no element with a dropped name but the kept ones."""
    pieces = [piece for piece in pieces if piece.named in kept]
    text = WHITE_SPACE.sub(" ", "".join(piece.text for piece in pieces)).strip(" ")
    return Block(text, tags, sum(len(piece.text.strip()) for piece in pieces if piece.linked), place, heading, in_article) if text else None


def dense_lengths(blocks: list[Block]) -> np.ndarray:
    """The length of each block's text outside links, or 0 where text is sparse.

    Each block's ratio of text to tags is smoothed over its neighbours by a Gaussian; blocks above half of
    the page's mean ratio are dense.
    """
    lengths = np.array([len(b.text) - b.link_characters for b in blocks], float).clip(0)
    ratios = lengths / np.array([1 + b.tags for b in blocks])
    kernel = np.exp(-0.5 * np.arange(-2, 3) ** 2)
    smooth = np.convolve(ratios, kernel / kernel.sum())[2:-2]
    return lengths * (smooth >= smooth.mean() / 2)


def content_blocks(blocks: list[Block], regions: list[Region]) -> list[Block]:
    """The blocks of the region that holds the clusters of dense text.

    Where most dense text is in article or main elements, only that text counts. The content region is the
    innermost article or main element around all of it, or else the innermost element of any kind. An article
    is kept whole, titles, short paragraphs and lists of links included. Elsewhere blocks that are only links
    count as menus.
    """
    if not blocks:
        return []
    lengths = dense_lengths(blocks)
    marked = np.array([block.in_article for block in blocks])
    if (lengths * marked).sum() > lengths.sum() / 2:
        lengths *= marked
    dense = [block.place for block, length in zip(blocks, lengths) if length]
    around = [r for r in regions if r.first <= dense[0] and dense[-1] < r.end] if dense else []
    # Regions are in the order in which they open, so of those around the same text the last one is innermost.
    region = ([r for r in around if r.article] or around or [Region(0, blocks[-1].place + 1, False)])[-1]
    return [b for b in blocks if region.first <= b.place < region.end
            and (region.article or b.heading or b.link_characters < len(b.text) - b.text.count(" "))]


def main_text(html: str) -> str:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    return "\n".join(block.text for block in content_blocks(parser.blocks(), parser.regions))


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add the column text, the main text of each page; other columns stay, a former text is replaced.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are left
    out. Character references are decoded, white space in a block becomes one space, and blocks are
    joined by line feeds in page order. A null, empty or text-free page has an empty text.
    """
    kept = pages.drop("text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                texts = [main_text(html or "") for html in part[html_column].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "text"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(extract, f"{columns}, text string")
