"""Main text of web pages by composite text density.

Each element gets its characters per tag, lowered by the share of characters and
tags that belong to links. The element whose children have the largest sum of
densities holds the main text. Neighbours of it and of its ancestors, and text that
stands directly in an ancestor, belong to the text too when they are no less dense
than the sparsest element on the path from the body. Page furniture never counts: elements that are so by tag, and those
named so by class, id or role unless they hold the article or most of the text. A name counts if all its words are
words for furniture or for parts of a page: ``comment-list`` does, ``comment-on-the-ruling`` is about something.
"""

from __future__ import annotations

import html
import math
import re
from itertools import groupby

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*>.*?(?:</\1[^>]*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[a-z!?/][^>]*>", re.DOTALL | re.IGNORECASE)
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
             "sub sup time tt u var".split())
FURNITURE = set("aside button dialog footer form head menu nav object select".split())
#: Words of class, id and role names that mark page furniture.
FURNITURE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer header masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion "
    "related respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words for parts of a page, which say nothing about what an element holds.
PART_WORDS = set(
    "area bar block bottom box button center column container content count desktop first fixed form global group header icon "
    "inner item items js label large last latest layout left level line link links list main mobile module new next outer "
    "page panel post posts prev primary reader readers recent right row secondary section site slot small submit text thread "
    "title top unit user users view widget wrap wrapper zone".split())
#: Words for furniture whose elements can be as dense as an article.
FOREIGN_WORDS = set("ad ads advert advertisement adverts comment comments consent cookie cookies respond sponsor sponsored".split())
#: Open elements that a start tag ends.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
           "option": {"option"}}
_SCOPES = set("article aside blockquote body div footer header html main nav ol section table td th ul".split())
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class _Page:
    """Elements in page order (a parent comes before its children) and the text between them."""

    def __init__(self, source: str) -> None:
        self.tags, self.parents, self.furniture = ["html"], [-1], [False]
        self.names: dict[int, set[str]] = {}  # words of elements that are named like furniture
        self.pieces: list[tuple[int, str]] = []  # (element, text); a space stands for the edge of a block
        self.open, at = [0], 0
        for token in _TOKEN.finditer(source):
            self._text(source[at:token.start()])
            at = token.end()
            if token[3]:
                (self._end if token[2] else self._start)(token[3].lower(), token[4])
        self._text(source[at:])
        if self.names:
            self._judge_names()

    def _text(self, text: str) -> None:
        if text:
            self.pieces.append((self.open[-1], html.unescape(text)))

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self.pieces.append((self.open[-1], " "))
            self._close(_CLOSES.get(tag, {"p"} if tag not in VOID else set()))
        if tag in VOID or tag == "html":
            return
        node, parent = len(self.tags), self.open[-1]
        self.tags.append(tag)
        self.parents.append(parent)
        self.furniture.append(self.furniture[parent] or self._is_furniture(node, tag, attributes))
        self.open.append(node)

    def _is_furniture(self, node: int, tag: str, attributes: str) -> bool:
        """Whether an element is furniture by its tag; names are kept until the whole page is known."""
        if tag in ("body", "main"):
            return False
        words = set()
        for name, value in _ATTRIBUTE.findall(attributes):
            if name.lower() in ("class", "id", "role"):
                for single in value.strip("\"'").split():
                    own = {w for w in re.split(r"[^a-z]+", _CAMEL.sub("-", single).lower()) if w}
                    if own & FURNITURE_WORDS and own <= FURNITURE_WORDS | PART_WORDS:
                        words |= own & FURNITURE_WORDS
        found = words
        if tag == "header" or found == {"header"}:  # an article's own header has its title
            if any(self.tags[i] in ("article", "main") for i in self.open):
                return False
        if found:
            self.names[node] = words
        return tag in FURNITURE or tag == "header" or "hidden" in attributes.lower().split()

    def _judge_names(self) -> None:
        """Make furniture of the elements named so, except those that hold the article or read like it."""
        size = len(self.tags)
        chars, tags, linked, inside = [0] * size, [1] * size, [False] * size, [False] * size
        holds = [tag in ("article", "main") and not self.furniture[n] for n, tag in enumerate(self.tags)]
        for node in range(1, size):
            parent = self.parents[node]
            linked[node] = linked[parent] or self.tags[node] == "a"
            inside[node] = inside[parent] or self.tags[parent] in ("article", "main")
        for node, text in self.pieces:
            if not linked[node] and not self.furniture[node]:
                chars[node] += len(text.strip())
        for node in range(size - 1, 0, -1):
            if not self.furniture[node]:
                parent = self.parents[node]
                chars[parent] += chars[node]
                tags[parent] += tags[node]
                holds[parent] |= holds[node]

        def stays(node: int, words: set[str]) -> bool:
            most = 2 * chars[node] > chars[0]
            if holds[node]:
                return most or not inside[node]
            return most and not words & FOREIGN_WORDS

        for node in range(1, size):
            self.furniture[node] |= self.furniture[self.parents[node]] or node in self.names and not stays(node, self.names[node])

    def _close(self, tags: set[str]) -> None:
        """End the innermost open element among ``tags``, unless a container lies between."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                del self.open[depth:]
                return
            if tag in _SCOPES:
                return

    def _end(self, tag: str, _: str) -> None:
        if tag not in INLINE:
            self.pieces.append((self.open[-1], " "))
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                del self.open[depth:]
                return
            if tag in INLINE and self.tags[self.open[depth]] in _SCOPES:
                return


def _density(chars: int, tags: int, link_chars: int, link_tags: int, share: float) -> float:
    """Composite text density; ``share`` is that of link characters in the page."""
    if not chars:
        return 0.0
    tags, link_tags = max(tags, 1), max(link_tags, 1)
    base = math.log(chars / max(chars - link_chars, 1) * link_chars + share * chars + math.e)
    return chars / tags * math.log(max(chars / max(link_chars, 1) * tags / link_tags, 1.0)) / math.log(base + 1)


def _densities(page: _Page) -> tuple[list[float], list[float], float]:
    """Density of each element, the sum over its children, and the share of link characters in the page."""
    size = len(page.tags)
    chars, tags, link_chars, link_tags = ([0] * size for _ in range(4))
    for node, text in page.pieces:
        if not page.furniture[node]:
            chars[node] += len(text.strip())
    for node in range(size - 1, -1, -1):
        if page.tags[node] == "a":
            link_chars[node], link_tags[node] = chars[node], tags[node] + 1
        if node and not page.furniture[node]:
            parent = page.parents[node]
            chars[parent] += chars[node]
            tags[parent] += tags[node] + 1
            link_chars[parent] += link_chars[node]
            link_tags[parent] += link_tags[node]
    share = link_chars[0] / max(chars[0], 1)
    density, sums = [0.0] * size, [0.0] * size
    for node in range(size - 1, -1, -1):
        if not page.furniture[node]:
            density[node] = _density(chars[node], tags[node], link_chars[node], link_tags[node], share)
        if node:
            sums[page.parents[node]] += density[node]
    return density, sums, share


def _dense_runs(page: _Page, path: set[int], best: int, threshold: float, share: float) -> tuple[set[int], list[bool]]:
    """Pieces of text that stand directly in the ancestors of ``best`` and are dense enough, and which elements are part of such text."""
    size = len(page.tags)
    inline = [tag in INLINE for tag in page.tags]
    for node in range(size - 1, 0, -1):  # one that holds a block is a block
        inline[page.parents[node]] &= inline[node]
    home, linked = list(range(size)), [False] * size
    for node in range(1, size):
        if inline[node] and node not in path:
            home[node] = home[page.parents[node]]
            linked[node] = linked[page.parents[node]] or page.tags[node] == "a"
    dense: set[int] = set()
    for block, run in groupby(range(len(page.pieces)), lambda k: home[page.pieces[k][0]]):
        if block in path and block != best and not page.furniture[block]:
            pieces = [k for k in run if not page.furniture[page.pieces[k][0]]]
            nodes = {page.pieces[k][0] for k in pieces} - {block}
            chars = sum(len(page.pieces[k][1].strip()) for k in pieces)
            link_chars = sum(len(page.pieces[k][1].strip()) for k in pieces if linked[page.pieces[k][0]])
            if chars and _density(chars, len(nodes), link_chars, sum(linked[n] for n in nodes), share) >= threshold:
                dense.update(pieces)
    return dense, inline


def main_text(source: str | None) -> str:
    """The article of a page, with one space between words and blocks; empty if there is none."""
    if not source:
        return ""
    page = _Page(source)
    density, sums, share = _densities(page)
    best = max(range(len(sums)), key=lambda n: (sums[n] or density[n], density[n], -n))
    path = [best]
    while page.parents[path[-1]] >= 0:
        path.append(page.parents[path[-1]])
    threshold = min(density[n] for n in path)
    taken, direct = {best}, set()
    whole = next((n for n in path if page.tags[n] == "article"), None) or next((n for n in path if page.tags[n] == "main"), None)
    if whole is not None:
        taken.add(whole)
    else:
        on_path = set(path)
        direct, inline = _dense_runs(page, on_path, best, threshold, share)
        for node, parent in enumerate(page.parents):
            if parent in on_path and node not in on_path and not inline[node] and (
                    page.tags[node] in _HEADINGS or density[node] and density[node] >= threshold):
                taken.add(node)
    inside = [False] * len(page.tags)
    for node, parent in enumerate(page.parents):
        inside[node] = node in taken or parent >= 0 and inside[parent]
    return " ".join("".join(text if (inside[node] or k in direct) and not page.furniture[node] else " "
                            for k, (node, text) in enumerate(page.pieces)).split())


def extract_main_text(source: Column) -> Column:
    """Main text of an HTML column; null and empty pages give an empty text."""
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return texts(source)
