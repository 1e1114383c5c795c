"""Main text of web pages from flat text blocks.

A page is cut into blocks of text.  Each block has its number of words, its share of words in
links, both for the blocks before and after it, the longest plain text on either side, and the
kind of element that holds it.  A decision tree trained on the blocks of small labelled pages tells
the article's blocks from the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import corpus_table

# Elements whose content is never text of the page.
SILENT = {"script", "style", "title", "template", "noscript", "svg", "iframe", "textarea", "select", "button", "object"}
# Elements that begin and end a block.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div",
    "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
    "header", "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "td", "th",
    "tr", "ul",
}
# Controls hold no blocks, so a block ends one that lacks its end tag.
CONTROLS = {"button", "select"}
# Elements that end an open one of the second group, unless one of the third is open within.
IMPLIED_ENDS = [
    ({"li"}, {"li"}, {"ul", "ol", "menu"}),
    ({"dt", "dd"}, {"dt", "dd"}, {"dl"}),
    ({"td", "th"}, {"td", "th"}, {"table"}),
    ({"tr"}, {"tr"}, {"table"}),
]
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ASIDE = {"nav", "footer", "header", "aside", "form", "menu", "dialog"}
# Elements that hold running text.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote"}

# A class, id or role names an aside if all its words are listed here, at least one of them in
# ``ASIDE_WORDS``: ``site-footer`` does, ``has-sidebar`` and ``share-price`` don't.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsors sponsored promo promos promotion banner sidebar"
    " menu nav navbar navigation breadcrumb breadcrumbs footer header masthead cookie cookies consent notice notices"
    " popup modal newsletter subscribe signup share sharing social related comment comments disqus replies login"
    " search".split()
)
PLACE_WORDS = set(
    "area article author bar block body bottom box card container content entry fixed form global group inner item"
    " items left link links list main message meta outer page panel post posts primary right row secondary section side"
    " site slot story sub text thread title top unit widget widgets wrap wrapper".split()
)
# Headers of these belong to the article.
ARTICLE_WORDS = {"article", "content", "entry", "post", "story"}
NAME_WORD = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}")

# Made-up pages, one a line, as blocks in page order.  A block is written as its place (a: article
# or main element, x: menu, advert or the like, p: paragraph or heading elsewhere, d: any other
# element), + if it is article text or else -, its words, and the percentage of them in links.
LABELLED_PAGES = """
x-1/100 x-1/100 x-2/100 x-9 a+8 a+40 a+3 a+55 a+1 a+22 x-14 x-6/100 x-30
x-12 a+60 a+20 a+18 a+90/5 a+4 x-40 x-70 x-25 x-5
x-3/100 x-45 a+10 a+35 x-35 a+50 x-8/60 a+12/30 a+2/100 a+44 x-3/100 x-120
a+6 a+5 a+4 a+7 a+3 x-22 x-80 x-33
x-60 a+1 x-2/100 x-18 x-50
a+9 a+30 a+25/40 a+16/100 a+48 a+1/100 a+1/100 a+2/100 a+1/100 x-9
a+7 a+80 a+33 a+6/100 a+8/100 a+7/100 a+5/100 x-20 x-20
a+1/100 a+1/100 a+2/100 a+8 a+70 a+65 a+2 a+38
x-1/100 x-33 x-2 d+60 d+20 x-30 x-4/100
x-2/100 x-40 d+7 d+60 d+20 d+45 d+15 d+3 d+5 d+50 x-19 x-65 x-3
d-1/100 d-1/100 d-2/100 d+6 d+40 d+4 d+6 d+2 d+35 d+28/10 d-1/100 d-2/100 d-5
d-2/100 d-1/100 d-3/100 p+8 p+25 p+4 p+3 p+60 p+12 p+18 d-3/100 d-2/100 d-24
d-1/100 d-1/100 p+5 d+22 d+18 d+21 d+9 d+17 d-1/100 d-1/100 d-1/100 d-18
x-1/100 x-20 p+9 p+50 p+6/20 p+75/8 p+5 p+30 x-50 x-22 x-8
x-1/100 p+4 p+14 p+11 p+3 p+13 p+12 x-3/100 x-26
x-50 d+30 x-25 d+42 x-90 d+5 d+16 d+3 x-60
d+40 d+50 d-1/100 d-1/100
d+60 d+20
d+20 d+60
d+30
d+22 d+5 d+7
p+12
p+3 p+60
p+8 p+5 p+4 p+6
d-1/100 d-2/100 d-1/100 d-3/100 d-2/100
d-1/100 d-3 d-2/100 d-4 d-1/100 d-6/90
d-12/80 d-3/100 d-9/75 d-14/85 d-2/100 d-5
d-2/100 d-20/70 d+55 d+48/12 d-20/70 d-5/100 d-7/90 d-12
p-2/100 p-3/100 p+7 p+44 p+2 p+90 p-4/100 p-6/85 d-3/100 d-15
d-3/100 p+10 p+38 d-5/90 p+41 d+6 p+29 p+55/30 d-8/80 d-4/100
d-1/100 d-4/100 p+6 d+65 d+32/25 d+12 p+3 d+70 p+4 d+19 d+85 d-2/100 d-11/70 d-21
x-5 x-15 x-55 d+8 d+19 d+130 d+1 d+2 d+1 d+90 x-2 x-150
d-1/100 d-2/100 d-1/100 p+20
d-2/100 d-1/100 d+25
d-1/100 d-1/100 d+6 d+2 d+40 d+30 d-1/100 d-2/100 d-8
d-3/100 d-1/100 p+5 p+1 p+25 p+2 p+6/100 p+31 p+5/100 p+10
d-1/100 d-2/100 p+7 d+2 p+14 p+8/100 p+9 p+50 p+4/100 p+2 p+12 d-2/100 d-1/100 d-30
d-1/100 d-1/100 d+9 d+1 d+3 d+80 d+2 d+26 d-4/100 d-3/100 d-2/100 d-6
x-2/100 d+4 d+1 d+12 d+60 d+33 d-2/100 d-3/100 d-40
p+6 p+40 p+9/100 p+35 p+3/100 p+28 p+15
d-2/100 d-3/100 p+4 p+2 p+1 p+3 p+15 d-1/100 d-2/100 d-4
a+4/100 a+6/100 a+5/100 a+3 a+20/100 a+1/100
d+90 d+140 d+12
p+200 p+15
d+110 d+3 d+2
d+50 d-3/100 d+70
d+90 d+30 d-2/100 d-6/90 d+85
p-1/100 p-1/100 p-2/100 p+40 p+95 p+6 p-2/100 p-2/100 p-1/100
p-2/100 p+30 p+5/100 p+12 p+80 p-3/100
"""


class DecisionTree:
    """A binary classification tree that splits where the Gini impurity falls most."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.keeps = bool(labels.mean() >= 0.5)
        self.column = None
        least = labels.mean() * (1 - labels.mean()) * len(labels)
        for column in range(rows.shape[1]):
            values = np.unique(rows[:, column])
            for cut in (values[1:] + values[:-1]) / 2:
                left = rows[:, column] <= cut
                rest = sum(y.mean() * (1 - y.mean()) * len(y) for y in (labels[left], labels[~left]))
                if rest < least - 1e-9:
                    least, self.column, self.cut = rest, column, cut
        if self.column is not None:
            left = rows[:, self.column] <= self.cut
            self.below = DecisionTree(rows[left], labels[left])
            self.above = DecisionTree(rows[~left], labels[~left])

    def predict(self, row: tuple[float, ...]) -> bool:
        if self.column is None:
            return self.keeps
        return (self.below if row[self.column] <= self.cut else self.above).predict(row)


def block_measures(blocks: list[tuple[int, float, int, int]]) -> list[tuple[float, ...]]:
    """What the tree sees of each block of a page.

    A block is given by its words, its share of words in links, its holder (1 article, -1 menu,
    advert or the like, 0 neither) and 1 if it is a paragraph or heading.
    """
    sizes = [(0, 0.0), *(b[:2] for b in blocks), (0, 0.0)]
    plain = [0 if holder < 0 else words * (1 - share) for words, share, holder, _ in blocks]
    before = list(accumulate(plain, max, initial=0))
    after = list(accumulate(reversed(plain), max, initial=0))[::-1]
    return [
        (*sizes[i + 1], *sizes[i], *sizes[i + 2], before[i], after[i + 1], *b[2:]) for i, b in enumerate(blocks)
    ]


@cache
def trained_tree() -> DecisionTree:
    """The tree for ``LABELLED_PAGES``."""
    rows, labels = [], []
    for page in LABELLED_PAGES.strip().splitlines():
        blocks = []
        for place, label, words, share in re.findall(r"([axpd])([+-])(\d+)(?:/(\d+))?", page):
            holder = {"a": 1, "x": -1}.get(place, 0)
            blocks.append((int(words), int(share or 0) / 100, holder, int(place == "p")))
            labels.append(label == "+")
        rows += block_measures(blocks)
    return DecisionTree(np.array(rows, dtype=float), np.array(labels, dtype=float))


def names_aside(name: str, in_article: bool) -> bool:
    """Whether a class, id or role stands for a menu, advert or the like."""
    words = {w.lower() for w in NAME_WORD.findall(name)}
    if "header" in words and (in_article or words & ARTICLE_WORDS):
        return False
    return bool(words & ASIDE_WORDS) and words <= ASIDE_WORDS | PLACE_WORDS


class _Element:
    """An element that holds blocks: its kind (1 article, -1 aside, 0 neither) and the plain words in it."""

    def __init__(self, tag: str, kind: int, parent: _Element | None, words_before: int):
        self.tag, self.kind, self.parent, self.words = tag, kind, parent, -words_before
        self.in_article = kind > 0 or parent is not None and parent.in_article


class _Blocks(HTMLParser):
    """Collects ``(text, linked words, innermost element, in a paragraph)`` of every block with a word."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, _Element | None, bool]] = []
        self.parts: list[str] = []
        self.linked = self.links = self.words = 0
        self.silent: list[str] = []  # open elements without text of the page
        self.open: list[_Element] = []  # open elements that hold blocks
        self.opened: Counter = Counter()  # how many of each tag are open
        self.elements: list[_Element] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.words += max(0, text.count(" ") + 1 - self.linked)
            prose = any(e.tag in PROSE for e in self.open[-2:])
            self.blocks.append((text, self.linked, self.open[-1] if self.open else None, prose))
        self.parts, self.linked = [], 0

    def close_to(self, depth: int) -> None:
        """End the open elements from ``depth`` on."""
        while len(self.open) > depth:
            element = self.open.pop()
            element.words += self.words
            self.opened[element.tag] -= 1

    def close_implied(self, tag: str) -> None:
        """End the elements that HTML ends when ``tag`` begins."""
        if tag in ("p", "li") and self.open and self.open[-1].tag == tag:
            self.close_to(len(self.open) - 1)
        for starts, ended, limits in IMPLIED_ENDS:
            if tag in starts and any(self.opened[x] for x in ended):
                depth = len(self.open) - 1
                while depth >= 0 and self.open[depth].tag not in ended | limits:
                    depth -= 1
                if depth >= 0 and self.open[depth].tag in ended:
                    self.close_to(depth)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_controls()
        if tag in SILENT:
            self.silent.append(tag)
            return
        if tag in BLOCKS:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag == "a":
            self.links += 1
        self.close_implied(tag)
        kind = self.kind_of(tag, attrs)
        if tag in BLOCKS or kind:
            self.elements.append(_Element(tag, kind, self.open[-1] if self.open else None, self.words))
            self.open.append(self.elements[-1])
            self.opened[tag] += 1

    def end_controls(self) -> None:
        while self.silent and self.silent[-1] in CONTROLS:
            self.silent.pop()

    def kind_of(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        if tag in ("html", "body"):
            return 0
        in_article = bool(self.open) and self.open[-1].in_article
        names = [name for k, v in attrs if k in ("class", "id", "role") and v for name in v.split()]
        if tag in ASIDE and not (tag == "header" and in_article) or any(names_aside(n, in_article) for n in names):
            return -1
        return int(tag in ("article", "main"))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # HTML ignores the closing slash, except in drawings.
        if tag != "svg" and "svg" not in self.silent:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_controls()
        if tag in SILENT:
            if tag in self.silent:
                while self.silent.pop() != tag:
                    pass
            return
        if tag in BLOCKS:
            self.end_block()
        if tag == "a":
            self.links = max(0, self.links - 1)
        if self.opened[tag]:
            depth = len(self.open) - 1
            while self.open[depth].tag != tag:
                depth -= 1
            self.close_to(depth)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.split())

    def finish(self) -> None:
        """End the page, and let each element's kind cover all in it; asides count before articles.

        Elements around the page's longest article are no asides, whatever their names.
        """
        self.close()
        self.end_block()
        self.close_to(0)
        longest = max((e for e in self.elements if e.kind > 0), key=lambda e: e.words, default=None)
        around = longest.parent if longest else None
        while around:
            around.kind, around = max(around.kind, 0), around.parent
        for element in self.elements:  # parents come first
            outer = element.parent.kind if element.parent else 0
            element.kind = -1 if -1 in (element.kind, outer) else max(element.kind, outer)


def main_text(html: str | None, tree: DecisionTree) -> str:
    """The article's blocks in page order, one per line; empty if there are none.

    Broken markup is read as browsers do: end tags may be missing or too many.  Time grows in
    proportion to the page.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.finish()
    blocks = []
    for text, linked, holder, prose in parser.blocks:
        words = text.count(" ") + 1
        blocks.append((words, min(1.0, linked / words), holder.kind if holder else 0, int(prose)))
    return "\n".join(b[0] for b, row in zip(parser.blocks, block_measures(blocks)) if tree.predict(row))


def _main_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    tree = trained_tree()
    for pages in batches:
        yield pd.Series([main_text(html, tree) for html in pages], dtype=object)


def extracted_text(html: Column) -> Column:
    """The main text of each whole page; empty for a null or empty page."""
    return F.pandas_udf(_main_texts, "string")(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = corpus_table(spark, folder, "pages")
    return pages.select("page_id", "url", extracted_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
