"""Main text of web pages by a minimum cut between content and boilerplate.

A page is read into blocks of text.  A linear score of each block's markup,
length and links is what it costs to call it boilerplate, or content where
the score is negative.  Blocks that follow each other, or that are
neighbours in the element tree, pay for being told apart.  The cheapest
labelling is a minimum cut, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.llm.text_batches import slices
from wattlens.session import table_path

# Scores of the classifier.  Markup weighs most, as it says what a part of a page is for.
ARTICLE = 8            # inside <article> or <main>
OUTSIDE = -10          # outside them, on a page that has them
BOILERPLATE = -24      # inside an element named as a menu, notice, advert and so on
NAMED_CONTENT = 4      # inside an element named as content
LINKS = -6             # more than half of the characters are links
SENTENCES = 4          # a dozen words or more
SHORT = -2             # fewer, on a page that has longer blocks

# What it costs to part blocks that follow each other, by the steps between them in the tree, and siblings.
NEXT, SIBLINGS = 4, 1

#: Elements whose text is never read.
SILENT = frozenset("audio button canvas iframe math noembed noframes noscript object option script select style svg template "
                   "textarea title video".split())

#: Of these, the ones in which "<" does not begin a tag.
RAW = frozenset("iframe noembed noframes noscript script style textarea title".split())

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that run on inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var".split())

#: Elements that end at the next of their kind, or where their parent ends.
ITEMS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}

BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog".split())

#: Words in class, id and role that name boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disclaimer disqus feedback footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion related replies reply respond "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split())

CONTENT_WORDS = frozenset("article content entry main post story".split())

_TAG = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
_NAMES = re.compile(r"""(?:^|[\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    tag: str
    score: int = 0
    article: bool = False
    form: bool = False
    last_block: int | None = None


@dataclass
class Block:
    text: str
    score: int
    article: bool
    #: Costs of parting the block from earlier ones, by their number.
    ties: dict[int, int] = field(default_factory=dict)

    @property
    def long(self) -> bool:
        return self.text.count(" ") >= 11


def _named(attributes: str) -> set[str]:
    """Words of an element's class, id and role; a class such as ``no-sidebar`` names nothing inside."""
    words = set()
    for found in _NAMES.findall(attributes):
        for name in "".join(found).split():
            parts = [w.lower() for w in _WORD.findall(name)]
            if parts and parts[0] not in ("has", "no", "with", "without"):
                words.update(parts)
    return words


def _child(parent: Element, tag: str, attributes: str) -> Element:
    """The element with what its own markup adds to the evidence of its parents."""
    here = Element(tag, parent.score, parent.article, parent.form)
    if tag in ("html", "body"):
        return here
    words = _named(attributes) if "=" in attributes else set()
    if tag in ("article", "main") or "main" in words and "role" in attributes:
        # Forms that span the page are common; classes of articles list their topics.
        here.article, here.form = True, False
        words &= {"comment", "comments"}
    if here.article:
        words.discard("header")  # it holds the headline
    if tag == "form":
        here.form = True
    if tag in BOILERPLATE_TAGS or tag == "header" and not here.article or words & BOILERPLATE_WORDS:
        here.score = BOILERPLATE
    elif here.score == 0 and words & CONTENT_WORDS:
        here.score = NAMED_CONTENT
    return here


class PageReader:
    """Reads a page's tags and text into scored blocks."""

    def __init__(self) -> None:
        self.open = [Element("")]
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.linked = 0
        #: Number of open elements where a link began, and the fewest since the last block.
        self.link: int | None = None
        self.fewest = self.depth = 1

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            at, depth = self.open[-1], len(self.open)
            score = at.score + at.form * BOILERPLATE + (2 * self.linked > len(text)) * LINKS
            block, number = Block(text, score, at.article), len(self.blocks)
            if number:
                steps = self.depth + depth - 2 * self.fewest
                block.ties[number - 1] = NEXT // max(1, steps)
            parent = self.open[-2] if depth > 1 else at
            if parent.last_block is not None:
                block.ties[parent.last_block] = block.ties.get(parent.last_block, 0) + SIBLINGS
            parent.last_block = number
            self.blocks.append(block)
            self.fewest = self.depth = depth
        self.text, self.linked = [], 0

    def close(self, depth: int) -> None:
        """Close elements until ``depth`` are left open."""
        self.end_block()
        del self.open[depth:]
        self.fewest = min(self.fewest, depth)
        if self.link is not None and depth < self.link:
            self.link = None

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.link = len(self.open)
        elif tag == "br":
            self.text.append(" ")
        elif tag not in INLINE and tag not in VOID:
            self.end_block()
            # A block ends an open paragraph, an item the item before it.
            if self.open[-1].tag == "p":
                self.close(len(self.open) - 1)
            while self.open[-1].tag in ITEMS.get(tag, ()):
                self.close(len(self.open) - 1)
            self.open.append(_child(self.open[-1], tag, attributes))
        elif tag == "hr":
            self.end_block()

    def end(self, tag: str) -> None:
        if tag == "a":
            self.link = None
        elif tag not in INLINE:
            depth = len(self.open) - 1
            while depth and self.open[depth].tag != tag:
                depth -= 1
            if depth:
                self.close(depth)

    def add(self, text: str) -> None:
        text = unescape(text) if "&" in text else text
        self.text.append(text)
        if self.link is not None:
            self.linked += len(text)

    def read(self, html: str) -> list[Block]:
        at = 0
        while found := _TAG.search(html, at):
            if found.start() > at:
                self.add(html[at:found.start()])
            at = found.end()
            closing, tag, attributes = found.groups()
            if not tag:
                continue
            tag = tag.lower()
            if tag in SILENT and not closing:
                at = _after(html, at, tag) if not attributes.endswith("/") or tag in RAW else at
            elif closing:
                self.end(tag)
            else:
                self.start(tag, attributes)
        self.add(html[at:])
        self.end_block()
        return self.blocks


def _after(html: str, at: int, tag: str) -> int:
    """Where the silent element that began before ``at`` ends."""
    end = re.compile(rf"</{tag}(?:[\s/][^>]*)?(?:>|\Z)", re.I).search(html, at)
    return end.end() if end else len(html)


def content_side(scores: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """The labelling of least cost: whether each node is content, with ties to content.

    Calling node i boilerplate costs ``scores[i]`` where that is positive,
    calling it content costs ``-scores[i]`` where it is negative, and each
    ``(i, j, cost)`` of ``ties`` is paid if i and j differ.
    """
    left = list(scores)
    room: list[dict[int, int]] = [{} for _ in scores]
    for i, j, cost in ties:
        if cost:
            room[i][j] = room[i].get(j, 0) + cost
            room[j][i] = room[j].get(i, 0) + cost
    content = [True] * len(scores)
    for start in range(len(scores)):
        while left[start] < 0 and content[start]:
            # The nearest node whose flow still reaches this one.
            towards, waiting, source = {start: start}, deque([start]), None
            while waiting and source is None:
                node = waiting.popleft()
                for other in room[node]:
                    if other not in towards and content[other] and room[other][node] > 0:
                        towards[other] = node
                        if left[other] > 0:
                            source = other
                            break
                        waiting.append(other)
            if source is None:
                # Nothing flows in here any more, so this side of the cut is final.
                for node in towards:
                    content[node] = False
                break
            path, node = [], source
            while node != start:
                path.append((node, towards[node]))
                node = towards[node]
            flow = min(left[source], -left[start], *(room[a][b] for a, b in path))
            left[source] -= flow
            left[start] += flow
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
    return content


def main_text(html: str | None) -> str:
    """The page's content blocks in their order, joined by single spaces; empty for a null page."""
    blocks = PageReader().read(html or "")
    # An article counts if it is not itself part of the boilerplate, as readers' comments can be.
    marked = any(b.article and b.score > BOILERPLATE / 2 for b in blocks)
    short = SHORT if any(b.long for b in blocks) else 0
    scores = [b.score + (SENTENCES if b.long else short) + marked * (ARTICLE if b.article else OUTSIDE) for b in blocks]
    content = content_side(scores, [(i, j, cost) for i, b in enumerate(blocks) for j, cost in b.ties.items()])
    return " ".join(b.text for b, kept in zip(blocks, content, strict=True) if kept)


def extract_main_text(pages: DataFrame, keep: list[str], html_column: str = "html") -> DataFrame:
    """The columns ``keep`` with ``text``, the main text of each page.

    Text is the article with its headlines, without menus, headers, footers,
    sidebars, notices, adverts, forms, scripts and readers' comments.  White
    space within a block becomes one space.  Null and empty pages, and pages
    without text, give an empty text.  Every row is read by itself, so
    repeated rows come out alike.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_html"):
            texts = [main_text(h) for h in batch.column("_html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(texts, pa.string())], [*keep, "text"])

    rows = pages.select(*keep, F.col(html_column).alias("_html"))
    return rows.mapInArrow(extract, pages.select(*keep, F.lit("").alias("text")).schema)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return extract_main_text(pages, ["page_id", "url"]).withColumn("n_chars", F.length("text").cast("long"))
