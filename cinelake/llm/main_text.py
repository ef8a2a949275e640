"""Main text of web pages: boosted trees over page elements, decided from the top of the page down.

Each element is described by its subtree (text, links, paragraphs), its names and those around it,
its depth and its siblings. Boosted trees score it as part of the article or not; the best choice
for the whole page is then found under one rule: below a rejected element nothing is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.page_layouts import random_page

TRAINING_PAGES = 1200
SWITCH = 0.5
PAGES_AT_ONCE = 200

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold readable text.
UNREAD = frozenset("script style noscript template head title svg iframe object canvas audio video select option textarea button input label".split())
#: A form with a greater share of the page's text is a frame around the page, as some servers put it.
FORM_SHARE = 0.5
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose start ends an open one of the second set, up to the nearest of the third.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
}
TAG_KINDS = (
    {"article", "main"}, {"section", "div"}, {"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"p", "pre", "blockquote"},
    {"h1", "h2", "h3"}, {"ul", "ol", "li", "dl", "dt", "dd"}, {"table", "tbody", "tr", "td", "th"}, {"#text"}, {"h4", "h5", "h6"},
)
#: Parts of names that sites give to the article and to what stands around it.
NAME_KINDS = tuple(frozenset(x.split()) for x in (
    "article content post entry main story body text blog",
    "nav navbar menu breadcrumb breadcrumbs toc pagination pager",
    "header masthead topbar logo footer copyright bottom legal colophon",
    "sidebar side widget related recommended aside trending",
    "ad ads advert advertisement adverts sponsored sponsor promo banner adsense",
    "cookie notice alert consent gdpr subscribe newsletter popup modal signup login search",
    "comment comments reply replies discussion disqus respond",
    "share social tags buttons",
))
#: Places of the kinds that stand beside an article, among the kinds of names and the first six of tags.
BESIDE = (*range(1, len(NAME_KINDS)), *(len(NAME_KINDS) + i for i in (2, 4, 5)))
_NAME_PART = re.compile(r"[a-z]+")


@dataclass(slots=True)
class Element:
    tag: str
    names: tuple[int, ...] = (0,) * len(NAME_KINDS)
    parent: Element | None = None
    part: str = ""
    children: list = field(default_factory=list)
    x: list[float] | None = None
    index: int = -1
    is_block: bool = False


class PageParser(HTMLParser):
    """Builds the element tree; forgives missing, stray and crossed end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("#root")

    def _close(self, tags: set[str], within: set[str]) -> None:
        node = self.at
        while node.parent and node.tag not in within:
            if node.tag in tags:
                self.at = node.parent
                return
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ENDS:
            self._close(*ENDS[tag])
        elif tag not in INLINE and tag not in UNREAD:
            node = self.at
            while node.tag in INLINE:
                node = node.parent
            if node.tag == "p":
                self.at = node.parent
        names, part = (0,) * len(NAME_KINDS), ""
        if attrs and (tag not in INLINE or tag == "ins"):  # adverts are often marked as insertions
            given = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop", "aria-label"))
            if given:
                words = set(_NAME_PART.findall(given.lower()))
                names = tuple(int(not kind.isdisjoint(words)) for kind in NAME_KINDS)
            part = next((v for k, v in attrs if k == "data-part" and v), "")
        node = Element(tag, names, self.at, part)
        self.at.children.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("div", "p", "span", "a"):  # a slash doesn't close these
            self.at = self.at.parent or self.root

    def handle_endtag(self, tag: str) -> None:
        node = self.at
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)


def parse(html: str | None) -> Element:
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    return parser.root


def _prepare(root: Element) -> None:
    """Take out what is never read, and tell blocks from elements within a line of text."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        node.children = [c for c in node.children if isinstance(c, str) or c.tag not in UNREAD]
        stack += [c for c in node.children if isinstance(c, Element)]
    size: dict[int, int] = {}
    for node in reversed(order):
        inner = [c for c in node.children if isinstance(c, Element)]
        size[id(node)] = sum(len(c) if isinstance(c, str) else size[id(c)] for c in node.children)
        node.is_block = node.tag not in INLINE or any(c.is_block for c in inner)
    for node in order:
        if node.tag == "form":
            if size[id(node)] <= FORM_SHARE * size[id(root)]:
                node.children = []
            node.tag = "div"


def _wrap_loose_text(node: Element) -> None:
    """Give runs of text and inline elements that stand beside blocks an element of their own."""
    out: list[Element] = []
    for child in node.children:
        if isinstance(child, Element) and child.is_block:
            out.append(child)
        else:
            if not (out and out[-1].tag == "#text"):
                out.append(Element("#text", parent=node))
            out[-1].children.append(child)
    node.children = out


def _line(node: Element) -> tuple[str, int]:
    """The text of an element without blocks, and how many characters lie in links."""
    out, linked = [], 0
    stack: list[tuple[Element | str, bool]] = [(c, False) for c in reversed(node.children)]
    while stack:
        item, in_link = stack.pop()
        if isinstance(item, str):
            out.append(item)
            linked += len(item) * in_link
        elif item.tag == "br":
            out.append(" ")
        else:
            stack += [(c, in_link or item.tag == "a") for c in reversed(item.children)]
    return " ".join("".join(out).split()), linked


def describe(root: Element) -> tuple[list[Element], list[str]]:
    """Block elements in page order with features in ``x``, and each one's own text."""
    _prepare(root)
    nodes: list[Element] = []
    texts: list[str] = []
    sums: list[list[float]] = []  # characters, of them in links, stops, paragraphs, elements
    stack: list[tuple[Element, int, tuple[int, ...]]] = [(root, 0, (0,) * (len(NAME_KINDS) + 6))]
    while stack:
        node, depth, above = stack.pop()
        node.index = len(nodes)
        nodes.append(node)
        around = tuple(map(max, above, (*node.names, *(int(node.tag in kind) for kind in TAG_KINDS[:6]))))
        if any(isinstance(c, Element) and c.is_block for c in node.children):
            _wrap_loose_text(node)
            texts.append("")
            sums.append([0.0, 0.0, 0.0, 0.0, 1.0])
            stack += [(c, depth + 1, around) for c in reversed(node.children)]
        else:
            text, linked = _line(node)
            texts.append(text)
            sums.append([len(text), min(linked, len(text)), text.count(".") + text.count(","), node.tag == "p", 1.0])
        node.x = [*[float(node.tag in kind) for kind in TAG_KINDS], *node.names, *above, depth]
        node.x += [sum(around[i] for i in BESIDE), around[0] + around[len(NAME_KINDS)]]
    for node in reversed(nodes[1:]):
        sums[node.parent.index] = [a + b for a, b in zip(sums[node.parent.index], sums[node.index], strict=True)]

    page = max(sums[0][0], 1.0)
    for node, (size, linked, stops, paragraphs, elements) in zip(nodes, sums, strict=True):
        parent = sums[node.parent.index] if node.parent else sums[0]
        siblings = len(node.parent.children) if node.parent else 1
        place = node.index / len(nodes)
        node.x += [
            np.log1p(size), linked / max(size, 1), 100 * stops / max(size, 20), np.log1p(paragraphs), np.log1p(size / elements),
            size / page, size / max(parent[0], 1), siblings, place, parent[1] / max(parent[0], 1),
        ]
    return nodes, texts


def labels(nodes: list[Element]) -> list[int]:
    """1 for elements of the main text and for those around it, by the marks of a training page."""
    own: list[str] = []
    keep = [0] * len(nodes)
    for node in nodes:
        own.append(node.part or (own[node.parent.index] if node.parent else ""))
        up = node
        while own[-1] == "text" and up and not keep[up.index]:
            keep[up.index] = 1
            up = up.parent
    return keep


@dataclass
class Trees:
    """Boosted regression trees as arrays, one row for each tree node."""

    roots: np.ndarray
    weights: np.ndarray
    nodes: np.ndarray  # feature (-1: leaf), threshold or value, left, right

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for root, weight in zip(self.roots, self.weights, strict=True):
            at = np.full(len(x), root)
            while True:
                feature = self.nodes[at, 0].astype(int)
                inner = np.flatnonzero(feature >= 0)
                if not len(inner):
                    break
                rows = self.nodes[at[inner]]
                left = x[inner, feature[inner]] <= rows[:, 1]
                at[inner] = np.where(left, rows[:, 2], rows[:, 3]).astype(int)
            total += weight * self.nodes[at, 1]
        return 2 * total


def train(spark: SparkSession, pages: int = TRAINING_PAGES) -> Trees:
    """Fit the trees with Spark on randomly laid out pages."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for seed in batch["id"]:
                nodes, _ = describe(parse(random_page(int(seed))))
                yield pd.DataFrame({"x": [n.x for n in nodes], "label": labels(nodes)}).astype({"label": float})

    data = spark.range(0, pages, 1, 6).mapInPandas(rows, "x array<double>, label double")
    data = data.select(array_to_vector("x").alias("features"), "label").checkpoint()
    model = GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.5, seed=5, maxBins=32).fit(data)
    table: list[list[float]] = []

    def add(node) -> int:
        at = len(table)
        table.append([-1, node.prediction(), 0, 0])
        if node.subtreeDepth():
            split = node.split()
            table[at] = [split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild())]
        return at

    roots = [add(tree._call_java("rootNode")) for tree in model.trees]
    return Trees(np.array(roots), np.array(model.treeWeights), np.array(table, float))


def choose(nodes: list[Element], odds: np.ndarray) -> list[bool]:
    """The likeliest choice of elements in which nothing below a rejected one is kept.

    Rejecting an element within a kept one costs ``SWITCH``, as parts of an article mostly belong.
    """
    gain = odds.astype(float).tolist()
    for node in reversed(nodes):
        if node.parent:
            gain[node.parent.index] += max(gain[node.index], -SWITCH)
    keep: list[bool] = []
    for node in nodes:
        keep.append(gain[node.index] > (-SWITCH if node.parent else 0) and (keep[node.parent.index] if node.parent else True))
    return keep


def extract(pages: DataFrame, trees: Trees, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page: one line a block, in page order.

    White space within a block becomes one space. A null or empty page has an empty text. Other
    columns but ``html`` stay; a column named ``text`` is replaced.
    """
    rest = [c for c in pages.columns if c not in (html, "text")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), PAGES_AT_ONCE):
                part = batch.iloc[at : at + PAGES_AT_ONCE]
                described = [describe(parse(h)) for h in part[html]]
                odds = trees.log_odds(np.array([n.x for nodes, _ in described for n in nodes]))
                found, begin = [], 0
                for nodes, texts in described:
                    kept = choose(nodes, odds[begin : begin + len(nodes)])
                    found.append("\n".join(t for t, k in zip(texts, kept, strict=True) if k and t))
                    begin += len(nodes)
                yield part[rest].assign(text=found)

    fields = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in rest)
    return pages.select(*rest, html).mapInPandas(read, f"{fields}, text string")


def extract_pages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{raw_dir}/pages.parquet").select("page_id", "url", "html")
    return extract(pages, train(spark)).withColumn("n_chars", F.char_length("text").cast("bigint"))
