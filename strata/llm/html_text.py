"""Main text of web pages, by boosted trees over DOM nodes.

Each page becomes a tree of its block elements.  Gradient-boosted regression
trees judge each node by the density of text, links and tags in its subtree,
the tokens of its name, class and id, its depth, and how it compares with its
siblings.  A last pass decodes the whole tree: a node is left out with all
that is in it, or kept and its children decided in turn, whichever makes the
judgements of all its nodes likelier.  So no text is kept inside something
that is left out.

The trees are fitted on nodes of a bounded sample of the pages at hand.  Their
labels come from markup that says what it is, such as ``article`` or ``nav``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import text_shards
from strata.sources.storage import read_source

# Pages and nodes that the trees are fitted on, at most.
SAMPLE_PAGES = 1000
SAMPLE_NODES = 100_000

BLOCKS = frozenset(
    "html head body main article section header footer nav aside div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd "
    "table thead tbody tfoot tr td th caption blockquote pre figure figcaption form fieldset address details "
    "summary dialog hr".split()
)
# Elements whose content is not text, and those that end with their own tag.
UNSEEN = "script|style|noscript|template|svg|iframe|object|canvas|select|textarea|button|title"
CLOSED_BY = {
    "p": BLOCKS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
MAIN = frozenset("article main content post entry story body-text articlebody maincontent".split())
OTHER = frozenset(
    "head nav menu navbar navigation breadcrumb breadcrumbs header masthead footer aside sidebar ad ads advert "
    "adverts advertisement sponsor sponsored promo banner notice notices cookie cookies consent popup modal "
    "newsletter subscribe form search login share social related comment comments reply replies disqus "
    "pagination toolbar widget copyright legal dialog".split()
)
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNSEEN})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?][^>]*>",
    re.I | re.S,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_TOKEN = re.compile(r"[a-z]+")
FEATURES = 13


class Page:
    """The block elements of a page in page order, and the text pieces between them."""

    def __init__(self, html: str):
        self.parent, self.tag, self.other, self.main = [-1], ["html"], [False], [False]
        self.depth, self.links, self.tags = [0], [0], [0]
        self.pieces: list[tuple[int, str]] = []
        self._read(html)

    def _read(self, html: str) -> None:
        stack, held, end, link = [0], [], 0, 0
        for match in _TAG.finditer(html):
            if match.start() > end:
                held.append(text := unescape(html[end : match.start()]))
                self.links[stack[-1]] += len(text) * (link > 0)
            end = match.end()
            closing, name, attributes = match[2], (match[3] or "").lower(), match[4]
            if name == "a":
                link = 0 if closing else 1
            elif name == "br":
                held.append(" ")
            if name not in BLOCKS:
                self.tags[stack[-1]] += bool(name)
                continue
            self._close(stack[-1], held)
            if closing:
                if any(self.tag[n] == name for n in stack[1:]):
                    while self.tag[stack.pop()] != name:
                        pass
                continue
            while len(stack) > 1 and name in CLOSED_BY.get(self.tag[stack[-1]], ()):
                stack.pop()
            self._open(stack, name, attributes or "")
        if end < len(html):
            held.append(unescape(html[end:]))
        self._close(stack[-1], held)

    def _open(self, stack: list[int], name: str, attributes: str) -> None:
        words = {name}
        for found in _NAMED.findall(attributes) if "=" in attributes else ():
            value = "".join(found).lower()
            words.update(_TOKEN.findall(value), value.split())
        above = stack[-1]
        self.parent.append(above)
        self.tag.append(name)
        self.depth.append(self.depth[above] + 1)
        self.other.append(self.other[above] or not OTHER.isdisjoint(words))
        self.main.append(self.main[above] or not MAIN.isdisjoint(words))
        self.links.append(0)
        self.tags.append(1)
        if name != "hr":
            stack.append(len(self.tag) - 1)

    def _close(self, node: int, held: list[str]) -> None:
        if held and (text := " ".join("".join(held).split())):
            self.pieces.append((node, text))
        held.clear()

    def features(self) -> np.ndarray:
        """A row per node; sums run over the node's subtree."""
        n = len(self.tag)
        parent = np.array(self.parent)
        own = np.zeros(n)
        for node, text in self.pieces:
            own[node] += len(text)
        sums = np.stack([own, np.array(self.links, float), np.array(self.tags, float), np.ones(n)], axis=1)
        for node in range(n - 1, 0, -1):  # children come after their parents
            sums[parent[node]] += sums[node]
        text, links, tags, nodes = sums.T
        above = np.maximum(parent, 0)
        siblings = np.bincount(parent[1:], minlength=n)[above] if n > 1 else np.ones(n)
        same = np.array([a == b for a, b in zip(self.tag, ["", *self.tag[:-1]], strict=True)])
        return np.stack(
            [
                np.log1p(text),
                links / (text + 1),
                tags / (text + 1),
                np.array(self.depth),
                np.array(self.other),
                np.array(self.main),
                text / (text[0] + 1),
                text / (text[above] + 1),
                siblings,
                same,
                np.log1p(nodes),
                own / (text + 1),
                np.array([t in ("p", "h1", "h2", "h3", "pre", "blockquote") for t in self.tag]),
            ],
            axis=1,
        )

    def labels(self) -> np.ndarray:
        """1 where a subtree has text that the markup calls main, else 0."""
        label = np.zeros(len(self.tag))
        for node, _ in self.pieces:
            if self.main[node] and not self.other[node]:
                while node >= 0 and not label[node]:
                    label[node] = 1
                    node = self.parent[node]
        return label

    def decode(self, chance: np.ndarray) -> str:
        """The text of the likeliest set of kept nodes, a line per block."""
        chance = np.clip(chance, 1e-6, 1 - 1e-6)
        keep, drop = np.log(chance).tolist(), np.log1p(-chance).tolist()
        for node in range(len(keep) - 1, 0, -1):
            above = self.parent[node]
            keep[above] += max(keep[node], drop[node])
            drop[above] += drop[node]
        kept = [keep[0] >= drop[0]]
        for node in range(1, len(keep)):
            kept.append(kept[self.parent[node]] and keep[node] >= drop[node])
        return "\n".join(text for node, text in self.pieces if kept[node])


class BoostedTrees:
    """Gradient boosting for a yes-or-no label with trees of a fixed depth."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 25, depth: int = 3, rate: float = 0.4):
        self.depth = depth
        # Up to 31 cuts per feature; a value's bin is the number of cuts below it.
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 33)[1:-1], method="lower")) for c in x.T]
        bins = self._binned(x)
        mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(mean / (1 - mean)))
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        score = np.full(len(y), self.base)
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-score))
            tree = self._grow(bins, y - chance, chance * (1 - chance), rate)
            self.trees.append(tree)
            score += self._leaf(bins, tree)

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, v) for c, v in zip(self.cuts, x.T, strict=True)], axis=1)

    def _grow(self, bins: np.ndarray, slope: np.ndarray, curve: np.ndarray, rate: float):
        inner = 2**self.depth - 1
        feature, cut = np.zeros(inner, int), np.full(inner, 32)  # a cut of 32 sends all to the left
        at = np.zeros(len(bins), int)
        for node in range(inner):
            rows = np.flatnonzero(at == node)
            best = 1e-6
            for f in range(bins.shape[1] if len(rows) else 0):
                g = np.cumsum(np.bincount(bins[rows, f], slope[rows], 33))
                h = np.cumsum(np.bincount(bins[rows, f], curve[rows], 33))
                gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                if gain.max() > best:
                    best, feature[node], cut[node] = gain.max(), f, gain.argmax()
            at[rows] = 2 * node + 1 + (bins[rows, feature[node]] > cut[node])
        leaf = at - inner
        g, h = (np.bincount(leaf, v, inner + 1) for v in (slope, curve))
        return feature, cut, rate * g / (h + 1)

    def _leaf(self, bins: np.ndarray, tree) -> np.ndarray:
        feature, cut, value = tree
        at, rows = np.zeros(len(bins), int), np.arange(len(bins))
        for _ in range(self.depth):
            at = 2 * at + 1 + (bins[rows, feature[at]] > cut[at])
        return value[at - len(feature)]

    def chance(self, x: np.ndarray) -> np.ndarray:
        bins = self._binned(x)
        return 1 / (1 + np.exp(-(self.base + sum(self._leaf(bins, t) for t in self.trees))))


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for html in batch["text"]:
            page = Page(html.as_py() or "")
            x = np.column_stack([page.features(), page.labels()]).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(x.tolist(), pa.list_(pa.float64()))], names=["x"])


def fit_trees(pages: DataFrame, html_col: str = "html") -> BoostedTrees | None:
    """Fit on at most ``SAMPLE_PAGES`` different pages, picked by a hash of their html.

    None without nodes.
    """
    texts = pages.select(F.col(html_col).alias("text"), F.xxhash64(html_col).alias("hash")).where(
        "text is not null"
    )
    # Only hashes are compared across all pages; then one page of each is read.
    picked = texts.select("hash").distinct().orderBy("hash").limit(SAMPLE_PAGES)
    sample = (
        texts.join(F.broadcast(picked), "hash", "left_semi")
        .groupBy("hash")
        .agg(F.min("text").alias("text"))
        .orderBy("hash")
        .limit(SAMPLE_PAGES)
        .select("text")
    )
    rows = sample.mapInArrow(_sampled, "x array<double>").limit(SAMPLE_NODES).collect()
    if not rows:
        return None
    data = np.array([r.x for r in rows])
    return BoostedTrees(data[:, :-1], data[:, -1])


def main_text(
    pages: DataFrame,
    trees: BoostedTrees | None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """``id, url, text`` for every row of ``pages``.

    ``text`` has a line for each block of main text, with references decoded
    and white space within a block turned into one space.  NULL and empty html,
    and pages without main text, give an empty text; so does every page if
    there are no trees.  Repeated rows and NULL ids are treated like others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_shards(batches):
            found = [Page(html.as_py() or "") for html in batch["text"]]
            texts = [""] * len(found)
            if trees:
                chance = trees.chance(np.concatenate([p.features() for p in found]))
                ends = np.cumsum([len(p.tag) for p in found])[:-1]
                texts = [p.decode(c) for p, c in zip(found, np.split(chance, ends), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["url"], pa.array(texts, pa.string())], names=["id", "url", "text"]
            )

    return pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("text")
    ).mapInArrow(run, "id long, url string, text string")


def main_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length in code points."""
    pages = read_source(spark, folder, "pages")
    return main_text(pages, fit_trees(pages)).select(
        F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars")
    )
