"""Benchmark decontamination with suffix arrays of the training text.

Documents are cut into shards of whole documents, and each shard gets a suffix
array over its words: the word positions in the order of the word sequences
that start there.  Every benchmark suffix of at least ``window`` words is then
looked up in each shard by binary search, which gives all places where its first
``window`` words occur.  Suffixes that follow each other in the benchmark and are
found at places that follow each other belong to one longer match, so joining
them gives every longest verbatim match, with its place in document and item.

Words are compared by 64-bit hashes of their bytes.  Positions whose first two
words follow each other in no benchmark text start no match of two words, and
are left out of the array before it is sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import mixed, text_bytes, text_shards, word_hashes
from strata.sources.storage import materialize, read_source

WINDOW = 10
# Bytes of benchmark text that one search holds.
BENCHMARK_BYTES = 16 << 20


class Benchmark:
    """Benchmark texts as word hashes, with the windows to look for."""

    def __init__(self, ids: list, texts: list[str | None], window: int = WINDOW):
        self.words, first = word_hashes(*text_bytes(texts))
        length = np.diff(first)
        ids = [i for i, n in zip(ids, length, strict=True) if n]
        self.ids = np.array(sorted(set(ids), key=str), dtype=object)
        place = {v: k for k, v in enumerate(self.ids)}
        # A window per suffix of at least `window` words, and the whole text if it is shorter.
        starts, sizes, items, offsets = [], [], [], []
        for item, a, b in zip(ids, first[:-1][length > 0], first[1:][length > 0], strict=True):
            n = max(1, b - a - window + 1)
            starts += range(a, a + n)
            sizes += [min(window, b - a)] * n
            items += [place[item]] * n
            offsets += range(n)
        self.starts, self.sizes = np.array(starts, np.int64), np.array(sizes, np.int64)
        self.items, self.offsets = np.array(items, np.int64), np.array(offsets, np.int64)
        pairs = self.words[:-1] ^ mixed(self.words[1:]) if len(self.words) else self.words
        self.pairs, self.first_words = np.unique(pairs), np.unique(self.words)
        self.filter = np.zeros(1 << 20, bool)
        self.filter[(self.pairs & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
        self.short = np.unique(self.words[self.starts[self.sizes == 1]]) if len(starts) else self.words


def suffix_array(ranks: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """``positions`` ordered by the ``depth`` ranks that follow each.

    ``ranks`` ends with ``depth`` zeros, below every word's rank.
    """
    # Three ranks of up to 21 bits fit one sort key.
    bits = max(1, int(ranks.max()).bit_length()) if len(ranks) else 1
    pack = max(1, 63 // bits)
    keys = []
    for k in range(0, depth, pack):
        key = np.zeros(len(positions), np.int64)
        for j in range(k, min(k + pack, depth)):
            key = key << bits | ranks[positions + j]
        keys.append(key)
    return np.lexsort(keys[::-1])


def _below(ranks, places, order, queries, sizes, right: bool) -> np.ndarray:
    """Binary search of many queries at once: how many suffixes come before each.

    With ``right``, suffixes that begin with the query count as before it.
    """
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(order), np.int64)
    depth = queries.shape[1]
    while (live := np.flatnonzero(low < high)).size:
        middle = (low[live] + high[live]) // 2
        at = places[order[middle]]
        state = np.zeros(len(live), np.int8)  # sign of suffix - query at the first difference
        for k in range(depth):
            open_ = (state == 0) & (k < sizes[live])
            state = np.where(open_, np.sign(ranks[at + k] - queries[live, k]), state)
        before = state < 0 if not right else state <= 0
        low[live] = np.where(before, middle + 1, low[live])
        high[live] = np.where(before, high[live], middle)
    return low


def find_matches(words: np.ndarray, first: np.ndarray, test: Benchmark) -> tuple[np.ndarray, np.ndarray]:
    """All places where a benchmark window occurs in a shard: word position and number of the window."""
    none = np.empty(0, np.int64)
    if not len(words) or not len(test.starts):
        return none, none
    depth = int(test.sizes.max())
    pairs = np.append(words[:-1] ^ mixed(words[1:]), np.uint64(0))
    maybe = np.flatnonzero(test.filter[(pairs & np.uint64((1 << 20) - 1)).astype(np.int64)])
    where = maybe[np.isin(pairs[maybe], test.pairs)]
    if len(test.short):
        where = np.union1d(where, np.flatnonzero(np.isin(words, test.short)))
    if not len(where):
        return none, none
    # Ranks of benchmark words from 1; words that no benchmark has share the top
    # rank, and each text ends in a 0 so that no match runs into the next text.
    text = np.searchsorted(first, where, side="right")
    at = where + text
    spread = np.zeros(len(words) + len(first) + depth, np.int64)
    vocabulary = test.first_words
    reached = np.zeros(len(words) + depth, bool)
    for k in range(depth):
        reached[where + k] = True
    near = np.flatnonzero(reached[: len(words)])
    found = np.minimum(np.searchsorted(vocabulary, words[near]), len(vocabulary) - 1)
    spread[near + np.searchsorted(first, near, side="right")] = np.where(
        vocabulary[found] == words[near], found + 1, len(vocabulary) + 1
    )
    order = suffix_array(spread, at, depth)
    padded = np.append(np.searchsorted(vocabulary, test.words) + 1, np.zeros(depth, np.int64))
    queries = padded[test.starts[:, None] + np.arange(depth)]
    low = _below(spread, at, order, queries, test.sizes, right=False)
    high = _below(spread, at, order, queries, test.sizes, right=True)
    count = high - low
    query = np.repeat(np.arange(len(count)), count)
    rank = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count) + low[query]
    return where[order[rank]], query


def _covered(hit_at: np.ndarray, hit_size: np.ndarray, total: int) -> np.ndarray:
    """Which of ``total`` words lie inside any occurrence."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, hit_at, 1)
    np.add.at(change, hit_at + hit_size, -1)
    return np.cumsum(change[:-1]) > 0


def longest_matches(
    at: np.ndarray, window: np.ndarray, text: np.ndarray, test: Benchmark
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join the occurrences of windows that continue each other, in order of their place.

    ``text`` is the number of the document of each occurrence.  Returns, per
    longest match, its word position, its number of words and its first window.
    """
    shift = at - test.starts[window]
    order = np.lexsort((at, shift))
    at, window, text, shift = at[order], window[order], text[order], shift[order]
    # The first window of an item continues none, nor does a match run into the next document.
    new = np.ones(len(at), bool)
    new[1:] = (
        (np.diff(shift) != 0) | (np.diff(at) != 1) | (np.diff(text) != 0) | (test.offsets[window[1:]] == 0)
    )
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(at))[: len(head)] - 1
    length = at[tail] - at[head] + test.sizes[window[tail]]
    by_place = np.lexsort((window[head], at[head]))
    return at[head][by_place], length[by_place], window[head][by_place]


MATCH = "struct<start: long, length: long, item: string, item_start: long>"
RESULT = (
    f"row long, id long, n_words long, n_hit long, items array<string>, matches array<{MATCH}>"
)


def _search(test: Benchmark):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_shards(batches):
            words, first = word_hashes(*text_bytes(batch["text"].to_pylist()))
            at, window = find_matches(words, first, test)
            item = test.items[window]
            hit = _covered(at, test.sizes[window], len(words))
            text = np.searchsorted(first, at, side="right") - 1
            start, length, head = longest_matches(at, window, text, test)
            matches = pa.StructArray.from_arrays(
                [
                    pa.array(start - first[np.searchsorted(first, start, side="right") - 1]),
                    pa.array(length),
                    pa.array([str(i) for i in test.ids[test.items[head]]], pa.string()),
                    pa.array(test.offsets[head]),
                ],
                names=["start", "length", "item", "item_start"],
            )
            seen = np.unique(text * (len(test.ids) + 1) + item)
            items: dict[int, list[str]] = {}
            for t, i in zip(*divmod(seen, len(test.ids) + 1), strict=True):
                items.setdefault(int(t), []).append(str(test.ids[i]))
            hits = np.concatenate(([0], np.cumsum(hit)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row"],
                    batch["id"],
                    pa.array(np.diff(first)),
                    pa.array(hits[first[1:]] - hits[first[:-1]]),
                    pa.array([items.get(t, []) for t in range(len(batch))], pa.list_(pa.string())),
                    pa.ListArray.from_arrays(
                        pa.array(np.searchsorted(start, first).astype(np.int32)), matches
                    ),
                ],
                names=["row", "id", "n_words", "n_hit", "items", "matches"],
            )

    return run


def benchmark_blocks(
    benchmark: DataFrame, id_col: str, text_col: str, window: int
) -> Iterator[Benchmark]:
    """The benchmark in blocks of at most ``BENCHMARK_BYTES`` of text, one at a time."""
    ids, texts, size = [], [], 0
    for item, text in benchmark.select(id_col, text_col).toLocalIterator():
        if item is None or text is None:
            continue
        if ids and size + len(text.encode()) > BENCHMARK_BYTES:
            yield Benchmark(ids, texts, window)
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(text)
        size += len(text.encode())
    yield Benchmark(ids, texts, window)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """What each document shares with the benchmark.

    Returns one row per row of ``docs``: ``id``, ``n_words``, ``n_hit`` (words
    inside any occurrence of ``window`` consecutive benchmark words), ``items``
    (ids of the items found, as text) and ``matches``: every longest verbatim
    match of at least ``window`` words, with ``start`` and ``length`` in words, its
    ``item`` and where it starts there.  An item of fewer words is one window.
    NULL and empty texts have no words; NULL items and items without words
    match nothing.  Rows with the same id, and NULL ids, are searched each on
    their own.  Further columns are ignored.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
    )
    blocks = benchmark_blocks(benchmark, item_col, item_text_col, window)
    block, following = next(blocks), next(blocks, None)
    if following is None:
        return texts.mapInArrow(_search(block), RESULT).drop("row")
    texts = materialize(texts, "decontaminate-texts")  # so that every search numbers them alike
    # Each search ends before the next block but one is read, so few are in memory at a time.
    found = [
        materialize(texts.mapInArrow(_search(b), RESULT), "decontaminate-found")
        for b in chain([block, following], blocks)
    ]
    # Each block gives a row per document; their matches may overlap.
    words = F.flatten(
        F.transform(
            F.flatten(F.collect_list("matches")),
            lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1),
        )
    )
    return (
        reduce(DataFrame.unionAll, found)
        .groupBy("row")
        .agg(
            F.first("id").alias("id"),
            F.first("n_words").alias("n_words"),
            F.size(F.array_distinct(words)).cast("long").alias("n_hit"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
            F.flatten(F.collect_list("matches")).alias("matches"),
        )
        .drop("row")
    )


def benchmark_matches_query(spark: SparkSession, folder: str) -> DataFrame:
    """Words and benchmark items found in every document, with a digest of the items."""
    found = benchmark_matches(
        read_source(spark, folder, "documents"), read_source(spark, folder, "benchmark")
    )
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "matches",
    )
