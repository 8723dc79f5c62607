"""Spelling variants: words that one inserted, deleted or replaced letter turns into each other.

A letter is skipped by number, not by comparing texts.  The nodes of a trie of
all words and of a trie of all reversed words are numbered, so a pair of nodes
stands for what comes before and after a place in a word:

1. *Number*: words are sorted over range partitions.  A word shares the nodes
   of its common beginning with the word before it and opens new ones for the
   rest.  Beginnings that go on across the edge of a partition are opened
   twice; the first and last word of each partition tell which are the same.
2. *Pair*: a word lists its pair of nodes around each skipped letter, and, for
   words that are one letter longer, its pair at each place between letters.
3. *Join*: words that meet in a pair are near each other, and no others are.
   A pair holds at most one word for each letter of the alphabet and one
   without a letter, so it is summed up where it is, without listing couples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.storage import materialize

# Bits for the place of a word or node within its partition.
_PLACE = 40


def words_in(docs: DataFrame, letters: str, min_length: int, text_col: str = "text") -> DataFrame:
    """``docs`` with a row for each maximal run of ``letters`` of at least ``min_length`` in the text.

    ``letters`` is the inside of a character class.  The run is in ``word``;
    documents without one, or without text, have no row.
    """
    runs = F.regexp_extract_all(text_col, F.lit(f"([{letters}]{{{min_length},}})"))
    return docs.select(*(c for c in docs.columns if c not in (text_col, "word")), F.explode(runs).alias("word"))


def _common(a: str, b: str) -> int:
    n = 0
    for x, y in zip(a, b, strict=False):
        if x != y:
            break
        n += 1
    return n


def _number_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to sorted words ``place`` and ``nodes``, the number of each beginning from the empty one on."""
    base = TaskContext.get().partitionId() << _PLACE
    place, opened, before, path = base, base, "", [0]
    for batch in batches:
        flat, ends = [], [0]
        for word in batch["key"].to_pylist():
            shared = _common(before, word)
            fresh = len(word) - shared
            path[shared + 1 :] = range(opened + 1, opened + fresh + 1)
            opened, before = opened + fresh, word
            flat += path
            ends.append(len(flat))
        nodes = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int64()))
        places = pa.array(np.arange(place, place + len(batch)))
        place += len(batch)
        yield pa.RecordBatch.from_arrays([*batch.columns, places, nodes], names=[*batch.schema.names, "place", "nodes"])


def trie_nodes(words: DataFrame, key: Column, label: str) -> tuple[DataFrame, dict[int, int]]:
    """``words`` with ``place``, their number in the order of ``key``, and ``nodes`` of the trie of all keys.

    Also returns which node numbers stand for a node that an earlier partition
    has numbered: at most one for each letter of a word for each partition.
    """
    sorted_words = words.withColumn("key", key).repartitionByRange("key").sortWithinPartitions("key")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sorted_words.schema)
    found = materialize(sorted_words.mapInArrow(_number_nodes, f"{fields}, place long, nodes array<long>"), label)
    edge = F.struct("place", "key", "nodes")
    edges = found.groupBy(F.shiftright("place", _PLACE).alias("part")).agg(F.min(edge).alias("first"), F.max(edge).alias("last"))
    same: dict[int, int] = {}
    before, path = "", [0]
    for row in sorted(edges.collect()):
        for depth in range(1, _common(before, row.first.key) + 1):
            same[row.first.nodes[depth]] = same.get(path[depth], path[depth])
        before, path = row.last.key, row.last.nodes
    return found.drop("key"), same


def _renumber(nodes: np.ndarray, old: np.ndarray, new: np.ndarray) -> np.ndarray:
    if not len(old):
        return nodes
    at = np.minimum(np.searchsorted(old, nodes), len(old) - 1)
    return np.where(old[at] == nodes, new[at], nodes)


def _node_pairs(same_before: dict[int, int], same_after: dict[int, int]):
    tables = [
        np.array(sorted(same.items()), np.int64).reshape(-1, 2).T.copy() for same in (same_before, same_after)
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = _renumber(np.asarray(batch["nodes"].flatten()), *tables[0])
            after = _renumber(np.asarray(batch["after"].flatten()), *tables[1])
            letters = np.frombuffer("".join(batch["word"].to_pylist()).encode("utf-32-le"), np.uint32)
            size = np.diff(np.asarray(batch["nodes"].offsets)) - 1
            word = np.repeat(np.arange(len(size)), size)
            start = np.cumsum(size) - size
            at = np.arange(len(letters)) - start[word]
            # Node k of a word lies at start + k + its number: each has one more node than letters.
            left = start[word] + word + at
            right = start[word] + word + size[word] - at - 1
            # Skipping any letter of a row of equal ones gives the same word; the first one counts.
            counts = (at == 0) | (letters != np.roll(letters, 1))
            whole = np.repeat(np.arange(len(size)), size + 1)
            step = np.arange(len(before)) - (start + np.arange(len(size)))[whole]
            mirrored = (start + np.arange(len(size)) + size)[whole] - step
            rows = np.concatenate([word, whole])
            columns = {
                "before": np.concatenate([before[left], before]),
                "after": np.concatenate([after[right], after[mirrored]]),
                "place": np.asarray(batch["place"])[rows],
                "n": np.asarray(batch["n"])[rows],
                "skips": np.arange(len(rows)) < len(word),
                "counts": np.concatenate([counts, np.zeros(len(whole), bool)]),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _roots(forms: DataFrame) -> DataFrame:
    """``place`` and ``root``: where the chain of ``form`` from each place ends.

    Each round doubles the length of the chains followed, so there are as many
    rounds as the logarithm of the longest chain.
    """
    links = materialize(forms.select("place", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = links.select(F.col("place").alias("root"), F.col("root").alias("next"))
        links = materialize(
            links.select("place", "root").join(onward, "root", "left").select("place", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "spelling-roots",
        )
        if links.where("moved").isEmpty():
            return links.select("place", "root")


def spelling_variants(
    words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2, word_col: str = "word"
) -> DataFrame:
    """Group the words in ``words``, a row for each time one occurs, by spelling.

    Words of fewer than ``min_length`` characters or with fewer than
    ``min_count`` rows are left out, as are NULL ones.  Returns a row per word:
    ``word``, ``form``, ``root``, its count ``n``, ``n_near`` (how many words
    are one letter away) and ``form_n``.  The form of a word is the most
    frequent word near it (the first in code-point order of equally frequent
    ones) if that is at least ``ratio`` times as frequent, else NULL.  The root
    is the last word reached by going from form to form, or the word itself.
    ``ratio`` is at least 2.  An empty table gives an empty result.
    """
    word = F.col(word_col).alias("word")
    counted = words.select(word).where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = materialize(counted.where(F.col("n") >= min_count), "spelling-words")
    forward, same_before = trie_nodes(counted, F.col("word"), "spelling-forward")
    mirrored = forward.select(F.col("place").alias("of"), "word")
    backward, same_after = trie_nodes(mirrored, F.reverse("word"), "spelling-backward")
    both = forward.join(backward.select(F.col("of").alias("place"), F.col("nodes").alias("after")), "place")
    pairs = both.select("place", "word", "n", "nodes", "after").mapInArrow(
        _node_pairs(same_before, same_after), "before long, after long, place long, n long, skips boolean, counts boolean"
    )
    pair = Window.partitionBy("before", "after")
    # The most frequent word comes first, then the first in order.
    ranked = pair.orderBy(F.desc("n"), "place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    one = F.struct("n", (-F.col("place")).alias("order"))
    met = pairs.select(
        "place",
        "skips",
        "counts",
        F.count("*").over(ranked).alias("members"),
        F.count_if("skips").over(ranked).alias("skipping"),
        F.count_if("counts").over(ranked).alias("counting"),
        F.first(one).over(ranked).alias("best"),
        F.nth_value(one, 2).over(ranked).alias("second"),
    ).where("members > 1")
    # Members that skip a letter are near all others that do, and near the one
    # that skips none, which a row of equal letters would count several times.
    beside = (F.col("members") > F.col("skipping")) & F.col("counts")
    near = F.when(F.col("skips"), F.col("skipping") - 1 + beside.cast("int")).otherwise(F.col("counting"))
    other = F.when(F.col("best.order") == -F.col("place"), F.col("second")).otherwise(F.col("best"))
    found = met.groupBy("place").agg(F.sum(near).alias("n_near"), F.max(other).alias("best"))
    found = found.select("place", "n_near", (-F.col("best.order")).alias("form"), F.col("best.n").alias("form_n"))
    spelled = forward.select("place", "word", "n")
    judged = materialize(spelled.join(found, "place", "left"), "spelling-judged")
    formed = judged.where(F.col("form_n") >= ratio * F.col("n"))
    ends = _roots(formed).join(formed.select("place", "form", "form_n"), "place")
    names = spelled.select(F.col("place").alias("form"), F.col("word").alias("form_word"))
    tops = spelled.select(F.col("place").alias("root"), F.col("word").alias("root_word"))
    named = ends.join(names, "form").join(tops, "root").select("place", "form_word", "root_word", "form_n")
    return judged.drop("form_n").join(named, "place", "left").select(
        "word",
        F.col("form_word").alias("form"),
        F.coalesce("root_word", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        "form_n",
    )
