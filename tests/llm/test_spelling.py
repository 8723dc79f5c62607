"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from strata.llm.spelling import spelling_variants, words_in


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def plain_variants(words, min_length=5, min_count=3):
    n = {w: k for w, k in Counter(words).items() if w and len(w) >= min_length and k >= min_count}
    close = {w: [v for v in n if near(v, w)] for w in n}
    form = {}
    for w, others in close.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(close[w]), n.get(form[w])))
    return out


def made_up_words(seed):
    draw = random.Random(seed)
    stems = ["".join(draw.choices("abé", k=draw.randint(3, 7))) for _ in range(30)]
    rows = []
    for stem in stems:
        for _ in range(12):
            k = draw.randrange(len(stem) + 1)
            word = stem[:k] + draw.choice(["", "a", "b", "é", "🙂"]) + stem[k + draw.randint(0, 1) :]
            rows += [word] * draw.choice([1, 2, 3, 4, 8, 30])
    return [*rows, *["aaaaaa"] * 90, *["aaaaa"] * 30, *["aaaa"] * 5, None, ""]


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_equals_a_comparison_of_all_words(spark, partitions):
    words = made_up_words(partitions)
    rows = [(w, k) for k, w in enumerate(words)]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        got = spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = plain_variants(words)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_empty(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_in(spark):
    rows = [(1, "Alpha be gamma-delta éclair", "x"), (2, None, "y"), (3, "a b", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    assert [tuple(r) for r in words_in(docs, "A-Za-zÀ-ÿ", 5).collect()] == [
        (1, "Alpha"), (1, "gamma"), (1, "delta"), (1, "éclair")
    ]
