"""Operators on made-up rows where one key holds a third of all rows, with
adaptive skew-join splitting forced on, checked against brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.operators.dimensional import lookup
from strata.operators.graph import bipartite_components
from strata.operators.history import latest
from strata.operators.quality import relationship_counts

N = 6000


@pytest.fixture()
def skew_conf(spark):
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def hot_keys(n: int, seed: int = 3) -> list[int]:
    rng = random.Random(seed)
    return [0 if i % 3 == 0 else rng.randrange(1, 200) for i in range(n)]


def test_shuffle_lookup_with_hot_key(spark, skew_conf):
    keys = hot_keys(N)
    left = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "row bigint, k bigint")
    dim = [(k, f"name{k}") for k in range(0, 150)] + [(0, "again")]
    right = spark.createDataFrame(dim, "dk bigint, name string")
    joined = lookup(left, right, F.col("k") == F.col("dk"), max_broadcast_rows=0)
    got = Counter((r.row, r.name) for r in joined.collect())
    names = {}
    for k, name in dim:
        names.setdefault(k, []).append(name)
    expected = Counter(
        (i, name) for i, k in enumerate(keys) for name in names.get(k, [None])
    )
    assert got == expected


def test_latest_with_hot_key(spark):
    rng = random.Random(5)
    rows = [(k, rng.randrange(0, 1000), i) for i, k in enumerate(hot_keys(N))]
    df = spark.createDataFrame(rows, "k bigint, d int, i bigint")
    got = {r.k: (r.d, r.i) for r in latest(df, ["k"], [F.col("d").desc(), F.col("i")]).collect()}
    best = {}
    for k, d, i in rows:
        if k not in best or (-d, i) < (-best[k][0], best[k][1]):
            best[k] = (d, i)
    assert got == best


def test_relationships_with_hot_child_value(spark):
    keys = hot_keys(N) + [None] * 10
    child = spark.createDataFrame([(k,) for k in keys], "v bigint")
    parent = spark.createDataFrame([(k,) for k in list(range(0, 100)) + [5, 5, None]], "p bigint")
    r = relationship_counts("x", child, "v", parent, "p").first()
    assert r.child_rows == len(keys)
    assert r.null_rows == 10
    assert r.orphan_rows == sum(1 for k in keys if k is not None and k >= 100)
    assert r.repeated_parent_keys == 1


def test_components_with_hot_key(spark):
    # Made-up ids: a third share key "hot"; the rest form pairs.
    edges = [(i, "hot") for i in range(0, 300, 3)] + [(i, f"k{i // 2}") for i in range(1, 300, 3)]
    ids = spark.createDataFrame([(i,) for i in range(300)], "id bigint")
    labels, _ = bipartite_components(spark.createDataFrame(edges, "id bigint, key string"), ids)
    got = {r.id: r.label for r in labels.collect()}
    parent = {i: i for i in range(300)}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = {}
    for i, k in edges:
        by_key.setdefault(k, []).append(i)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    comp = {}
    for i in range(300):
        comp.setdefault(find(i), []).append(i)
    expected = {i: min(m) for m in comp.values() for i in m}
    assert got == expected


def test_close_versions_with_hot_key(spark):
    from strata.operators.history import close_versions
    import datetime as dt

    rng = random.Random(11)
    rows = []
    for i, k in enumerate(hot_keys(3000)):
        day = rng.randrange(0, 40)
        start = None if rng.random() < 0.05 else dt.date(2020, 1, 1) + dt.timedelta(days=day)
        rows.append(("K%d" % k if k % 50 else None, start, rng.randrange(0, 5), rng.choice(["a", None])))
    rows += rows[:30]  # exact repeats
    df = spark.createDataFrame(rows, "k string, s date, t1 int, t2 string")
    got = Counter(tuple(r) for r in close_versions(df, "k", "s", ["t1", "t2"], "e").collect())

    def sort_key(r):
        return (r[1] is None, r[1] or dt.date.min, r[2] is None, r[2] or 0, r[3] is None, r[3] or "")

    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    expected = Counter()
    for members in groups.values():
        members.sort(key=sort_key)
        for i, r in enumerate(members):
            nxt = members[i + 1][1] if i + 1 < len(members) else None
            expected[(*r, nxt - dt.timedelta(days=1) if nxt else None)] += 1
    assert got == expected


def test_valid_on_with_many_versions_of_one_key(spark):
    import datetime as dt

    from strata.operators.history import valid_on

    day0 = dt.date(2020, 1, 1)
    rng = random.Random(17)
    # Made-up history: key "H" has 400 consecutive versions, others a few,
    # plus an empty range and an open one.
    versions = []
    for i in range(400):
        s = day0 + dt.timedelta(days=3 * i)
        versions.append(("H", s, s + dt.timedelta(days=2), i))
    versions += [("A", day0, None, 1000), ("A", day0 + dt.timedelta(days=9), day0, 1001),
                 ("B", day0 + dt.timedelta(days=100), day0 + dt.timedelta(days=400), 1002)]
    rows = [
        (j, rng.choice(["H", "H", "A", "B", "C", None]),
         None if j % 50 == 0 else day0 + dt.timedelta(days=rng.randrange(0, 1300)))
        for j in range(3000)
    ]
    left = spark.createDataFrame(rows, "j bigint, k string, d date")
    right = spark.createDataFrame(versions, "vk string, vs date, ve date, vid bigint")
    got = Counter((r.j, r.vid) for r in valid_on(left, "k", "d", right, "vk", "vs", "ve").collect())
    expected = Counter()
    for j, k, d in rows:
        hits = [v for (vk, vs, ve, v) in versions
                if k is not None and d is not None and vk == k and vs <= d and (ve is None or ve >= d)]
        for v in hits or [None]:
            expected[(j, v)] += 1
    assert got == expected
