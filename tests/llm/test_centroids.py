"""Clusters of vectors against a comparison with every centroid."""

from __future__ import annotations

import hashlib
import itertools
import math

import numpy as np
import pytest

from strata.llm import centroids


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 3), (3, 2), (5, 2), (4, 1)])
def test_hilbert_curve_moves_one_step_at_a_time(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = centroids.hilbert_keys(cells, bits)
    assert len(set(keys)) == len(cells)
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def plain_clusters(rows, dimensions, scale, count, rounds, seed):
    kept = [
        (i, [math.floor(scale * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = lambda row: (row[0] is None, hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(), np.array(row[1], "<i4").tobytes())
    middles = [v for _, v in sorted(kept, key=order)[:count]]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    assign = lambda: [min((away(v, c), k) for k, c in enumerate(middles)) for _, v in kept]
    for _ in range(rounds):
        found = assign()
        for k in range(len(middles)):
            own = [v for (_, v), (_, c) in zip(kept, found, strict=True) if c == k]
            if own:
                middles[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return sorted((str(i), c, d) for (i, _), (d, c) in zip(kept, assign(), strict=True)), middles


@pytest.mark.parametrize("size", [1, 2000])
def test_equals_a_comparison_with_all_centroids(spark, monkeypatch, size):
    monkeypatch.setattr(centroids, "BLOCK", 16)
    draw = np.random.default_rng(size)
    # Groups that lie apart, ties on a coarse grid, copies, and rows that do not count.
    rows = [(k, (np.round(draw.normal(0, 1, 3), 1) * size + 9 * size * (k % 5)).tolist()) for k in range(300)]
    rows += [(7, rows[0][1])] * 50 + [(None, [1.0, 2.0, 3.0]), (1000, None), (1001, [1.0]), (1002, [1.0, None, 2.0])]
    rows += [(1003, [float("nan"), 1.0, 1.0]), (1004, [float("inf"), 1.0, 1.0]), (1005, [])]
    data = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string")
    got, middles = centroids.cluster_vectors(data, clusters=9, rounds=3, dimensions=3, scale=8, seed=4)
    expected, expected_middles = plain_clusters(rows, 3, 8, 9, 3, 4)
    assert middles.tolist() == expected_middles
    assert sorted((str(r.id), r.cluster, r.distance) for r in got.collect()) == expected


def test_boxes_spare_far_centroids():
    middles = np.array([[0.0, 0.0], [100.0, 0.0], [0.0, 3.0]])
    assert centroids.candidates(np.array([-1.0, -1.0]), np.array([1.0, 2.0]), middles).tolist() == [0, 2]


def test_huge_components_stay_exact(spark):
    rows = [(k, [2.0**25 + k, -(2.0**25) + 3 * k]) for k in range(9)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got, middles = centroids.cluster_vectors(data, clusters=3, rounds=2, dimensions=2, scale=1)
    expected, expected_middles = plain_clusters(rows, 2, 1, 3, 2, 0)
    assert middles.tolist() == expected_middles
    assert sorted((str(r.id), r.cluster, r.distance) for r in got.collect()) == expected


def test_no_vectors(spark):
    data = spark.createDataFrame([], "vec_id long, embedding array<float>")
    got, middles = centroids.cluster_vectors(data)
    assert got.count() == len(middles) == 0


def test_all_columns_of_the_query(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    expected, middles = plain_clusters(rows, 64, 256, 40, 5, 2)
    codes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middles]
    tight = [sum(d for _, c, d in expected if c == k) for k in range(40)]
    wanted = sorted((i, c, d, tight[c], sum(tight), codes[c]) for i, c, d in expected)
    got = centroids.cluster_vectors_query(spark, small_dir).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == wanted
