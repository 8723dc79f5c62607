"""Customer identity groups against a union-find over the raw rows."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from strata.plans import jobs, reports
from tests.conftest import data_dir


def union_find_groups(frame: pd.DataFrame):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb

    for r in frame.itertuples():
        if pd.isna(r.cst_id):
            continue
        parent.setdefault(("id", int(r.cst_id)), ("id", int(r.cst_id)))
        if r.cst_key is not None and not pd.isna(r.cst_key):
            key = ("key", r.cst_key.strip(" "))
            parent.setdefault(key, key)
            union(("id", int(r.cst_id)), key)
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    out = {}
    for nodes in members.values():
        ids = [n[1] for n in nodes if n[0] == "id"]
        keys = [n for n in nodes if n[0] == "key"]
        for i in ids:
            out[i] = (min(ids), len(ids), len(keys))
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_groups_match_union_find(spark, name):
    folder = data_dir(name)
    got = {
        r.cst_id: (r.group_id, r.group_size, r.key_count)
        for r in jobs.customer_identity_groups(spark, folder).collect()
    }
    assert got == union_find_groups(pd.read_parquet(f"{folder}/crm_cust_info.parquet"))


def test_chain_and_shared_key(spark):
    # Made-up rows: ids 1-2-3 chained through keys A and B, id 4 alone,
    # id 5 without a key, and a NULL id.
    rows = [(1, "A"), (2, " A"), (2, "B"), (3, "B "), (4, "C"), (5, None), (None, "A")]
    df = spark.createDataFrame(rows, "cst_id bigint, cst_key string")
    got = {r.cst_id: tuple(r)[1:] for r in reports.customer_identity_groups(df).collect()}
    assert got == {1: (1, 3, 2), 2: (1, 3, 2), 3: (1, 3, 2), 4: (4, 1, 1), 5: (5, 1, 0)}


def _chain(order: str) -> list[int]:
    ids = list(range(2000))
    if order == "two-ended":
        return ids[::2] + ids[1::2][::-1]
    if order == "falling to both ends":
        return ids[::-2][::-1] + ids[::2][::-1]
    random.Random(7).shuffle(ids)
    return ids


@pytest.mark.parametrize("order", ["two-ended", "falling to both ends", "shuffled"])
def test_long_chain(spark, order):
    # Made-up chain: neighbours share a key, so all ids form one group.
    ids = _chain(order)
    rows = [(i, f"k{n}") for n, i in enumerate(ids)] + [(i, f"k{n + 1}") for n, i in enumerate(ids)]
    df = spark.createDataFrame(rows, "cst_id bigint, cst_key string")
    got = {tuple(r)[1:] for r in reports.customer_identity_groups(df).collect()}
    assert got == {(0, len(set(ids)), 2001)}
