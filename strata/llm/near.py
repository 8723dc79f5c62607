"""Near-duplicate documents by an inverted join on MinHash coordinates.

A document is the set of its runs of a few words.  Its signature has 32
coordinates, each the minimum of one hash function over the set; two sets
agree in a coordinate with a probability that equals their similarity.

1. *Post*: each distinct set is posted under each of its coordinate values.
   Values that only one set has are dropped.
2. *Prefix*: sets that agree in at least 16 coordinates also agree in one of
   the 17 rarest of each, rare ones first.  Only those stay, so frequent
   values join nothing but sets that have hardly any rarer ones.
3. *Families*: sets that share a posting, directly or through others, form a
   family.  Every pair that agrees in 16 coordinates lies in one family.
4. *Merge*: a family's full sets meet once.  The runs of a set are merged
   through the family's posting lists, which counts its overlap with all
   others; sets that are linked already are skipped.  A pair is linked if its
   intersection has the asked share of its union.

Two sets of similarity 0.8 agree in fewer than 16 of 32 coordinates, and may
then be missed, with a probability of 0.00002.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import mixed, release_memory, shingle_sets, text_shards
from strata.operators.dimensional import bounded_broadcast
from strata.operators.graph import bipartite_components
from strata.sources.storage import materialize, read_source

COORDINATES = 32
MATCHES = 16
# Runs of words that one task merges at a time; larger families are dealt to several.
BLOCK_RUNS = 1_000_000

_FACTORS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64) << np.uint64(32)) | np.uint64(1)


def signature(runs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of coordinates for each non-empty set; sets lie end to end from ``starts``."""
    out = np.empty((len(starts), COORDINATES), np.int64)
    for k, factor in enumerate(_FACTORS):
        least = np.minimum.reduceat(mixed(runs * factor), starts) >> np.uint64(6)
        out[:, k] = least.astype(np.int64) | k << 58
    return out


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_shards(batches):
            sets = shingle_sets(batch["text"].to_pylist(), size)
            count = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(count)
            digests, signatures = [None] * len(sets), [None] * len(sets)
            if len(full):
                runs = np.concatenate([sets[i] for i in full])
                starts = np.cumsum(count[full]) - count[full]
                total = np.add.reduceat(mixed(runs), starts) ^ mixed(count[full].astype(np.uint64))
                for i, d, s in zip(full, total.view(np.int64), signature(runs, starts), strict=True):
                    digests[i], signatures[i] = int(d), s
            columns = [
                batch["id"],
                pa.array(count),
                pa.array(digests, pa.int64()),
                pa.array(signatures, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "size", "digest", "signature"])

    return run


def linked(sets: list[np.ndarray], percent: int, queries: np.ndarray | None = None) -> np.ndarray:
    """Label sets so that all that are linked, directly or through others, share a label.

    ``queries`` restricts the comparison to pairs with one of these positions.
    """
    label = np.arange(len(sets))
    size = np.array([len(s) for s in sets], np.int64)
    _, codes, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), size)
    postings = owner[np.argsort(codes, kind="stable")]
    ends = np.cumsum(spread)
    first = np.cumsum(size) - size
    todo = np.ones(len(sets), bool)
    if queries is not None:
        todo[:] = False
        todo[queries] = True
    popular = np.add.reduceat(spread[codes], first)
    while True:
        # Unseen sets that all share a label need no more comparisons with each other.
        waiting = np.flatnonzero(todo)
        if not len(waiting):
            return label
        counts = np.bincount(label, minlength=len(sets))
        largest = np.argmax(counts)
        outside = waiting[label[waiting] != largest] if counts[largest] > 1 else waiting
        if not len(outside):
            if queries is None:
                return label
            outside = waiting
        one = outside[np.argmax(popular[outside])]
        todo[one] = False
        own = codes[first[one] : first[one] + size[one]]
        n = spread[own]
        place = np.arange(n.sum()) + np.repeat(ends[own] - n - (np.cumsum(n) - n), n)
        both = np.bincount(postings[place], minlength=len(sets))
        near = 100 * both >= percent * (size + size[one] - both)
        near[one] = True
        label[np.isin(label, label[near])] = label[one]


def _link_block(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(r, np.uint64) for r in rows["runs"]]
        asked = np.flatnonzero(rows["query"])
        label = linked(sets, percent, None if len(asked) == len(sets) else asked)
        root = rows["id"].groupby(label).transform("min")
        centre = label[rows["centre"].to_numpy()]
        del sets
        release_memory()
        return pd.DataFrame(
            {"id": rows["id"], "root": root, "stray": ~np.isin(label, centre) & rows["split"]}
        )

    return run


def _runs(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_shards(batches):
            raw = [s.tobytes() for s in shingle_sets(batch["text"].to_pylist(), size)]
            keep = [i for i, name in enumerate(batch.schema.names) if name != "text"]
            columns = [batch.column(i) for i in keep] + [pa.array(raw, pa.binary())]
            names = [batch.schema.names[i] for i in keep] + ["runs"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def families(sets: DataFrame) -> DataFrame:
    """``id, family, popular`` of all sets that may have a partner; ``sets`` has ``id, signature``."""
    posts = sets.select("id", F.explode("signature").alias("post"))
    shared = posts.groupBy("post").agg(F.count("*").alias("sets")).where("sets > 1")
    prefix = materialize(
        posts.join(shared, "post")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "post"))).alias("posts"))
        # Coordinates of one set alone are the rarest and fill the prefix first.
        .where(F.size("posts") >= MATCHES)
        .select(
            "id",
            F.aggregate("posts", F.lit(0).cast("long"), lambda n, p: n + p["sets"]).alias("popular"),
            F.explode(F.slice("posts", F.lit(1), F.size("posts") - (MATCHES - 1))["post"]).alias("key"),
        ),
        "near-prefix",
    )
    ids = prefix.groupBy("id").agg(F.first("popular").alias("popular"))
    label, _ = bipartite_components(prefix.select("id", "key"), ids)
    return ids.join(label.withColumnRenamed("label", "family"), "id")


def near_duplicates(
    docs: DataFrame,
    size: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_runs: int = BLOCK_RUNS,
) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``runs`` and ``component``.

    ``runs`` is the number of distinct runs of ``size`` words.  ``component``
    is the smallest id of all documents that can be reached over links, itself
    included; texts are linked if 100 * intersection >= ``percent`` * union.
    Texts of fewer words have one run, their whole sequence.  Empty and NULL
    texts have none and are linked with nothing, nor are rows without an id,
    whose component is NULL.  Rows that share an id count as one document.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = materialize(
        texts.mapInArrow(_sketch(size), "id long, size long, digest long, signature array<long>"),
        "near-sketches",
    )
    # One document stands for all with the same set.
    sets = materialize(
        sketches.where("id is not null and digest is not null")
        .groupBy("digest")
        .agg(F.min(F.struct("id", "size", "signature")).alias("s"))
        .select("digest", "s.*"),
        "near-sets",
    )
    members = materialize(families(sets).join(sets.select("id", "size"), "id"), "near-families")
    # A family of many runs is dealt to several blocks, each of which also gets
    # its most popular set.  What is not linked with that set in its own block
    # is afterwards compared with every block.
    family = members.groupBy("family").agg(
        F.ceil(F.sum("size") / block_runs).cast("int").alias("blocks"),
        F.max_by("id", F.struct("popular", "id")).alias("head"),
        F.count("*").alias("n"),
    )
    # Of texts in a family only; the list is short enough to send to every task
    # unless there are very many, and then the texts are shuffled.
    dealt = members.join(family.where("n > 1"), "family").select(
        "id",
        "family",
        "blocks",
        (F.col("blocks") > 1).alias("split"),
        (F.col("id") == F.col("head")).alias("centre"),
        F.pmod(F.hash("id"), "blocks").alias("block"),
    )
    dealt = materialize(dealt, "near-dealt")
    fields = "id long, family long, blocks int, split boolean, centre boolean, block int"
    full = materialize(
        texts.join(bounded_broadcast(dealt), "id").select(*dealt.columns, "text").mapInArrow(_runs(size), f"{fields}, runs binary"),
        "near-runs",
    )
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = full.where("not (centre and split)").unionByName(
        full.where("centre and split").withColumn("block", every)
    )
    answer = "id long, root long, stray boolean"
    found = materialize(
        first.withColumn("query", F.lit(True))
        .groupBy("family", "block")
        .applyInPandas(_link_block(percent), answer),
        "near-links",
    )
    strays = found.where("stray").select("id").distinct()
    if not strays.isEmpty():
        # Strays come in blocks of their own, so a task holds two blocks at most.
        asked = full.join(strays, "id").withColumn("part", F.col("block")).withColumn("block", every)
        parts = asked.select("family", "block", "part").distinct()
        pairs = (
            full.join(parts, ["family", "block"])
            .withColumn("query", F.lit(False))
            .unionByName(asked.withColumn("query", F.lit(True)))
        )
        found = found.unionByName(
            pairs.groupBy("family", "block", "part").applyInPandas(_link_block(percent), answer)
        )
    edges = found.where("id <> root").select("id", F.col("root").alias("key"))
    edges = edges.unionByName(edges.select(F.col("key").alias("id"), "key"))
    label, _ = bipartite_components(edges, edges.select("id"))
    groups = sets.join(label, "id", "left").select(
        "digest", F.coalesce("label", "id").alias("component")
    )
    return sketches.join(groups, "digest", "left").select(
        "id",
        F.col("size").alias("runs"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"),
    )


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on runs of four words."""
    found = near_duplicates(read_source(spark, folder, "documents"), size=4)
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("runs").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )
