"""Connected components of a bipartite graph, by iterative min-label propagation.

Nodes of the first kind carry numeric ids, nodes of the second kind are keys;
each edge links an id to a key.  Every id starts labelled with itself.  A
round gives each key the smallest label among its ids and each id the smallest
label among its keys.  It also hands the label an id has found to the id that
its current label names, and takes the label of its label, so whole groups
merge at once and the number of rounds grows with the logarithm of the longest
chain, in whatever order its ids run.  All steps are map-side combined ``min``
aggregations, so a key shared by a large share of the ids costs one partial
row per task.  The label table is written after every round to keep the plan
short, and the table of the round before is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.storage import discard, materialize, write_scratch


def bipartite_components(edges: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Label every id and key with the smallest id of its component.

    ``edges`` has columns ``id`` and ``key`` (no NULLs); ``ids`` lists every id
    (column ``id``), including ids without edges.  Returns ``(id_labels,
    key_labels)`` with columns (``id``, ``label``) and (``key``, ``label``).
    """
    spark = edges.sparkSession
    edges = materialize(edges.distinct(), "graph-edges")
    labels, current = write_scratch(
        ids.distinct().select("id", F.col("id").alias("label")), "graph-labels"
    )
    while True:
        key_labels = edges.join(labels, "id").groupBy("key").agg(F.min("label").alias("label"))
        found = edges.join(key_labels, "key").groupBy("id").agg(F.min("label").alias("found"))
        found = labels.join(found, "id", "left").select(
            "id", "label", F.least("label", "found").alias("found")
        )
        offered = (
            found.where(F.col("found") < F.col("label"))
            .groupBy(F.col("label").alias("id"))
            .agg(F.min("found").alias("offered"))
        )
        jumped = labels.select(F.col("id").alias("label"), F.col("label").alias("jumped"))
        updated = (
            found.join(offered, "id", "left")
            .join(jumped, "label", "left")
            .select("id", "label", F.least("found", "offered", "jumped").alias("new"))
            .select("id", F.col("new").alias("label"), (F.col("new") < F.col("label")).alias("changed"))
        )
        updated, path = write_scratch(updated, "graph-labels")
        changed = not updated.where("changed").isEmpty()
        discard(spark, current)
        labels, current = updated.select("id", "label"), path
        if not changed:
            break
    key_labels = edges.join(labels, "id").groupBy("key").agg(F.min("label").alias("label"))
    return labels, key_labels
