"""Exact duplicate removal with an extendible-hash index on shared files.

Texts are equal when they are identical after deleting ASCII white space.  The
index key of a document is a 64-bit hash of that normalised text, and its
entry holds the SHA-256 of the whole normalised text, so 32 bytes stand for
the text wherever entries are compared and no text is ever shuffled.

1. *Insert*: one pass over the texts writes an entry per document.  Copies
   are folded into one entry per writing task before they travel, so a text
   that fills a third of all rows costs a row per task.
2. *Grow*: entries are counted by the leading bits of their key.  Starting
   from one bucket, a bucket over its capacity splits on its next bit; a split
   deeper than the directory doubles the directory.
3. *Own*: entries travel once, to the task that owns their bucket; each owner
   has a range of buckets.  There, entries that share a key form a chain, in
   which the digest bytes are compared, and the settled chains are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.storage import materialize, read_source

SPACE = " \t\n\x0b\f\r"
# The directory never has more than 2 ** MAX_DEPTH slots.
MAX_DEPTH = 16
# Entries in a bucket before it splits, at about 150 bytes each.
CAPACITY = 10_000


def normalised(text: Column) -> Column:
    """``text`` without ASCII white space; NULL becomes the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), SPACE, "")


def grow_directory(counts: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[int]:
    """The directory of an extendible-hash index: the bucket of every slot.

    ``counts`` has the number of entries by the leading ``max_depth`` bits of
    the key.  A bucket of more than ``capacity`` entries is split while bits
    remain; equal keys never part, so such a bucket may stay overfull.
    """
    depth, slots, done = 0, [0], []
    todo = [(0, 0, sum(counts.values()), counts)]  # local depth, leading bits, size, counts
    while todo:
        local, bits, size, inside = todo.pop()
        if size <= capacity or local == max_depth:
            done.append((local, bits))
            continue
        if local == depth:
            depth += 1
            slots = [0] * (2 * len(slots))
        halves: tuple[dict[int, int], dict[int, int]] = ({}, {})
        for key, n in inside.items():
            halves[key >> (max_depth - local - 1) & 1][key] = n
        todo += [(local + 1, 2 * bits + b, sum(h.values()), h) for b, h in enumerate(halves)]
    for bucket, (local, bits) in enumerate(sorted(done, key=lambda b: b[1] << (max_depth - b[0]))):
        width = 1 << (depth - local)
        slots[bits * width : (bits + 1) * width] = [bucket] * width
    return slots


def settled_chains(folded: DataFrame, directory: list[int]) -> DataFrame:
    """``bucket, key, digest, best, group_size`` of each distinct text, settled by the bucket's owner."""
    reach = len(directory).bit_length() - 1
    # At most 2 ** MAX_DEPTH rows, whatever the number of documents.
    lookup = folded.sparkSession.createDataFrame(
        list(enumerate(directory)), "address long, bucket int"
    )
    return (
        folded.withColumn("address", F.shiftright("slot", MAX_DEPTH - reach))
        .join(F.broadcast(lookup), "address")
        .select("bucket", "key", "digest", "best", "size")
        .repartitionByRange("bucket")
        .groupBy("bucket", "key", "digest")
        .agg(F.min("best").alias("best"), F.sum("size").alias("group_size"))
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """One row per row of ``docs``: ``id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the most code points in the original text,
    then the smallest id, stays.  NULL texts count as empty, and all empty
    texts are equal.  Rows repeated with the same id are members of one group,
    and each of them is ``kept`` if its id is.  NULL ids come last.  An empty
    table gives an empty result; further columns of ``docs`` are ignored.
    """
    text = normalised(F.col(text_col))
    entries = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text).alias("key"),
            F.sha2(text, 256).alias("digest"),
            F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("points"),
        ),
        "exact-entries",
    )
    # The smallest struct wins: most code points, then a present id, then the smallest.
    rank = F.struct(-F.col("points"), F.col("id").isNull().alias("no_id"), "id")
    folded = entries.groupBy("key", "digest", F.spark_partition_id().alias("writer")).agg(
        F.min(rank).alias("best"), F.count("*").alias("size")
    )
    slot = F.shiftrightunsigned("key", 64 - MAX_DEPTH)
    folded = materialize(folded.withColumn("slot", slot), "exact-folded")
    counts = {r.slot: r.n for r in folded.groupBy("slot").agg(F.count("*").alias("n")).collect()}
    index = materialize(settled_chains(folded, grow_directory(counts, capacity)), "exact-index")
    copies = index.where("group_size > 1").select(
        "key", "digest", F.col("best.id").alias("keep_id"), "group_size"
    )
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return entries.join(copies, ["key", "digest"], "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def exact_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and the document that stays."""
    return exact_duplicates(read_source(spark, folder, "documents"))
