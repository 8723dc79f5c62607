"""Packing of tokenized documents into training sequences of a fixed length.

A task tokenizes its documents and packs them in batches.  Documents longer
than a sequence fill whole sequences first; what remains of each document is a
piece shorter than a sequence.  The pieces of a batch are packed by recipe:

1. Piece lengths are rounded up to 1/512 of a sequence and counted.
2. All ways to fill a sequence with up to three of these lengths are listed.
3. Non-negative least squares finds how often to use each, so that together
   they use up the counted pieces, and the counts are rounded.  Pieces left
   over by rounding are counted and solved for again, a few times.
4. Pieces that no recipe took are laid end to end and cut where a sequence is
   full.  Their last tokens, too few for a sequence, go to shorter sequences
   whose lengths are powers of two, which need no padding.

So only recipes leave padding, of under 1/512 of a sequence per piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.token_ids import TEXT_BYTES, word_tokenizer
from strata.llm.words import text_shards
from strata.sources.storage import read_source

WINDOW = 4096
UNITS = 512
ROUNDS = 3
# Tokens packed at a time.
BATCH_TOKENS = 1 << 21


def recipes(units: int = UNITS) -> np.ndarray:
    """All ways to fill ``units`` with up to three lengths; unused places are 0."""
    first, second = np.meshgrid(np.arange(units // 3, units + 1), np.arange(units), indexing="ij")
    third = units - first - second
    fits = (first >= second) & (second >= third) & (third >= 0)
    return np.stack([first[fits], second[fits], third[fits]], axis=1)


def solve_counts(histogram: np.ndarray, ways: np.ndarray, steps: int = 200) -> np.ndarray:
    """How often to use each recipe: non-negative least squares by accelerated projection.

    Minimises the squared difference between ``histogram`` and the pieces that
    the recipes use; ``histogram[0]`` is ignored.
    """
    target = histogram.astype(float)
    target[0] = 0
    x = np.zeros(len(ways))
    y, momentum = x.copy(), 1.0
    # A bound on the curvature: the largest row sum of the products between recipes.
    uses = np.bincount(ways.ravel(), minlength=len(target)).astype(float)
    uses[0] = 0
    bound = uses[ways].sum(axis=1).max() + 6
    for _ in range(steps):
        used = sum(np.bincount(ways[:, k], weights=y, minlength=len(target)) for k in range(3))
        rest = used - target
        rest[0] = 0
        step = np.maximum(0, y - rest[ways].sum(axis=1) / bound)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        y = np.maximum(0, step + (momentum - 1) / following * (step - x))
        x, momentum = step, following
    return x


def plan_batch(lengths: np.ndarray, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Where the tokens of each document go: ``(document, start, length, sequence, offset)``."""
    out, sequence = [], 0
    left = lengths % window
    for doc in np.flatnonzero(lengths >= window):
        for start in range(0, int(lengths[doc] - left[doc]), window):
            out.append((int(doc), start, window, sequence, 0))
            sequence += 1
    whole = lengths - left
    size = -(-left * UNITS // window)
    shelves = [[] for _ in range(UNITS + 1)]
    for doc in np.flatnonzero(left):
        shelves[size[doc]].append(int(doc))
    ways = recipes()
    for _ in range(ROUNDS):
        histogram = np.array([len(s) for s in shelves])
        there = histogram > 0
        there[0] = True
        open_ways = ways[there[ways].all(axis=1)]
        if not len(open_ways):
            break
        # Round the running total, so that many small shares still count.
        counts = np.diff(np.floor(np.cumsum(solve_counts(histogram, open_ways)) + 1e-6), prepend=0)
        counts = counts.astype(int)
        for k in np.flatnonzero(counts):
            parts = [p for p in open_ways[k].tolist() if p]
            for _ in range(counts[k]):
                if any(len(shelves[p]) < parts.count(p) for p in parts):
                    break
                offset = 0
                for doc in (shelves[p].pop() for p in parts):
                    out.append((doc, int(whole[doc]), int(left[doc]), sequence, offset))
                    offset += int(left[doc])
                sequence += 1
    rest = [doc for shelf in reversed(shelves) for doc in shelf]
    total = int(left[rest].sum())
    full, tail = divmod(total, window)
    room = [window] * full + [1 << b for b in range(window.bit_length(), -1, -1) if tail >> b & 1]
    offset = 0
    for doc in rest:
        start, end = int(whole[doc]), int(lengths[doc])
        while start < end:
            length = min(end - start, room[0] - offset)
            out.append((doc, start, length, sequence, offset))
            start, offset = start + length, offset + length
            if offset == room[0]:
                room.pop(0)
                sequence, offset = sequence + 1, 0
    return out


PIECES = "id long, start long, length long, ids binary, doc_tokens long, sequence long, offset long"


def _pack(definition, end_id: int, window: int):
    end = np.array([end_id], "<u4").tobytes()

    def packed(ids: list, tokens: list[bytes], base: int) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(t) // 4 for t in tokens], np.int64)
        plan = plan_batch(lengths, window)
        for k in range(0, len(plan), 500):
            doc, start, length, sequence, offset = map(list, zip(*plan[k : k + 500], strict=True))
            cut = [tokens[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc, start, length, strict=True)]
            columns = [
                pa.array([ids[d] for d in doc], pa.int64()),
                pa.array(start, pa.int64()),
                pa.array(length, pa.int64()),
                pa.array(cut, pa.binary()),
                pa.array(lengths[doc]),
                pa.array(np.array(sequence, np.int64) + base),
                pa.array(offset, pa.int64()),
            ]
            names = ["id", "start", "length", "ids", "doc_tokens", "sequence", "offset"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition.value)
        ids, tokens, size, base = [], [], 0, 0
        for batch in text_shards(batches, TEXT_BYTES):
            base = base or batch["task"][0].as_py() << 40
            got, ends = tokenizer.encode(batch["text"])
            raw, ends = got.tobytes(), (4 * ends).tolist()
            ids += batch["id"].to_pylist()
            tokens += [raw[a:b] + end for a, b in pairwise(ends)]
            size += len(got) + len(batch)
            if size >= BATCH_TOKENS:
                yield from packed(ids, tokens, base)
                base += size  # more than the number of its sequences
                ids, tokens, size = [], [], 0
        if ids:
            yield from packed(ids, tokens, base)

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``window`` ids.

    Each document is its ids and then ``end_id``.  Returns a row per piece of
    a document: ``id``, ``start`` (ids of the document before it), ``length``,
    ``ids`` (little-endian 32-bit numbers), ``doc_tokens`` (ids of the whole
    document), ``sequence`` and ``offset`` in it.  The pieces of a sequence
    leave no gap.  NULL and empty texts give the one id ``end_id``.  Rows with
    the same or no id are packed like any other; an empty table gives no
    pieces, and further columns are ignored.  ``window`` is a power of two
    of at least 512.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    return docs.select(
        F.spark_partition_id().alias("task"),
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
    ).mapInArrow(_pack(definition, end_id, window), PIECES)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Every piece of ``docs`` in sequences of 4096 word-level BPE ids, with its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    names = {"id": "doc_id", "sequence": "sequence_id"}
    return pack_documents(docs, path, end_id=2).withColumnsRenamed(names)


def pack_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    pieces = packed_pieces(read_source(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
