"""Token ids of a corpus in compressed binary files, in the order of document ids.

An id has two or four bytes, and neighbouring ids differ most in the low one.
So ids are stored in chunks of ``CHUNK`` whose bytes are transposed into
planes: first the lowest byte of every id, then the next, each compressed with
zstandard on its own.  A file holds whole documents:

- chunks, each the compressed planes in turn and a line feed;
- the index: two Arrow streams, ``documents`` (``id``, ``n_tokens``) in order and
  ``chunks`` (``offset`` in the file and the ``sizes`` of the planes); the
  schema of the second also has the ``file`` number and the bytes of an id;
- the lengths of the two streams as 64-bit numbers, ``MAGIC`` and a line feed.

A reader who wants some ids only decompresses the chunks that hold them.  The
files are written and read through Spark, so they can lie in any store.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.token_ids import TEXT_BYTES, word_tokenizer
from strata.llm.words import text_shards
from strata.operators.dimensional import bounded_broadcast
from strata.sources.storage import materialize, read_source, scratch_path

CHUNK = 1 << 16
MAGIC = b"IDPLANE1"
# Bytes of text whose ids share a file.
FILE_BYTES = 64 << 20
_LAST = (1 << 63) - 1


def pack_chunk(ids: np.ndarray, level: int = 3) -> list[bytes]:
    """The compressed byte planes of some ids, the lowest byte first."""
    planes = np.ascontiguousarray(ids.view(np.uint8).reshape(len(ids), -1).T)
    packer = zstandard.ZstdCompressor(level=level)
    return [packer.compress(plane.tobytes()) for plane in planes]


def unpack_chunk(data: memoryview, sizes: list[int]) -> np.ndarray:
    """The ids of a chunk from its planes, laid end to end in ``data``."""
    unpacker, ends = zstandard.ZstdDecompressor(), np.cumsum([0, *sizes]).tolist()
    planes = [np.frombuffer(unpacker.decompress(data[a:b]), np.uint8) for a, b in pairwise(ends)]
    return np.stack(planes, axis=1).reshape(-1).view(f"<u{len(sizes)}")


def _stream(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _file_records(rows: Iterator[pa.RecordBatch], width: int) -> Iterator[bytes]:
    """The records of one file from batches of ``file``, ``id`` and ``ids``; each ends with a line feed."""
    names, counts, offsets, sizes = [], [], [], []
    held, offset, number = bytearray(), 0, None
    step = CHUNK * width

    def chunk(data: bytes) -> bytes:
        planes = pack_chunk(np.frombuffer(data, f"<u{width}"))
        offsets.append(offset)
        sizes.append([len(p) for p in planes])
        return b"".join(planes)

    for batch in rows:
        names.append(batch["id"])
        number = batch["file"][0].as_py() if number is None and len(batch) else number
        for ids in batch["ids"]:
            data = ids.as_buffer()
            counts.append(data.size // width)
            held += data
            while len(held) >= step:
                record = chunk(bytes(held[:step]))
                del held[:step]
                offset += len(record) + 1
                yield record
    if number is None:
        return
    if held:
        record = chunk(bytes(held))
        offset += len(record) + 1
        yield record
    documents = pa.table({"id": pa.chunked_array(names, pa.int64()), "n_tokens": pa.array(counts, pa.int64())})
    chunks = pa.table({"offset": pa.array(offsets, pa.int64()), "sizes": pa.array(sizes, pa.list_(pa.int32()))})
    chunks = chunks.replace_schema_metadata({"file": str(number), "width": str(width)})
    first, second = _stream(documents), _stream(chunks)
    yield first + second + struct.pack("<QQ", len(first), len(second)) + MAGIC


class TokenFile:
    """One file: its ``number``, its ``documents`` and any range of its ids."""

    def __init__(self, data: bytes):
        self.data = memoryview(data)
        tail = len(data) - len(MAGIC) - 17
        if tail < 0 or self.data[tail + 16 : -1] != MAGIC:
            raise ValueError("not a file of token ids")
        first, second = struct.unpack_from("<QQ", data, tail)
        self.documents = pa.ipc.open_stream(self.data[tail - second - first : tail - second]).read_all()
        self.chunks = pa.ipc.open_stream(self.data[tail - second : tail]).read_all()
        self.number = int(self.chunks.schema.metadata[b"file"])
        self.width = int(self.chunks.schema.metadata[b"width"])

    def chunk(self, k: int) -> np.ndarray:
        offset = self.chunks["offset"][k].as_py()
        return unpack_chunk(self.data[offset:], self.chunks["sizes"][k].as_py())

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from place ``start`` to ``stop``."""
        if stop <= start:
            return np.empty(0, f"<u{self.width}")
        first = start // CHUNK
        found = np.concatenate([self.chunk(k) for k in range(first, -(-stop // CHUNK))])
        return found[start - first * CHUNK : stop - first * CHUNK]


def _tokenized(definition, bounds, end_id: int, dtype: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, cuts, turn = word_tokenizer(definition.value, dtype), bounds.value, 0
        end = np.array([end_id], dtype).tobytes()
        for batch in text_shards(batches, TEXT_BYTES):
            got, ends = tokenizer.encode(batch["text"])
            raw, ends = got.tobytes(), (got.itemsize * ends).tolist()
            keys = np.asarray(batch["id"].fill_null(_LAST))
            # A bound may stand for many rows with that id: they take turns in the files beside it.
            low, high = np.searchsorted(cuts, keys, "left"), np.searchsorted(cuts, keys, "right")
            file = low + (turn + np.arange(len(keys))) % (high - low + 1)
            turn += len(keys)
            columns = [pa.array(file, pa.int64()), batch["id"], pa.array([raw[a:b] + end for a, b in pairwise(ends)])]
            yield pa.RecordBatch.from_arrays(columns, names=["file", "id", "ids"])

    return run


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write the token ids of all documents, each followed by ``end_id``, to files in ``folder``.

    Ids of documents are whole numbers; rows without one come last.  Rows with
    the same id stand side by side in no set order.  NULL and empty texts have
    the one id ``end_id``.  An empty table gives no file with ids.  Each file
    takes about ``file_bytes`` of text, or one longer text.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-size // file_bytes))
    cuts = []
    if n > 1:
        # One number for each file reaches the driver.
        shares = [k / n for k in range(1, n)]
        cuts = rows.agg(F.percentile_approx(F.coalesce("id", F.lit(_LAST)), shares, max(10_000, 4 * n))).first()[0]
    wide = word_tokenizer(definition).tokenizer.get_vocab_size() > 1 << 16 or end_id >= 1 << 16
    width = 4 if wide else 2
    sc = spark.sparkContext
    tokenized = _tokenized(sc.broadcast(definition), sc.broadcast(np.array(cuts, np.int64)), end_id, f"<u{width}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in _file_records(batches, width):
            yield pa.RecordBatch.from_arrays([pa.array([record], pa.binary())], names=["record"])

    (
        rows.mapInArrow(tokenized, "file long, id long, ids binary")
        .repartitionById(n, F.col("file").cast("int"))
        .sortWithinPartitions(F.col("id").asc_nulls_last())
        .mapInArrow(write, "record binary")
        # The text sink writes the bytes as they are.
        .select(F.col("record").cast("string"))
        .write.option("lineSep", "\n")
        .option("compression", "none")
        .text(folder)
    )


TOKENS = "file long, id long, start long, n_tokens long, ids binary"


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """A row per document: ``file``, ``id``, ``start`` in the file, ``n_tokens`` and ``ids``.

    ``ids`` are little-endian 32-bit numbers.  Files come in the order of their numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c for batch in batches for c in batch["content"]):
            if not content.as_buffer().size:
                continue
            file = TokenFile(content.as_buffer())
            counts = np.asarray(file.documents["n_tokens"])
            starts = np.cumsum(counts) - counts
            # As many documents at a time as about four chunks hold.
            groups = np.flatnonzero(np.diff(starts // (4 * CHUNK), prepend=-1)).tolist()
            for a, b in pairwise([*groups, len(counts)]):
                first, last = int(starts[a]), int(starts[b - 1] + counts[b - 1])
                raw = file.ids(first, last).astype("<u4").tobytes()
                ends = (4 * (np.append(starts[a:b], last) - first)).tolist()
                columns = [
                    pa.array(np.full(b - a, file.number)),
                    file.documents["id"][a:b].combine_chunks(),
                    pa.array(starts[a:b]),
                    pa.array(counts[a:b]),
                    pa.array([raw[i:j] for i, j in pairwise(ends)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["file", "id", "start", "n_tokens", "ids"])

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, TOKENS)


def token_files_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of every document to files, read them back, and tell where each document lies."""
    files = scratch_path(spark, "token-files")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_source(spark, folder, "documents"), files, path, end_id=1)
    found = read_token_files(spark, files).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    found = materialize(found, "token-places")
    # One row for each file.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = found.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return found.join(bounded_broadcast(before), "file").select(
        F.col("id").alias("doc_id"), (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )
