"""Token files are an exact round trip."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import token_files
from strata.sources.storage import scratch_path

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(FILE)


def ids_of(plain, text):
    return [*plain.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("dtype", ["<u2", "<u4"])
@pytest.mark.parametrize("n", [1, 7, 1000])
def test_chunks(dtype, n):
    ids = np.random.default_rng(n).integers(0, 60_000, n).astype(dtype)
    planes = token_files.pack_chunk(ids)
    assert len(planes) == ids.itemsize
    assert (token_files.unpack_chunk(memoryview(b"".join(planes)), [len(p) for p in planes]) == ids).all()


@pytest.mark.parametrize("file_bytes", [token_files.FILE_BYTES, 3000])
def test_files_hold_every_document_in_order(spark, plain, monkeypatch, file_bytes):
    monkeypatch.setattr(token_files, "CHUNK", 64)
    draw = random.Random(3)
    # Made-up texts, with one id on a third of the rows and some rows without an id.
    rows = [(draw.randrange(-50, 10**15), "word " * draw.randrange(40), "x") for _ in range(60)]
    rows += [(7, f"copy {k}", "x") for k in range(40)] + [(None, "no id", "x"), (None, None, "x"), (5, None, "x")]
    rows += [(6, "", "x"), (8, "long " * 3000, "x"), (2**63 - 1, "last", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string")
    folder = scratch_path(spark, "files")
    token_files.write_token_files(docs, folder, FILE, end_id=1, file_bytes=file_bytes)
    got = token_files.read_token_files(spark, folder).collect()
    key = lambda pair: (pair[0] is None, pair[0] or 0, pair[1])
    found = [(r.id, np.frombuffer(r.ids, "<u4").tolist()) for r in got]
    assert sorted(found, key=key) == sorted(((i, ids_of(plain, t)) for i, t, _ in rows), key=key)
    got.sort(key=lambda r: (r.file, r.start))
    ids = [2**63 - 1 if r.id is None else r.id for r in got]
    assert ids == sorted(ids)
    assert len({r.file for r in got}) == (1 if file_bytes > 3000 else max(r.file for r in got) + 1)
    ends = {}
    for r in got:
        assert r.start == ends.get(r.file, 0) and r.n_tokens == len(r.ids) // 4
        ends[r.file] = r.start + r.n_tokens


def test_empty_table(spark):
    folder = scratch_path(spark, "files")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, FILE, end_id=1)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_a_range_of_ids_needs_only_its_chunks(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(token_files, "CHUNK", 10)
    ids = np.arange(95, dtype="<u2")
    batch = pa.RecordBatch.from_pydict({"file": [4], "id": [1], "ids": [ids.tobytes()]})
    file = token_files.TokenFile(b"".join(r + b"\n" for r in token_files._file_records(iter([batch]), 2)))
    opened = []
    monkeypatch.setattr(token_files.TokenFile, "chunk", lambda s, k, read=token_files.TokenFile.chunk: opened.append(k) or read(s, k))
    assert (file.number, file.ids(18, 31).tolist(), opened) == (4, list(range(18, 31)), [1, 2, 3])
    assert file.ids(90, 95).tolist() == [90, 91, 92, 93, 94] and file.ids(3, 3).tolist() == []
    with pytest.raises(ValueError):
        token_files.TokenFile(b"something else\n" * 9)


def test_places_of_all_documents(spark, plain, small_dir):
    rows = sorted(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    expected, start = [], 0
    for doc_id, text in rows:
        ids = np.array(ids_of(plain, text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_files_query(spark, small_dir).collect())) == expected
