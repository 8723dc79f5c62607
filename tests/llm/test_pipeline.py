"""The pipeline keeps documents whole: their ids can be read back from its sequences."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_sequences_hold_the_ids_of_kept_documents(spark, small_dir):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    found: dict[int, bytes] = {}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start == len(found.get(piece.doc_id, b"")) // 4
        found[piece.doc_id] = found.get(piece.doc_id, b"") + piece.ids
    assert 0 < len(found) < len(texts)
    for doc_id, raw in found.items():
        ids = plain.encode(texts[doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(raw, "<u4").tolist() == [*ids, 2]
    ends: dict[int, int] = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == ends.get(piece.sequence_id, 0)
        ends[piece.sequence_id] = piece.offset + piece.length
    assert max(ends.values()) <= 4096


def test_stages_of_an_empty_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
        assert docs.count() == 0
