"""Ids from distinct words equal the ids of whole texts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm import token_ids


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def plain(definition):
    return Tokenizer.from_str(definition)


# Made-up scraps that join in odd ways: marks, suffixes, special tokens, numbers and white space.
SCRAPS = [
    *"aZé≠́'\".,!(中Σ \t\n 7",
    "'s", "'RE", "don't", "<|endoftext|>", "<|ENDOFTEXT|>", "Endoftext", "3.14", "...", "Word", "ΟΔΟΣ", "—", "🙂",
]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(st.sampled_from(SCRAPS), max_size=12).map("".join)), max_size=6))
def test_ids_equal_those_of_whole_texts(definition, plain, texts):
    ids, ends = token_ids.word_tokenizer(definition).encode(pa.array([None, *texts], pa.string())[1:])
    got = [ids[a:b].tolist() for a, b in zip(ends, ends[1:], strict=False)]
    assert got == [plain.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_forgotten_words_are_learnt_again(definition, monkeypatch):
    monkeypatch.setattr(token_ids, "KNOWN_WORDS", 3)
    tokenizer = token_ids.WordTokenizer(definition, "<u2")
    text = "alpha beta, gamma delta; epsilon alpha"
    expected = tokenizer._encode(text)
    for _ in range(4):
        ids, _ends = tokenizer.encode(pa.array([text, "other words entirely"]))
        assert ids.dtype == np.uint16 and ids[: len(expected)].tolist() == expected


def test_byte_level_tokenizers_are_refused():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file, pytest.raises(ValueError):
        token_ids.WordTokenizer(file.read())
