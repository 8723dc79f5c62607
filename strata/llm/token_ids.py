"""Token ids of whole texts, from the distinct words in them."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Words whose ids a task keeps.
KNOWN_WORDS = 300_000
# Bytes of text to tokenize at a time, for which a task holds about 40 times as much.
TEXT_BYTES = 1 << 20
# Punctuation at which a word ends.  Apostrophes are not among it, since they may
# belong to a suffix, nor are the signs that special tokens start and end with.
EDGES = b",.;:!?()\"#$%&*"
_SPACE, _LETTER, _EDGE, _OTHER = range(4)
# Whether a word ends between a byte of one kind and a byte of another.
_CUTS = np.zeros((4, 4), bool)
_CUTS[_SPACE, 1:] = _CUTS[1:, _SPACE] = _CUTS[_LETTER, _EDGE] = _CUTS[_EDGE, _LETTER] = True


def _kinds() -> np.ndarray:
    kind = np.full(256, _OTHER, np.uint8)
    kind[[9, 10, 11, 12, 13, 32]] = _SPACE
    kind[48:58] = kind[65:91] = kind[97:123] = _LETTER
    kind[list(EDGES)] = _EDGE
    return kind


class WordTokenizer:
    """Ids of whole texts from a tokenizer that drops white space and parts letters from punctuation.

    Such a tokenizer treats a word alike wherever it stands, so each distinct
    word is tokenized once and remembered.
    """

    def __init__(self, definition: str, dtype: str = "<u4"):
        """``dtype`` is the type of an id in the results."""
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype(dtype)
        self.words: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        encode = self._encode
        if encode("a b") != encode("a") + encode("b"):
            raise ValueError("this needs a tokenizer that drops white space")
        for edge in EDGES.decode():
            if encode(f"{edge}ab{edge}") != encode(edge) + encode("ab") + encode(edge):
                raise ValueError("this needs a tokenizer that parts letters from punctuation")
        self.kinds = _kinds()
        self.folds = encode("The") == encode("the")

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, new: list[bytes]) -> None:
        if len(self.words) > KNOWN_WORDS:
            # Words that come up again move back from the older half.
            self.older, self.words = self.words, {}
        old = {word: self.older[word] for word in new if word in self.older}
        self.words |= old
        if old:
            new = [word for word in new if word not in old]
        # Many words in one text cost less than each on its own; where a token
        # starts tells which word it belongs to.
        for k in range(0, len(new), 200):
            group = new[k : k + 200]
            texts = [word.decode() for word in group]
            got = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
            starts = np.fromiter((start for start, _ in got.offsets), np.int64, len(got.ids))
            begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
            ends = (self.dtype.itemsize * np.searchsorted(starts, begins)).tolist()
            raw = np.array(got.ids, self.dtype).tobytes()
            self.words.update(zip(group, map(raw.__getitem__, map(slice, ends, ends[1:])), strict=False))

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The texts cut into words, punctuation and white space, and where each text starts."""
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
        ends, first = ends - ends[0], ends[0]
        raw = np.frombuffer(data or b"", np.uint8)[first : first + ends[-1]]
        kind = self.kinds[raw]
        before, after = kind[:-1], kind[1:]
        cut = np.zeros(len(raw) + 1, bool)
        cut[1:-1] = _CUTS[before, after]
        cut[ends] = True
        marks = np.flatnonzero(cut).astype(np.int32)
        if self.folds:
            # Only capitals after white space: special tokens keep their case.
            capitals = np.flatnonzero((raw[1:] - 65 < 26) & (before == _SPACE)) + 1
            raw = raw.copy()
            raw[capitals] += 32
        buffers = [None, pa.py_buffer(marks), pa.py_buffer(raw)]
        return pa.Array.from_buffers(pa.binary(), len(marks) - 1, buffers), np.searchsorted(marks, ends)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts laid end to end, and where each text starts and the last ends.

        NULL counts as empty.
        """
        texts = pc.fill_null(texts.cast(pa.string()), "")
        if not pc.sum(pc.binary_length(texts)).as_py():
            return np.empty(0, self.dtype), np.zeros(len(texts) + 1, np.int64)
        parts, first = self._split(texts)
        coded = parts.dictionary_encode()
        place, words = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        known = list(map(self.words.get, words))
        new = [k for k, ids in enumerate(known) if ids is None]
        self._learn([words[k] for k in new])
        for k in new:
            known[k] = self.words[words[k]]
        pool = np.frombuffer(b"".join(known), self.dtype)
        size = np.fromiter(map(len, known), np.int64, len(known)) // self.dtype.itemsize
        begin = np.cumsum(size) - size
        # Where the ids of each word go, and from where in the pool they come.
        size, begin = size[place], begin[place]
        ends = np.concatenate([[0], np.cumsum(size)])
        source = np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])
        return pool[source], ends[first]


@cache
def word_tokenizer(definition: str, dtype: str = "<u4") -> WordTokenizer:
    """The tokenizer of a task's process, which keeps its words between tasks."""
    return WordTokenizer(definition, dtype)
