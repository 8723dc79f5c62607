"""Words of many texts at once, as 64-bit hashes of their bytes."""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task works on at a time.
SHARD_BYTES = 4 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
# Bytes of words, after folding A-Z: digits, letters and all characters beyond ASCII ...
PLAIN = np.zeros(256, dtype=bool)
PLAIN[48:58] = PLAIN[97:123] = PLAIN[128:255] = True
# ... or everything between ASCII white space.  Byte 255, which UTF-8 never has, ends a text.
SPACED = np.ones(256, dtype=bool)
SPACED[[32, 9, 10, 11, 12, 13, 255]] = False
_MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * _MIX)


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = PLAIN
) -> tuple[np.ndarray, np.ndarray]:
    """The words of texts laid end to end, with a byte 255 after each.

    ``data`` has the UTF-8 bytes, ``offsets`` where each text starts and the
    last one ends.  Returns a hash per word and the position, among all words,
    of each text's first word, and of the end.
    """
    low = _FOLD[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = kind[low]
    marks = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = marks[::2], marks[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    # A polynomial in the place of the byte within its word.
    size = ends - starts
    total = np.zeros(len(starts), np.uint64)
    with np.errstate(over="ignore"):
        weight = _MIX
        for k in range(min(int(size.max()), 24)):
            live = np.flatnonzero(size > k) if k else slice(None)
            total[live] += _BYTE[low[starts[live] + k]] * weight
            weight = weight * _MIX | np.uint64(1)
        for i in np.flatnonzero(size > 24):
            word = hashlib.blake2b(low[starts[i] : ends[i]].tobytes(), digest_size=8)
            total[i] = np.frombuffer(word.digest(), np.uint64)[0]
        total = mixed(total + size.astype(np.uint64))
    return total, np.searchsorted(starts, offsets)


def text_bytes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    raw = [(t or "").encode() for t in texts]
    ends = np.cumsum([0, *(len(r) + 1 for r in raw)])
    return np.frombuffer(b"\xff".join([*raw, b""]), np.uint8), ends


def release_memory() -> None:
    """Give freed memory back to the machine, since idle Python workers live on."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def text_shards(
    batches: Iterator[pa.RecordBatch], limit: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``limit`` bytes of text (``SHARD_BYTES`` by default), or of one longer text."""
    limit = limit or SHARD_BYTES
    for batch in batches:
        size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch["text"]), 0)))
        start = 0
        while start < len(batch):
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end
        del batch
        release_memory()


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The distinct runs of ``size`` words of each text, as sorted hashes.

    Words lie between ASCII white space, with A-Z folded.  A text of fewer
    words has its whole sequence as its one run; a text without words has none.
    """
    words, first = word_hashes(*text_bytes(texts), SPACED)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs = mixed(runs + words[k : k + len(runs)])
    out = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - start >= size:
            out.append(np.unique(runs[start : end - size + 1]))
        else:
            short = np.zeros(int(end > start), np.uint64)
            for word in words[start:end]:
                short = mixed(short + word)
            out.append(mixed(short + np.uint64(end - start)))
    return out
