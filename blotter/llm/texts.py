"""Whole texts of an Arrow batch as flat byte arrays: slices, word hashes and word shingles.

Everything works on UTF-8 bytes with numpy, so a batch of documents costs a
few passes over its bytes instead of a Python object per word. Words are
maximal runs of anything but space, tab, line feed, vertical tab, form feed
and carriage return; A-Z count as a-z. A shingle is ``width`` consecutive
words; a text with fewer words is one shingle of all its words; a text
without words (or null) has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WIDTH = 5

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_RNG = np.random.default_rng(20210101)
_BYTE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BYTE[_SPACE] = 0
_PLACE = _RNG.integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            p = np.full(max(n, 1 << 20), base, np.uint64)
            p[0] = 1
            _POWERS[k] = np.multiply.accumulate(p)
    return _POWERS


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the ``n + 1`` offsets between them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about ``limit`` text bytes, so working arrays stay small; a longer text stands alone."""
    _, at = flat(batch.column(column))
    lo = 0
    while lo < batch.num_rows:
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + limit, "right")) - 1)
        yield batch.slice(lo, hi - lo)
        lo = hi


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the ``n + 1`` word offsets of the texts."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    return starts, ends, np.searchsorted(starts, at)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands."""
    out = np.empty(len(starts), np.uint64)
    step = 1 << 17
    for lo in range(0, len(starts), step):
        s, e = starts[lo:lo + step], ends[lo:lo + step]
        first, last = int(s[0]), int(e[-1])
        power, inverse = _powers(last - first + 1)
        total = np.zeros(last - first + 1, np.uint64)
        np.cumsum(_BYTE[data[first:last]] * power[:last - first], out=total[1:])
        out[lo:lo + step] = mix((total[e - first] - total[s - first]) * inverse[s - first])
    return out


def shingles(words: np.ndarray, at: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of every text, in text order, and their ``n + 1`` offsets."""
    count = np.diff(at)
    n = len(words)
    sums = np.zeros(n, np.uint64)
    for k in range(min(width, n)):
        sums[:n - k] += words[k:] * _PLACE[k]
    keep = np.zeros(n + 1, np.int64)
    full = count >= width
    np.add.at(keep, at[:-1][full], 1)
    np.add.at(keep, at[1:][full] - width + 1, -1)
    short = np.flatnonzero((count > 0) & ~full)
    for i in short:
        a, b = at[i], at[i + 1]
        sums[a] = np.append(words[a:b] * _PLACE[:b - a], _PLACE[32 + (b - a) % 32]).sum(dtype=np.uint64)
    keep = np.cumsum(keep)[:n] > 0
    keep[at[:-1][short]] = True
    before = np.concatenate(([0], np.cumsum(keep)))
    return mix(sums[keep]), before[at]


def text_shingles(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of whole texts, repeats included, and their offsets."""
    data, at = flat(texts)
    starts, ends, words_at = word_spans(data, at)
    return shingles(word_hashes(data, starts, ends), words_at, width)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values (quicker than ``np.unique`` on short arrays)."""
    if len(values) < 2:
        return values
    values = np.sort(values)
    new = np.empty(len(values), bool)
    new[0] = True
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]
