"""Vectorised 64-bit hashes of words and word runs over Arrow text batches.

A polynomial hash of every range is read off one running sum, so a batch of
documents is hashed by a few numpy passes instead of a Python loop.  Equal
byte (or symbol) ranges get equal hashes wherever they stand.  Work memory
is bounded by a fixed block, whatever the length of a text or a word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK = 1 << 19
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
INVERSE = pow(BASE, -1, 1 << 64)


def word_table(separators: bytes) -> np.ndarray:
    """Byte translation for words: 0 at separators, A-Z lower-cased, every
    other byte itself (byte 0 becomes 255, which UTF-8 never uses)."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    table[ord("A") : ord("Z") + 1] += 32
    table[np.frombuffer(separators, dtype=np.uint8)] = 0
    return table


#: words are runs without ASCII white space
SPACED_WORDS = word_table(b"\t\n\x0b\x0c\r ")


@lru_cache(maxsize=None)
def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each hash over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def range_hashes(symbols: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of symbols[start:end] for sorted, non-empty, disjoint ranges."""
    before = np.zeros(len(start), dtype=np.uint64)
    after = np.zeros(len(start), dtype=np.uint64)
    undo = np.zeros(len(start), dtype=np.uint64)
    carry = np.zeros(1, dtype=np.uint64)
    for lo in range(0, len(symbols), BLOCK):
        hi = min(lo + BLOCK, len(symbols))
        seg = symbols[lo:hi].astype(np.uint64)
        seg *= _powers(BASE)[: hi - lo]
        seg *= np.uint64(pow(BASE, lo, 1 << 64))
        total = np.concatenate([carry, seg])
        np.cumsum(total, out=total)
        a, b = np.searchsorted(start, [lo, hi])
        before[a:b] = total[start[a:b] - lo]
        undo[a:b] = _powers(INVERSE)[start[a:b] - lo] * np.uint64(pow(INVERSE, lo, 1 << 64))
        a, b = np.searchsorted(end, [lo, hi], side="right")
        after[a:b] = total[end[a:b] - lo]
        carry = total[-1:]
    return mix((after - before) * undo)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, end to end, and where each row
    starts (one more entry than rows).  A null text has no bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def word_ranges(symbols: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of non-zero symbols; runs end where rows do."""
    inside = symbols != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    at = rows[rows < len(symbols)]
    first[at] = inside[at]
    at = rows[rows > 0] - 1
    last[at] = inside[at]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def batch_words(texts: pa.Array, table: np.ndarray = SPACED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and the index of each row's
    first word (one more entry than rows)."""
    data, rows = text_bytes(texts)
    symbols = table[data]
    start, end = word_ranges(symbols, rows)
    return range_hashes(symbols, start, end), np.searchsorted(start, rows)


def shingle_sets(texts: pa.Array, width: int):
    """Yields, row by row, the sorted distinct hashes of the text's runs of
    ``width`` words; of the whole word sequence if it is shorter; none for a
    text without words."""
    words, rows = batch_words(texts)
    runs = words[: max(0, len(words) - width + 1)].copy()
    for k in range(1, width):
        runs = runs * np.uint64(BASE) + words[k : k + len(runs)]
    runs = mix(runs)
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a >= width:
            s = np.sort(runs[a : b - width + 1])
            keep = np.ones(len(s), dtype=bool)
            np.not_equal(s[1:], s[:-1], out=keep[1:])
            yield s[keep]
        elif b > a:
            yield range_hashes(words[a:b], np.array([0]), np.array([b - a]))
        else:
            yield words[:0]
