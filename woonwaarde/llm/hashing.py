"""Vectorised word and shingle hashes over Arrow batches of texts.

Words are maximal runs of bytes other than blank, tab, line feed, vertical tab,
form feed and carriage return. All hashes are 64 bits wide and depend on the
content alone, so equal words hash alike in every task and every run.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes hashed in one piece; longer input is cut at white space.
PIECE_BYTES = 1 << 19

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


@cache
def byte_codes(fold_case: bool) -> np.ndarray:
    """A random 64-bit code for each byte; A-Z share those of a-z if `fold_case`."""
    codes = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


@cache
def _spaces() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[32, 9, 10, 11, 12, 13]] = True
    return table


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full(size, _ODD, np.uint64)
    back = np.full(size, _INVERSE, np.uint64)
    steps[0] = back[0] = 1
    return np.cumprod(steps, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for many short arrays quicker than a hash table."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts (and the last one ends). Null: empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    starts = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def word_places(data: np.ndarray, starts: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends, in reading order; `between` marks the byte values that separate words."""
    blank = between[data]
    begins, ends = ~blank, ~blank
    begins[1:] &= blank[:-1]
    ends[:-1] &= blank[1:]
    # Words also begin and end with their text.
    filled = starts[:-1] < starts[1:]
    for edges, at in ((begins, starts[:-1][filled]), (ends, starts[1:][filled] - 1)):
        edges[at] = ~blank[at]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_words(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Hash of each word between the given places."""
    hashes = np.empty(len(begins), np.uint64)
    codes, word = byte_codes(fold_case), 0
    while word < len(begins):
        low = begins[word]
        after = max(word + 1, int(np.searchsorted(ends, low + PIECE_BYTES, "right")))
        size = int(ends[after - 1] - low)
        up, down = _powers(PIECE_BYTES) if size <= PIECE_BYTES else _powers.__wrapped__(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[low : low + size]] * up[:size], out=sums[1:])
        b, e = begins[word:after] - low, ends[word:after] - low
        hashes[word:after] = (sums[e] - sums[b]) * down[b] + (e - b).astype(np.uint64)
        word = after
    return mix(hashes)


def word_hashes(data: np.ndarray, starts: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in reading order, and the index of each text's first word (and one past the last)."""
    begins, ends = word_places(data, starts, _spaces())
    return hash_words(data, begins, ends, fold_case), np.searchsorted(begins, starts)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of `size` words within a text, and the bounds of each text's runs.

    A text of fewer words, but at least one, has its whole sequence as its only run.
    """
    n_words = np.diff(bounds)
    if not len(words):
        return words, np.zeros(len(bounds), np.int64)
    padded = np.concatenate([words, np.zeros(size - 1, np.uint64)])
    runs = np.zeros(len(words), np.uint64)
    for k in range(size):
        runs = runs * np.uint64(_ODD) + padded[k : k + len(words)]
    n_runs = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    for text in np.flatnonzero((n_words > 0) & (n_words < size)):
        total = int(n_words[text])
        for w in words[bounds[text] : bounds[text + 1]]:
            total = (total * _ODD + int(w)) % (1 << 64)
        runs[bounds[text]] = total
    after = np.concatenate([[0], np.cumsum(n_runs)])
    take = np.arange(after[-1]) + np.repeat(bounds[:-1] - after[:-1], n_runs)
    return mix(runs[take]), after
