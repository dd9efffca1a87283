"""Vectorised word splitting and 64-bit identifiers for batches of UTF-8 texts.

Everything here works on whole byte buffers, so a batch of thousands of texts costs
a few array passes instead of a Python loop over its words.  Identifiers depend only
on the bytes of a word: equal words get equal identifiers in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 9, 10, 11, 12, 13]] = True

#: ASCII letters, digits and every byte of a non-ASCII character belong to a bare word.
NOT_BARE = np.ones(256, bool)
NOT_BARE[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_POSITION_KEYS = np.empty(0, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def counter_keys(n: int, seed: int) -> np.ndarray:
    """n fixed pseudo-random 64-bit values."""
    step = np.uint64(0x9E3779B97F4A7C15)
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 40)) * step)


BYTE_KEYS = counter_keys(256, 1) | np.uint64(1)


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Identifier of an ordered pair of identifiers."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + mix(right ^ np.uint64(0xD1B54A32D192ED03)))


def _position_keys(n: int) -> np.ndarray:
    global _POSITION_KEYS
    if len(_POSITION_KEYS) < n:
        _POSITION_KEYS = counter_keys(max(n, 1024), 2)
    return _POSITION_KEYS


def as_bytes(column: pa.Array) -> list[bytes]:
    """The texts of a string column as bytes; null becomes the empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def slices(texts: list[bytes], limit: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs of about ``limit`` bytes, so that work arrays stay small."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def word_ids(texts: list[bytes], separators: np.ndarray = SPACE, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of all words in order, and for each text the index of its first word (one more at the end)."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    if fold_case:
        data = LOWER[data]
    inside = ~separators[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    text_starts = np.concatenate(([0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)))
    bounds = np.searchsorted(starts, text_starts)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    at = np.flatnonzero(inside)
    lengths = np.add.reduceat(inside, starts, dtype=np.int64)
    place = np.arange(len(at)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = BYTE_KEYS[data[at]] * _position_keys(int(lengths.max()))[place]
    totals = np.add.reduceat(values, np.cumsum(lengths) - lengths)
    return mix(totals + lengths.astype(np.uint64)), bounds
