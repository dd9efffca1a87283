"""Elias-Fano coding of rising integers, with vectorised access by value.

Each value is cut in two.  The low bits are packed side by side; the high bits are written
as the gaps between them, a 1 for each value and a 0 for each step.  n values below u take
about n * (2 + log2(u / n)) bits.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<qq")


def _words_at(data: np.ndarray) -> np.ndarray:
    """A view of the 64-bit word that begins at each byte."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


class EliasFano:
    def __init__(self, data: bytes | np.ndarray):
        """``data``: what ``encode`` returned, as bytes or as a memory-mapped byte array."""
        data = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        self.n, self.low_bits = _HEAD.unpack(data[:_HEAD.size].tobytes())
        end = _HEAD.size + -(-self.n * self.low_bits // 64) * 8
        self.low, self.high = data[_HEAD.size:end + 8], data[end + 8:].view("<u8")
        self.zeros = None

    @staticmethod
    def encode(values: np.ndarray, below: int) -> bytes:
        """Code sorted unsigned values, all less than ``below``."""
        n = len(values)
        low_bits = min(56, max(0, (below // max(n, 1)).bit_length() - 1))
        low = np.empty(0, np.uint8)
        if low_bits:
            parts = [np.unpackbits(values[i:i + 100_000].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :low_bits].ravel()
                     for i in range(0, n, 100_000)]
            low = np.packbits(np.concatenate(parts), bitorder="little") if parts else low
        high = (values >> np.uint64(low_bits)).astype(np.int64)
        bits = np.zeros(-(-(n + (below >> low_bits) + 2) // 64) * 64, np.uint8)
        bits[high + np.arange(n)] = 1
        padded = np.zeros(-(-n * low_bits // 64) * 8 + 8, np.uint8)
        padded[:len(low)] = low
        return _HEAD.pack(n, low_bits) + padded.tobytes() + np.packbits(bits, bitorder="little").tobytes()

    def _low_at(self, at: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(at), np.uint64)
        bit = at * self.low_bits
        return _words_at(self.low)[bit >> 3] >> (bit & 7).astype(np.uint64) & np.uint64((1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(self.high.view(np.uint8), bitorder="little"))[:self.n]
        at = np.arange(self.n)
        return (ones - at).astype(np.uint64) << np.uint64(self.low_bits) | self._low_at(at)

    def _zero(self, k: np.ndarray) -> np.ndarray:
        """The place of the k-th 0 among the high bits."""
        if self.zeros is None:
            self.zeros = np.concatenate(([0], np.cumsum(64 - np.bitwise_count(self.high).astype(np.int64))))
        word = np.searchsorted(self.zeros, k, "right") - 1
        left, bits, place = k - self.zeros[word], ~self.high[word], word * 64
        for width in (32, 16, 8, 4, 2, 1):
            ahead = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            later = left >= ahead
            left, place = left - np.where(later, ahead, 0), place + np.where(later, width, 0)
            bits = np.where(later, bits >> np.uint64(width), bits)
        return place

    def successor(self, wanted: np.ndarray) -> np.ndarray:
        """For each value the number of coded values below it: where it, or the next larger one, stands."""
        high = (wanted >> np.uint64(self.low_bits)).astype(np.int64)
        start = np.where(high > 0, self._zero(np.maximum(high - 1, 0)) - np.maximum(high - 1, 0), 0)
        end = self._zero(high) - high
        low = wanted & np.uint64((1 << self.low_bits) - 1)
        while (active := np.flatnonzero(start < end)).size:
            middle = (start[active] + end[active]) >> 1
            less = self._low_at(middle) < low[active]
            start[active[less]], end[active[~less]] = middle[less] + 1, middle[~less]
        return start

    def at(self, place: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Whether ``wanted``, whose successor stands at ``place``, is itself coded."""
        inside = np.minimum(place, max(self.n - 1, 0))
        high = (wanted >> np.uint64(self.low_bits)).astype(np.int64)
        same = self._low_at(inside) == wanted & np.uint64((1 << self.low_bits) - 1)
        one = inside + high
        set_bit = self.high[one >> 6] >> (one & 63).astype(np.uint64) & np.uint64(1)
        return (place < self.n) & same & (set_bit == 1) & (self._zero(high) > one)
