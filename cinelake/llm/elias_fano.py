"""Elias-Fano coding of monotone integer sequences, read in bulk with NumPy."""

from __future__ import annotations

import mmap
import tempfile

import numpy as np

_ONE = np.uint64(1)


def memory_mapped(array: np.ndarray) -> np.ndarray:
    """The same values in an unnamed file of the process, so that the system can page them out."""
    if not array.nbytes:
        return array
    with tempfile.TemporaryFile() as file:
        file.write(np.ascontiguousarray(array).tobytes())
        file.flush()
        pages = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    return np.frombuffer(pages, array.dtype)


class EliasFano:
    """A non-decreasing sequence in about ``2 + log2(largest / count)`` bits a value.

    Each value's low bits are packed side by side; its high part is a set bit in a bit vector
    whose position is the high part plus the value's index.
    """

    def __init__(self, values: np.ndarray):
        values = np.asarray(values, np.uint64)
        self.count = len(values)
        largest = int(values[-1]) if self.count else 0
        self.low_bits = max(int(largest // max(self.count, 1)).bit_length() - 1, 0)
        low = values & np.uint64((1 << self.low_bits) - 1)
        bits = np.zeros(self.count * self.low_bits + 64, np.uint8)
        for k in range(self.low_bits):
            bits[k : self.count * self.low_bits : self.low_bits] = (low >> np.uint64(k)) & _ONE
        self.low = np.packbits(bits, bitorder="little")
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        marks = np.zeros(((high[-1] if self.count else 0) + self.count + 128) // 64 * 64, np.uint8)
        marks[high + np.arange(self.count)] = 1
        self.high = np.packbits(marks, bitorder="little").view(np.uint64)
        self._index()

    def _index(self) -> None:
        self.zeros = ~self.high
        ones = np.bitwise_count(self.high).astype(np.int64)
        self.ones_before = np.concatenate([[0], np.cumsum(ones)])
        self.zeros_before = 64 * np.arange(len(self.ones_before)) - self.ones_before

    def __getstate__(self) -> dict:
        return {k: getattr(self, k) for k in ("count", "low_bits", "low", "high")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self.low, self.high = memory_mapped(self.low), memory_mapped(self.high)
        self._index()

    @staticmethod
    def _select(words: np.ndarray, before: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Position of the set bit number ``rank`` (from 0); ``before`` counts them by word."""
        at = np.searchsorted(before, rank, side="right") - 1
        word, left = words[at], rank - before[at]
        place = np.zeros(len(rank), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            part = word & np.uint64((1 << width) - 1)
            ones = np.bitwise_count(part).astype(np.int64)
            past = left >= ones
            left = np.where(past, left - ones, left)
            word = np.where(past, word >> np.uint64(width), part)
            place += width * past
        return 64 * at + place

    def _low(self, index: np.ndarray) -> np.ndarray:
        """Low bits of the values at the given indexes."""
        bit = index * self.low_bits
        window = np.lib.stride_tricks.sliding_window_view(self.low, 8)[bit >> 3]
        low = np.ascontiguousarray(window).view(np.uint64)[:, 0] >> (bit & 7).astype(np.uint64)
        return (low & np.uint64((1 << self.low_bits) - 1)).astype(np.int64)

    def get(self, index: np.ndarray) -> np.ndarray:
        """Values at the given indexes."""
        index = np.asarray(index, np.int64)
        high = self._select(self.high, self.ones_before, index) - index
        return (high << self.low_bits) | self._low(index)

    def find(self, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first value that is at least each target (the count if none is), and whether it equals it."""
        target = np.asarray(target, np.int64)
        high, low = target >> self.low_bits, target & ((1 << self.low_bits) - 1)
        at, equal = np.where(target < 0, 0, self.count), np.zeros(len(target), bool)
        inside = np.flatnonzero((high >= 0) & (high < self.zeros_before[-1]))
        high, low = high[inside], low[inside]
        # values with one high part stand between the zero bit that ends the part before and their own
        end = self._select(self.zeros, self.zeros_before, high) - high
        begin = np.zeros(len(inside), np.int64)
        later = high > 0
        begin[later] = self._select(self.zeros, self.zeros_before, high[later] - 1) - high[later] + 1
        stop, open_ = end.copy(), np.flatnonzero(begin < end)
        while len(open_):
            middle = (begin[open_] + stop[open_]) >> 1
            smaller = self._low(middle) < low[open_]
            begin[open_[smaller]] = middle[smaller] + 1
            stop[open_[~smaller]] = middle[~smaller]
            open_ = open_[begin[open_] < stop[open_]]
        at[inside] = begin
        held = np.flatnonzero(begin < end)
        equal[inside[held]] = self._low(begin[held]) == low[held]
        return at, equal

    def successor(self, target: np.ndarray) -> np.ndarray:
        """Index of the first value that is at least the target; the count if there is none."""
        return self.find(target)[0]
