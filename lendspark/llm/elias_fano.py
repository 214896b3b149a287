"""Elias-Fano sequences: ascending numbers in little more than their information, searchable as stored."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


class EliasFano:
    """A strictly ascending sequence of numbers below `universe`.

    Each number is cut in two.  The low bits stand side by side; the high parts
    are one bit string with a one for each number and a zero after each high
    part, so the numbers of one high part are found by counting zeros.
    """

    def __init__(self, low_bits: int, low: np.ndarray, high: np.ndarray, zeros: np.ndarray):
        self.low_bits, self.low, self.high, self.zeros = low_bits, low, high, zeros

    @classmethod
    def of(cls, values: np.ndarray, universe: int) -> EliasFano:
        bits = min(16, max(0, (universe // max(1, len(values))).bit_length() - 1))
        high = (values >> bits).astype(np.int64)
        marks = np.zeros((len(values) + (universe >> bits) + 1 + 63) // 64 * 64, np.uint8)
        marks[high + np.arange(len(values))] = 1
        words = np.packbits(marks, bitorder="little").view(np.uint64)
        zeros = np.cumsum(64 - np.bitwise_count(words).astype(np.int64)) - (64 - np.bitwise_count(words))
        return cls(bits, (values & ((1 << bits) - 1)).astype(np.uint16), words, zeros.astype(np.int64))

    @staticmethod
    def decoded(low_bits: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """All numbers of a sequence, from its low bits and its bit string of high parts."""
        marks = np.unpackbits(high.astype(np.uint64).view(np.uint8), bitorder="little")
        ones = np.flatnonzero(marks)
        return (ones - np.arange(len(ones))) << low_bits | low.astype(np.int64)

    def _before_zero(self, n: np.ndarray) -> np.ndarray:
        """How many numbers stand before the zero of index n."""
        word = np.searchsorted(self.zeros, n, "right") - 1
        left, bits, place = n - self.zeros[word], ~self.high[word], word * 64
        for width in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            beyond = left >= count
            left -= count * beyond
            bits >>= beyond * np.uint64(width)
            place += width * beyond
        return place - n

    def find(self, values: np.ndarray) -> np.ndarray:
        """The index of each value in the sequence, -1 if it is not there."""
        if not len(self.low) or not len(values):
            return np.full(len(values), -1)
        high, low = values >> self.low_bits, (values & ((1 << self.low_bits) - 1)).astype(np.uint16)
        stop = self._before_zero(high)
        first = np.where(high > 0, self._before_zero(np.maximum(high - 1, 0)), 0)
        last = stop.copy()
        while (first < last).any():
            middle = (first + last) // 2
            less = (first < last) & (self.low[np.minimum(middle, len(self.low) - 1)] < low)
            last = np.where((first < last) & ~less, middle, last)
            first = np.where(less, middle + 1, first)
        at = np.minimum(first, len(self.low) - 1)
        return np.where((first < stop) & (self.low[at] == low), first, -1)
