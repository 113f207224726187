"""Sorted whole numbers in little more space than their gaps need, searchable in place.

Each number is split into high and low bits. The low bits are packed; the high bits are
written in unary, one set bit per number and one clear bit per step of the high part, with a
count of clear bits per 64-bit word to find a place quickly.
"""

from __future__ import annotations

import mmap

import numpy as np


def mapped(array: np.ndarray) -> np.ndarray:
    """The array in a memory map of its own, outside the heap."""
    area = mmap.mmap(-1, max(array.nbytes, 1))
    area[: array.nbytes] = array.tobytes()
    return np.frombuffer(area, dtype=array.dtype, count=len(array))


class EliasFano:
    def __init__(self, values: np.ndarray, universe: int):
        values = values.astype(np.uint64)
        self.size = len(values)
        self.low_bits = max(0, (universe // max(1, self.size)).bit_length() - 1)
        low = values & np.uint64((1 << self.low_bits) - 1)
        bits = np.zeros(self.size * self.low_bits + 128, dtype=np.uint8)
        for b in range(self.low_bits):
            bits[b : self.size * self.low_bits : self.low_bits] = (low >> np.uint64(b)) & np.uint64(1)
        self.low = mapped(self._words(bits))
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        bits = np.zeros(self.size + (universe >> self.low_bits) + 66, dtype=np.uint8)
        bits[high + np.arange(self.size)] = 1
        self.high = mapped(self._words(bits))
        clear = 64 - np.bitwise_count(self.high).astype(np.int64)
        self.clear = mapped(np.concatenate([[0], np.cumsum(clear)]))

    @staticmethod
    def _words(bits: np.ndarray) -> np.ndarray:
        bits = np.concatenate([bits, np.zeros(-len(bits) % 64, dtype=np.uint8)])
        return np.packbits(bits, bitorder="little").view("<u8")

    def _low_part(self, i: np.ndarray) -> np.ndarray:
        spot = i.astype(np.uint64) * np.uint64(self.low_bits)
        word, shift = spot >> np.uint64(6), spot & np.uint64(63)
        joined = self.low[word] >> shift
        joined |= np.where(shift > 0, self.low[word + np.uint64(1)] << ((np.uint64(64) - shift) & np.uint64(63)), np.uint64(0))
        return joined & np.uint64((1 << self.low_bits) - 1)

    def _clear_bit(self, k: np.ndarray) -> np.ndarray:
        """Position of the k-th clear bit of the high part, from 0."""
        word = np.searchsorted(self.clear, k, side="right") - 1
        rest, bits, spot = k - self.clear[word], ~self.high[word], np.zeros(len(k), dtype=np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            n = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            beyond = rest >= n
            rest = np.where(beyond, rest - n, rest)
            bits = np.where(beyond, bits >> np.uint64(width), bits)
            spot += np.where(beyond, width, 0)
        return word * 64 + spot

    def successor(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each x the place of the first number not below it, and whether it is x."""
        x = x.astype(np.uint64)
        high, low = (x >> np.uint64(self.low_bits)).astype(np.int64), x & np.uint64((1 << self.low_bits) - 1)
        start = np.where(high > 0, self._clear_bit(np.maximum(high - 1, 0)) - (high - 1), 0)
        end = self._clear_bit(high) - high
        # Numbers with the same high part stand together; many do where a context has many followers.
        place, stop = start.copy(), end.copy()
        open_rows = np.flatnonzero(place < stop)
        while len(open_rows):
            middle = (place[open_rows] + stop[open_rows]) >> 1
            before = self._low_part(middle) < low[open_rows]
            place[open_rows] = np.where(before, middle + 1, place[open_rows])
            stop[open_rows] = np.where(before, stop[open_rows], middle)
            open_rows = open_rows[place[open_rows] < stop[open_rows]]
        equal = place < end
        equal[equal] = self._low_part(place[equal]) == low[equal]
        return place, equal
