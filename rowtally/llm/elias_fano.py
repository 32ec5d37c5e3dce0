"""Sorted numbers in close to the fewest bits, searched in place, many at a time."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)
_EACH_BYTE = np.uint64(0x0101010101010101)
# Where the r-th set bit of byte b lies, at 8 * b + r.
_BIT_IN_BYTE = np.array([([i for i in range(8) if b >> i & 1] + [0] * 8)[r] for b in range(256) for r in range(8)])


def _bit_places(bits: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Where the set bit lies that has ``rank`` set bits below it, for each 64-bit word."""
    ones = np.bitwise_count(bits.view(np.uint8)).view(np.uint64) * _EACH_BYTE  # in each byte: set bits up to its end
    high = _EACH_BYTE << np.uint64(7)
    passed = ((rank * _EACH_BYTE | high) - ones) & high  # marks the bytes that end before the wanted bit
    shift = np.bitwise_count(passed).astype(np.uint64) << np.uint64(3)
    before = (ones << np.uint64(8)) >> shift & np.uint64(0xFF)
    return shift.astype(np.int64) + _BIT_IN_BYTE[((bits >> shift & np.uint64(0xFF)) << np.uint64(3)) + rank - before]


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bits of each value, end to end in 64-bit words, with one spare word."""
    parts = []
    for begin in range(0, len(values), 1 << 16):  # as many values fill whole words
        bits = (values[begin:begin + (1 << 16), None] >> np.arange(width, dtype=np.uint64)) & _ONE
        parts.append(np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"))
    data = np.concatenate([*parts, np.zeros(16, np.uint8)])
    return data[:len(data) // 8 * 8].view(np.uint64)


class EliasFano:
    """A sorted sequence of numbers below ``universe``.

    The low bits of each number are packed as they are.  The high bits are
    written in unary: number i sets bit high(i) + i + 1.  ``ones`` counts the set
    bits before each word and ``zeros`` the clear ones, so that the i-th number,
    or all numbers with given high bits, are found without decoding others.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, ones: np.ndarray, zeros: np.ndarray, shape: np.ndarray):
        self.low, self.high, self.ones, self.zeros, self.shape = low, high, ones, zeros, shape
        self.length, self.width = map(int, shape)

    def arrays(self) -> list[np.ndarray]:
        """What the constructor takes."""
        return [self.low, self.high, self.ones, self.zeros, self.shape]

    @classmethod
    def build(cls, values: np.ndarray, universe: int) -> EliasFano:
        values = values.astype(np.uint64)
        width = max(0, (universe // max(1, len(values))).bit_length() - 1)
        place = (values >> np.uint64(width)).astype(np.int64) + np.arange(1, len(values) + 1)
        bits = np.zeros(((universe >> width) + len(values)) // 64 * 64 + 192, dtype=bool)
        bits[place] = True
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        ones = np.zeros(len(high) + 1, dtype=np.int64)
        np.cumsum(np.bitwise_count(high), out=ones[1:])
        zeros = np.arange(len(ones)) * 64 - ones
        return cls(_pack(values, width), high, ones, zeros, np.array([len(values), width]))

    def _lows(self, at: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(at), dtype=np.uint64)
        bit = at * self.width
        word, shift = bit >> 6, (bit & 63).astype(np.uint64)
        both = (self.low[word] >> shift) | (self.low[word + 1] << (np.uint64(63) - shift) << _ONE)
        return both & ((_ONE << np.uint64(self.width)) - _ONE)

    def _select(self, rank: np.ndarray, zeros: bool) -> np.ndarray:
        """The place of the set (or clear) bit that has ``rank`` such bits before it."""
        before = self.zeros if zeros else self.ones
        word = np.minimum(np.searchsorted(before, rank, side="right") - 1, len(self.high) - 1)
        bits = ~self.high[word] if zeros else self.high[word]
        return word * 64 + _bit_places(bits, (rank - before[word]).astype(np.uint64))

    def _alike(self, place: np.ndarray, zeros: bool) -> np.ndarray:
        """How many set (or clear) bits follow each other from a place on; 64 if there may be more."""
        word, shift = place >> 6, (place & 63).astype(np.uint64)
        bits = (self.high[word] >> shift) | (self.high[word + 1] << (np.uint64(63) - shift) << _ONE)
        if zeros:
            bits = ~bits
        return np.bitwise_count(bits & ~(bits + _ONE)).astype(np.int64)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The numbers at the given places."""
        high = (self._select(at, zeros=False) - at - 1).astype(np.uint64)
        return (high << np.uint64(self.width)) | self._lows(at)

    def steps(self, at: np.ndarray) -> np.ndarray:
        """By how much the number after each given place is larger."""
        place = self._select(at, zeros=False)
        high = self._alike(place + 1, zeros=True)
        far = np.flatnonzero(high == 64)
        high[far] = self._select(at[far] + 1, zeros=False) - place[far] - 1
        return (high << self.width) + self._lows(at + 1).astype(np.int64) - self._lows(at).astype(np.int64)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The first place of each value, or -1 where the sequence lacks it; fastest for sorted values."""
        out = np.full(len(values), -1)
        if not self.length or not len(values):
            return out
        values = values.astype(np.uint64)
        high = (values >> np.uint64(self.width)).astype(np.int64)
        place = self._select(high, zeros=True)
        size = self._alike(place + 1, zeros=False)
        many = np.flatnonzero(size == 64)
        size[many] = self._select(high[many] + 1, zeros=True) - place[many] - 1
        asked = np.flatnonzero(size)
        begin, size = (place - high)[asked], size[asked]
        wanted = values[asked] & ((_ONE << np.uint64(self.width)) - _ONE)
        open_ = np.flatnonzero(size > 1)
        while len(open_):  # binary search for the first low part that is not smaller, until one place is left
            half = size[open_] // 2
            smaller = self._lows(begin[open_] + half - 1) < wanted[open_]
            begin[open_] += np.where(smaller, half, 0)
            size[open_] = np.where(smaller, size[open_] - half, half)
            open_ = open_[size[open_] > 1]
        there = self._lows(begin) == wanted
        out[asked[there]] = begin[there]
        return out
