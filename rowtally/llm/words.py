"""Vectorised word hashing of Arrow text columns, shared by the text operators.

A word is a maximal run of bytes other than blank, tab, newline, vertical tab,
form feed and carriage return, with A-Z lower-cased.  Texts stay UTF-8 bytes:
no Python string is made per word.  Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: What bytes count as in hashes: as they are, without separators, and with A-Z lower-cased as well.
EXACT = np.arange(1, 257, dtype=np.uint64)
WITHOUT_SEPARATORS = np.where(_SEPARATOR, np.uint64(0), EXACT)
_LOWER = WITHOUT_SEPARATORS.copy()
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
# Bytes hashed at once; bounds the memory that a very long text takes.
_SLICE_BYTES = 1 << 18
# Bytes of text whose words a task holds at once.
SLICE_TEXT = 2 << 20
_POWERS = np.cumprod(np.full(4096, _BASE, dtype=np.uint64))


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, and where each text begins in them (one more at the end)."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    values = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return values[offsets[0]:offsets[-1]], offsets - offsets[0]


def in_slices(batches: Iterable[pa.RecordBatch], column: int, most: int = SLICE_TEXT) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have at most ``most`` bytes, or one text.

    Word arrays take many times a text's size, so this bounds a task's memory.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column).cast(pa.large_string()).fill_null("")).to_numpy()
        ends = np.cumsum(sizes)
        begin = 0
        while begin < batch.num_rows:
            before = int(ends[begin - 1]) if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def word_bounds(values: np.ndarray, offsets: np.ndarray,
                separator: np.ndarray = _SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's first word (one more at the end).

    ``separator`` tells for each byte whether it lies between words.
    """
    gap = np.ones(len(values) + 1, dtype=bool)
    np.take(separator, values, out=gap[1:])
    edge = gap[:-1].copy()
    inner = offsets[:-1][offsets[:-1] < len(values)]
    edge[inner] = True
    word = ~gap[1:]
    starts = np.flatnonzero(word & edge)
    after = np.ones(len(values), dtype=bool)
    after[:-1] = gap[2:]
    after[inner[inner > 0] - 1] = True
    ends = np.flatnonzero(word & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _LOWER) -> np.ndarray:
    """A 64-bit hash of each word's bytes.

    ``codes`` gives what each byte counts as; by default A-Z are lower-cased.
    Bytes between words must count as 0.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _SLICE_BYTES, side="right")))
        low, begins = int(starts[first]), starts[first:last] - starts[first]
        numbers = codes[values[low:ends[last - 1]]]
        place = np.arange(len(numbers)) - np.repeat(begins, np.diff(begins, append=len(numbers)))
        if len(numbers) > len(_POWERS) and int((ends[first:last] - starts[first:last]).max()) > len(_POWERS):
            powers = np.cumprod(np.full(int(place.max()) + 1, _BASE, dtype=np.uint64))
        else:
            powers = _POWERS
            np.minimum(place, len(_POWERS) - 1, out=place)
        out[first:last] = np.add.reduceat(numbers * powers[place], begins)
        first = last
    return mix64(out)


def column_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts of a column in order, and each text's first word (one more at the end)."""
    values, offsets = text_bytes(column)
    starts, ends, firsts = word_bounds(values, offsets)
    return hash_words(values, starts, ends), firsts


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words make one run of them all, none make nothing."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = len(words) - size + 1
    mixed = np.full(runs, size, dtype=np.uint64)
    for k in range(size):
        mixed = mixed * np.uint64(0xD6E8FEB86659FD93) + words[k:k + runs]
    return mix64(mixed)
