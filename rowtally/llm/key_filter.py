"""A set of 64-bit keys as a bitmap in shared files, to leave out most of what cannot matter before it is moved.

A key that was added always tests true; another does so rarely (about one in
``BITS_PER_KEY``).  Callers confirm what passes, so results never depend on it.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtally.llm.token_files import mapped_numbers, write_numbers

BITS_PER_KEY = 16
# Bits of one file, and the most of all files together (4 GB): beyond that more keys pass, and nothing else changes.
_FILE_BITS, _MOST_BITS = 1 << 23, 1 << 35


class KeyFilter(NamedTuple):
    """Where a bitmap lies and how many bits it has (a power of two)."""

    folder: str
    bits: int


def _place(keys: np.ndarray, bits: int) -> np.ndarray:
    return keys.view(np.uint64) >> np.uint64(64 - (bits.bit_length() - 1))


def write_key_filter(keys: DataFrame, folder: str) -> KeyFilter:
    """Write the bitmap of a table with one column ``key``, whose values must be well-mixed hashes."""
    wanted = min(max(BITS_PER_KEY * keys.count(), 1 << 16), _MOST_BITS)
    bits = 1 << (wanted - 1).bit_length()
    shift = 64 - (bits.bit_length() - 1)

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        places = rows["place"].to_numpy()
        number = int(places[0]) // _FILE_BITS
        marks = np.zeros(min(bits, _FILE_BITS), dtype=np.uint8)
        marks[places % _FILE_BITS] = 1
        write_numbers(folder, f"bits-{number}", np.packbits(marks))
        return pd.DataFrame({"file": [number]})

    places = keys.select(F.shiftrightunsigned("key", shift).alias("place")).distinct()
    places.groupBy(F.floor(F.col("place") / _FILE_BITS)).applyInPandas(write, "file long").collect()
    return KeyFilter(folder, bits)


@lru_cache(maxsize=8192)
def _file(folder: str, number: int) -> np.ndarray | None:
    try:
        return mapped_numbers(folder, f"bits-{number}", np.uint8)
    except FileNotFoundError:
        return None


def passes(known: KeyFilter, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the set."""
    places = _place(keys, known.bits).astype(np.int64)
    out = np.zeros(len(keys), dtype=bool)
    files = places // _FILE_BITS
    for number in np.unique(files).tolist():
        marks = _file(known.folder, number)
        if marks is not None and len(marks):
            at = slice(None) if known.bits <= _FILE_BITS else np.flatnonzero(files == number)
            place = places[at] % _FILE_BITS
            out[at] = (marks[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1
    return out
