"""Removing passages that an earlier document already holds, found by sorting suffixes.

Every window of ``length`` bytes has a key: the smallest hash of the shorter runs in
it.  Equal windows have equal keys, and neighbouring windows mostly share one, so
texts fall into short pieces by key.  Only pieces whose key occurs in several
documents go on.  Where all pieces of a key are the same, their windows are settled.
The other pieces are dealt to groups by key; each group sorts the suffixes of its
distinct pieces, and neighbours that agree in their first ``length`` bytes are the
repeated windows.  Their first document then decides what others lose.
"""

from __future__ import annotations

from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtally.llm.key_filter import KeyFilter, passes, write_key_filter
from rowtally.llm.suffix_order import suffix_order
from rowtally.llm.words import in_slices, mix64, text_bytes
from rowtally.session import new_work_dir, persist_table

# Bytes of text cut into pieces at once, and bytes whose keys (or keys whose pieces) one group compares.
SLICE, BYTES_PER_GROUP, KEYS_PER_GROUP = 2 << 20, 48 << 20, 12_000
# Keys or pieces that a task gathers before it deals them to groups.
GATHERED = 1 << 19
# Distinct pieces of one key beyond which each of its windows is a piece of its own, so that no group gathers them all.
COMMON = 5000
# Most windows of a piece; only periodic texts have longer runs of one key.
_MOST = 256
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTES = mix64(np.arange(1, 257, dtype=np.uint64))
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse."""
    if not _POWERS or len(_POWERS[0][0]) < size:
        factors = np.full((2, size), _BASE, dtype=np.uint64)
        factors[1] = pow(_BASE, -1, 1 << 64)
        factors[:, 0] = 1
        _POWERS[0] = np.cumprod(factors[0]), np.cumprod(factors[1])
    return _POWERS[0]


class Pieces:
    """Runs of windows with one key in some texts: ``key``, ``row``, first window and number of windows."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray, length: int):
        self.length, self.values, self.starts = length, values, offsets
        powers, inverse = _powers(len(values) + 1)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[values] * powers[:len(values)])])
        self._inverse = inverse
        windows = max(0, len(values) - length + 1)
        run = (length + 1) // 2 - 1 if length > 3 else 1
        least = self._sums[run:] - self._sums[:-run]
        least *= inverse[:len(least)]
        # The upper bits of the product are mixed well enough to order the runs.
        least ^= least >> np.uint64(32)
        least *= np.uint64(_BASE)
        span, wanted = 1, length - run + 1
        while 2 * span <= wanted:
            least = np.minimum(least[:-span], least[span:], out=least[:-span])
            span *= 2
        if windows and span < wanted:
            least = np.minimum(least[:windows], least[wanted - span:wanted - span + windows])
        least = least[:windows]
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        whole = row[:windows] == row[length - 1:length - 1 + windows]
        new = np.ones(windows, dtype=bool)
        new[1:] = (least[1:] != least[:-1]) | (row[1:windows] != row[:max(0, windows - 1)]) | ~whole[:-1]
        first = np.flatnonzero(new & whole)
        count = np.diff(np.flatnonzero(np.append(new | ~whole, True)))[(whole[new | ~whole])]
        if len(count) and count.max() > _MOST:
            parts = -(-count // _MOST)
            part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            first, count = np.repeat(first, parts) + part * _MOST, np.repeat(count, parts)
            count = np.minimum(count - part * _MOST, _MOST)
        self.first, self.count, self.row = first, count, row[first]
        self.key = mix64(least[first] + np.uint64(_BASE)) & ~np.uint64(1)

    def _hashes(self, starts: np.ndarray, size) -> np.ndarray:
        return mix64((self._sums[starts + size] - self._sums[starts]) * self._inverse[starts])

    def select(self, at: np.ndarray) -> None:
        self.first, self.count, self.row, self.key = self.first[at], self.count[at], self.row[at], self.key[at]

    def split(self, at: np.ndarray) -> None:
        """Make each window of the marked pieces a piece with a key of its own."""
        if at.any():
            number = np.where(at, self.count, 1)
            step = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
            at = np.repeat(at, number)
            self.first = np.repeat(self.first, number) + step
            self.count = np.where(at, 1, np.repeat(self.count, number))
            self.row = np.repeat(self.row, number)
            self.key = np.where(at, self._hashes(self.first, self.length), np.repeat(self.key, number)) & ~np.uint64(1)

    def prints(self) -> np.ndarray:
        """A 64-bit hash of each piece's bytes."""
        size = self.count + self.length - 1
        return mix64(self._hashes(self.first, size) + size.astype(np.uint64))

    def texts(self, at: np.ndarray) -> list[bytes]:
        return [self.values[a:b].tobytes() for a, b in zip(self.first[at], (self.first + self.count)[at] + self.length - 1, strict=True)]


def _cut(batches, column: int, length: int):
    """The pieces of all texts, some at a time, with their rows and where the values begin in a long text."""
    for batch in in_slices(batches, column, SLICE):
        values, offsets = text_bytes(batch.column(column))
        if len(values) <= SLICE:
            yield batch, 0, Pieces(values, offsets, length)
            continue
        for at in range(0, max(1, len(values) - length + 1), SLICE):
            part = values[at:at + SLICE + length - 1]
            yield batch, at, Pieces(part, np.array([0, len(part)]), length)


def _planes(numbers: np.ndarray, low: int = 0) -> bytes:
    """Numbers by byte position from byte ``low`` on; the upper bytes of sorted numbers compress to little."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T[low:].tobytes()


def _numbers(planes: list[bytes], low: int = 0) -> np.ndarray:
    parts = [np.frombuffer(x, np.uint8).reshape(8 - low, -1) for x in planes]
    out = np.zeros((sum(p.shape[1] for p in parts), 8), dtype=np.uint8)
    out[:, low:] = np.concatenate(parts, axis=1).T
    return out.view(np.uint64).ravel()


def _in_parts(slices, low: int = 0):
    """One row per part, which holds the part's share of each column as bytes.

    ``slices`` are tables of numbers with a column ``part``.  They are gathered
    first: with many parts, rows of single slices would hold next to nothing.
    """
    held, size = [], 0
    for columns in chain(slices, [None]):
        if columns is not None:
            held.append(columns)
            size += len(columns["part"])
        if size >= GATHERED or (columns is None and size):
            whole = {name: np.concatenate([c[name] for c in held]) for name in held[0]}
            part = whole.pop("part")
            order = np.argsort(part, kind="stable")
            begins = np.flatnonzero(np.diff(part[order], prepend=-1))
            ends = np.append(begins[1:], len(order))
            shares = {name: [_planes(values[a:b], low) for a, b in zip(begins, ends, strict=True)]
                      for name, values in ((name, values[order]) for name, values in whole.items())}
            yield pa.RecordBatch.from_pydict({"part": part[order[begins]]} | {
                name: pa.array(share, pa.binary()) for name, share in shares.items()})
            held, size = [], 0


def _count_keys(length: int, parts: int):
    """The upper 47 bits of each slice's distinct keys; one bit more says whether several of its documents have the key."""
    def slices(batches):
        for _, _, pieces in _cut(batches, 1, length):
            order = np.lexsort((pieces.row, pieces.key))
            keys, rows = pieces.key[order], pieces.row[order]
            first = np.flatnonzero(_changes(keys))
            several = rows[first] != rows[np.append(first[1:], len(rows)) - 1] if len(first) else np.zeros(0, bool)
            keys = keys[first] >> np.uint64(17)
            yield {"part": (keys % np.uint64(parts)).astype(np.int64),
                   "keys": (keys << np.uint64(17)) | (several.astype(np.uint64) << np.uint64(16))}
    return lambda batches: _in_parts(slices(batches), 2)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row of sorted columns differs from the one before it."""
    out = np.zeros(len(columns[0]), dtype=bool)
    for c in columns:
        out[1:] |= c[1:] != c[:-1]
    out[:1] = True
    return out


def _repeated_keys(rows: pd.DataFrame) -> pd.DataFrame:
    """Keys that occur in several documents, by their upper bits."""
    keys = np.sort(_numbers(rows["keys"], 2)) >> np.uint64(16)
    first = np.flatnonzero(_changes(keys >> np.uint64(1)))
    several = (np.diff(first, append=len(keys)) > 1) | ((keys[first] & np.uint64(1)) == 1)
    return pd.DataFrame({"key": (keys[first][several] >> np.uint64(1) << np.uint64(17)).view(np.int64)})


def _key_pieces(length: int, repeated: KeyFilter, groups: int):
    """The distinct pieces of each slice's repeated keys, by hash, with their first document."""
    def slices(batches):
        for batch, _, pieces in _cut(batches, 1, length):
            pieces.select(passes(repeated, pieces.key))
            docs, prints = batch.column(0).to_numpy()[pieces.row], pieces.prints()
            order = np.lexsort((docs, prints, pieces.key))
            order = order[_changes(pieces.key[order], prints[order])]
            keys = pieces.key[order]
            yield {"part": (keys // np.uint64(2) % np.uint64(groups)).astype(np.int64), "keys": keys, "prints": prints[order],
                   "docs": docs[order]}
    return lambda batches: _in_parts(slices(batches))


def _settled_keys(rows: pd.DataFrame) -> pd.DataFrame:
    """Each key with its number of distinct pieces and, if there is one, that piece and its first document."""
    keys, prints, docs = (_numbers(rows[c]) for c in ("keys", "prints", "docs"))
    docs = docs.view(np.int64)
    order = np.lexsort((docs, prints, keys))
    order = order[_changes(keys[order], prints[order])]
    first = np.flatnonzero(_changes(keys[order]))
    at = order[first]
    return pd.DataFrame({"key": keys[at].view(np.int64), "print": prints[at].view(np.int64), "first_doc": docs[at],
                         "pieces": np.diff(first, append=len(order))})


class Known(NamedTuple):
    """Which keys occur in several documents, have different pieces, and have very many of them."""

    repeated: KeyFilter
    mixed: KeyFilter
    common: KeyFilter


def _distinct_pieces(length: int, known: Known, groups: int):
    """The bytes of each task's distinct pieces whose keys have others too; again only for a smaller document."""
    def run(batches):
        sent, sent_docs = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch, _, pieces in _cut(batches, 1, length):
            pieces.select(passes(known.repeated, pieces.key))
            pieces.select(passes(known.mixed, pieces.key))
            pieces.split(passes(known.common, pieces.key))
            docs, prints = batch.column(0).to_numpy()[pieces.row], pieces.prints()
            order = np.lexsort((docs, prints))
            at = order[_changes(prints[order])]
            place = np.searchsorted(sent, prints[at])
            there = np.append(sent, np.uint64(0))[place] == prints[at]
            there &= place < len(sent)
            less = there & (np.append(sent_docs, 0)[place] > docs[at])
            sent_docs[place[less]] = docs[at[less]]
            new = at[~there]
            sent, sent_docs = np.insert(sent, place[~there], prints[new]), np.insert(sent_docs, place[~there], docs[new])
            at = at[~there | less]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array((pieces.key[at] // np.uint64(2) % np.uint64(groups)).astype(np.int64)), "print": prints[at].view(np.int64),
                "piece": pa.array(pieces.texts(at), pa.binary()), "first_doc": docs[at]})
    return run


def _first_documents(length: int):
    """Sort the suffixes of a group's pieces and give each window the first document that has it."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["print", "first_doc"]).drop_duplicates("print")
        text = np.frombuffer(b"".join(rows["piece"]), np.uint8)
        sizes = rows["piece"].str.len().to_numpy()
        ends = np.cumsum(sizes)
        piece = np.repeat(np.arange(len(sizes)), sizes)
        whole = np.arange(len(text)) + length <= ends[piece]
        letters = np.cumsum(np.bincount(text, minlength=256) > 0)  # few different symbols sort faster
        order = suffix_order(letters[text], length)
        order = order[whole[order]]
        same = np.ones(len(order) - 1, dtype=bool)
        for k in range(length):
            letter = text[order + k]
            same &= letter[1:] == letter[:-1]
        group = np.flatnonzero(np.append(True, ~same))
        docs = rows["first_doc"].to_numpy()[piece[order]]
        firsts = np.zeros(len(text), dtype=np.int64)
        firsts[order] = np.repeat(np.minimum.reduceat(docs, group), np.diff(group, append=len(order)))
        # One value stands for a piece whose windows all have the same first document.
        begins, counts = ends - sizes, sizes - length + 1
        windows = firsts[whole]
        at = np.cumsum(counts) - counts
        equal = np.minimum.reduceat(windows, at) == np.maximum.reduceat(windows, at)
        lists = [firsts[a:a + n] for a, n in zip(begins.tolist(), np.where(equal, 1, counts).tolist(), strict=True)]
        return pd.DataFrame({"print": rows["print"], "firsts": lists})
    return run


def _places(length: int, known: Known):
    """Where the pieces of repeated keys lie in the texts."""
    def run(batches):
        for batch, begin, pieces in _cut(batches, 1, length):
            pieces.select(passes(known.repeated, pieces.key))
            pieces.split(passes(known.mixed, pieces.key) & passes(known.common, pieces.key))
            row = pa.array(pieces.row)
            yield pa.RecordBatch.from_pydict({
                "print": pieces.prints().view(np.int64), "doc": batch.column(0).take(row), "copy": batch.column(2).take(row),
                "place": pieces.first - pieces.starts[pieces.row] + begin, "windows": pieces.count.astype(np.int32)})
    return run


def _remove(length: int):
    """Cut the repeated windows out of each text."""
    def run(batches):
        for batch in in_slices(batches, 1, SLICE):
            values, offsets = text_bytes(batch.column(1))
            row = np.repeat(np.arange(batch.num_rows), pc.fill_null(batch.column(2).value_lengths(), 0))
            place, windows, firsts = batch.column(2).flatten().flatten()
            place = offsets[row] + place.to_numpy()
            sizes = firsts.value_lengths().to_numpy()
            first = firsts.flatten().to_numpy()
            # A list of one stands for all windows of its piece; else each window has its own.
            piece = np.repeat(np.arange(len(sizes)), sizes)
            begin = place[piece] + np.arange(len(first)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            end = begin + np.where(sizes == 1, windows.to_numpy(), 1)[piece] + length - 1
            gone = first < pc.fill_null(batch.column(0), 0).to_numpy()[row[piece]]
            covers = np.bincount(begin[gone], minlength=len(values) + 1) - np.bincount(end[gone], minlength=len(values) + 1)
            gone = np.cumsum(covers[:-1]) > 0
            edge = np.zeros(len(values) + 1, dtype=bool)
            edge[offsets] = True
            edge[1:-1] |= gone[1:] != gone[:-1]
            begins, ends = np.flatnonzero(gone & edge[:-1]), np.flatnonzero(gone & edge[1:]) + 1
            text = np.searchsorted(offsets, begins, side="right") - 1
            spans = pa.StructArray.from_arrays([pa.array(begins - offsets[text]), pa.array(ends - offsets[text])], ["begin", "end"])
            stay = np.cumsum(np.append(False, ~gone), dtype=np.int64)[offsets]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.diff(offsets)),
                pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(stay), pa.py_buffer(values[~gone])])
                .cast(pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)), spans)],
                schema=_RESULT)
    return run


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()),
                     ("spans", pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))])


def remove_repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Texts are UTF-8 bytes; strings are judged on the input and never cross
    documents.  Returns one row per input row: ``doc_id``, ``n_bytes``, ``kept``
    (the remaining bytes) and ``spans`` (maximal removed runs, ``begin`` to
    ``end``).  Null texts are empty.  Rows that share an id do not remove each
    other; rows without one lose nothing and remove nothing.  Other columns are
    ignored.  Very long texts are cut up in parts; only the last step holds one
    whole.  Pieces are matched with their places by 64-bit hashes.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "repeated-passages")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    texts = texts.withColumn("copy", F.hash("text"))
    known = texts.where("doc IS NOT NULL")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    keys = persist_table(known.mapInArrow(_count_keys(length, 1 + size // BYTES_PER_GROUP), "part long, keys binary")
                         .groupBy("part").applyInPandas(_repeated_keys, "key long"), f"{folder}/keys")
    repeated = write_key_filter(keys, f"{folder}/repeated")
    groups = 1 + keys.count() // KEYS_PER_GROUP
    settled = persist_table(
        known.mapInArrow(_key_pieces(length, repeated, groups), "part long, keys binary, prints binary, docs binary")
        .groupBy("part").applyInPandas(_settled_keys, "key long, print long, first_doc long, pieces long"), f"{folder}/settled")
    lists = Known(repeated, write_key_filter(settled.where("pieces > 1").select("key"), f"{folder}/mixed"),
                  write_key_filter(settled.where(F.col("pieces") > COMMON).select("key"), f"{folder}/common"))
    pieces = known.mapInArrow(_distinct_pieces(length, lists, groups), "part long, print long, piece binary, first_doc long")
    firsts = (pieces.groupBy("part").applyInPandas(_first_documents(length), "print long, firsts array<long>")
              .unionByName(settled.where("pieces = 1").select("print", F.array("first_doc").alias("firsts"))))
    places = known.mapInArrow(_places(length, lists), "print long, doc long, copy int, place long, windows int")
    found = (places.join(firsts, "print").where(F.array_min("firsts") < F.col("doc"))
             .groupBy("doc", "copy").agg(F.collect_set(F.struct("place", "windows", "firsts")).alias("found")))
    return (texts.join(found, ["doc", "copy"], "left").select("doc", "text", "found")
            .mapInArrow(_remove(length), "doc_id long, n_bytes long, kept binary, spans array<struct<begin:long,end:long>>"))
