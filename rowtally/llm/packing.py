"""Packing tokenised documents into training sequences by minimum bin slack.

Each task tokenises its documents, cuts whole sequences off long ones, and
keeps the rests in a small pool.  For each sequence a subset-sum table over the
pool's lengths, held as one bitset, finds the lengths that come closest to the
capacity.  Nothing is shuffled, and a task holds no more than its pool.
"""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtally.llm.tokenize import word_tokenizer
from rowtally.llm.words import in_slices

# Rests that wait for company; their triples alone have a thousand times as many sums as a sequence has lengths.
POOL = 256

_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


class Piece(NamedTuple):
    """A run of a document's ids."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[:at]), self._replace(ids=self.ids[at:], start=self.start + at))


def closest_lengths(counts: dict[int, int], room: int) -> list[int]:
    """The multiset of available lengths whose sum is nearest to ``room`` without passing it.

    Bit s of ``reach`` says that some subset sums to s.  The table before each
    length is kept, so the chosen multiset can be read backwards from the best sum.
    """
    reach, within, steps = 1, (2 << room) - 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            steps.append((length, reach))
            reach |= (reach << length) & within
            if reach >> room:
                break
        if reach >> room:
            break
    left, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen.append(length)
            left -= length
    return chosen


class Packer:
    """Fills sequences of ``capacity`` ids from a pool of pieces."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.next_sequence = first_sequence
        self.pool: dict[int, list[Piece]] = defaultdict(list)
        self.waiting = 0
        self.rows: list[tuple] = []

    def _emit(self, pieces: list[Piece]) -> None:
        offset = 0
        for p in pieces:
            self.rows.append((p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, self.next_sequence, offset))
            offset += len(p.ids)
        self.next_sequence += 1

    def _wait(self, piece: Piece) -> None:
        if len(piece.ids):
            self.pool[len(piece.ids)].append(piece)
            self.waiting += 1

    def _take(self, length: int) -> Piece:
        pieces = self.pool[length]
        piece = pieces.pop()
        if not pieces:
            del self.pool[length]
        self.waiting -= 1
        return piece

    def add(self, piece: Piece) -> None:
        while len(piece.ids) >= self.capacity:
            whole, piece = piece.cut(self.capacity)
            self._emit([whole])
        self._wait(piece)
        if self.waiting > 2 * POOL:
            self.fill(POOL)

    def fill(self, keep: int = 0) -> None:
        """Make sequences until at most ``keep`` pieces wait; a gap that no subset closes is closed by a cut."""
        while self.waiting > keep:
            first = self._take(max(self.pool))
            chosen = [first]
            counts = {length: len(pieces) for length, pieces in self.pool.items()}
            chosen += [self._take(x) for x in closest_lengths(counts, self.capacity - len(first.ids))]
            gap = self.capacity - sum(len(p.ids) for p in chosen)
            if gap and self.waiting:
                part, rest = self._take(max(self.pool)).cut(gap)
                chosen.append(part)
                self._wait(rest)
            elif gap:
                self._emit_powers(chosen)
                continue
            self._emit(chosen)

    def _emit_powers(self, pieces: list[Piece]) -> None:
        """The last ids of a task, too few for a sequence: one sequence for each power of two in their number."""
        left = sum(len(p.ids) for p in pieces)
        while left:
            size = 1 << left.bit_length() - 1
            left -= size
            chosen = []
            while size:
                part, rest = pieces.pop(0).cut(size)
                chosen.append(part)
                size -= len(part.ids)
                if len(rest.ids):
                    pieces.insert(0, rest)
            self._emit(chosen)

    def drain(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = zip(*rows, strict=True) if rows else [[]] * len(_PIECES)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECES, strict=True)],
                                          schema=_PIECES)


def pack_documents(docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise every text, close it with ``end_id``, and pack all ids into sequences of ``capacity``.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    the piece), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` (unique, with gaps between tasks) and
    ``offset`` in the sequence.  Every id of every document lies in one piece.
    Sequences are full; only the last ids of a task may form shorter ones, each
    as long as a power of two, so nothing needs padding.  Null and empty texts
    are a lone ``end_id``; repeated rows are packed as often as they occur.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def run(batches):
        tokenizer = word_tokenizer(definition.value)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in in_slices(batches, 1):
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1)), strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)
                packer.add(Piece(doc_id, 0, ids, len(ids)))
            yield packer.drain()
        packer.fill()
        yield packer.drain()

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
                        "offset long"))
