"""Finding benchmark items in documents under a bounded number of edits, without missing any.

If an item occurs with at most E edits and is cut into parts, some part has at
most its share of them.  This is used three times: an item is cut into segments
of at most 64 characters, a segment into pieces that one of which has at most
one edit, and a piece into halves, one of which is intact.  Intact halves are looked
up, then the other half, the segment and the whole item are compared in turn, so
every step only drops what cannot be a match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtally.llm.words import in_slices, text_bytes

# Items with fewer words are no passage, unless they have so many characters; they turn up by chance.
MIN_WORDS, MIN_CHARS = 5, 40
# Edits allowed per 100 characters of an item.
MAX_EDITS = 15
# Characters of benchmark text compared in one pass over the documents; a larger benchmark takes more passes.
BLOCK_CHARS = 1_000_000

# Characters of a segment: one bit each in a machine word.
_SEGMENT = 64
# Characters looked up at most, and compared beside them at most.
_HALF = 6
_SLOT_BITS = 20
# Codes before and after all texts, so that comparisons may run over their ends.
_MARGIN = 128
# Places in the texts looked up at once, and segments compared at once; this bounds memory where a text repeats itself.
_PLACES, _AT_ONCE = 1 << 17, 1 << 15
# Where no blanks divide words, two characters of Chinese or Japanese, and five of Thai, Lao, Burmese or Khmer, count as one.
_HAN, _THAI = "\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff", "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
_WORD = re.compile(f"[{_HAN}]{{1,2}}|[{_THAI}]{{1,5}}|[^ {_HAN}{_THAI}]+")
_FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()),
                    ("edits", pa.int64())])


def allowed_edits(chars: int) -> int:
    """The most edits with which an item of so many characters still counts as found."""
    return chars * MAX_EDITS // 100


def is_passage(item: str) -> bool:
    """Whether an item, with single blanks, is too long to turn up by chance."""
    return len(item) >= MIN_CHARS or len(_WORD.findall(item)) >= MIN_WORDS


class Cut(NamedTuple):
    """How an item is cut: equal segments, the edits one of them has at most, and equal pieces of a segment."""

    segments: int
    edits: int
    pieces: int
    piece_chars: int


def best_cut(chars: int) -> Cut:
    """The cut with the longest pieces such that some piece of some segment has at most one edit."""
    cuts = []
    for segments in range(-(-chars // _SEGMENT), max(-(-chars // _SEGMENT), chars // 13) + 1):
        edits = allowed_edits(chars) // segments
        pieces = edits // 2 + 1
        cuts.append(Cut(segments, edits, pieces, chars // segments // pieces))
    return max(cuts, key=lambda c: (min(c.piece_chars, 2 * _HALF), -c.segments))


def _search(item: str | bytes, text: str | bytes) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into some part of ``text``, and where the first such part ends."""
    at = text.find(item)
    if at >= 0:
        return 0, at + len(item)
    masks: dict[int | str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score = full, 0, len(item)
    best, end = score, 0
    for i, c in enumerate(text, 1):
        match = masks.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        score += bool(right & top) - bool(left & top)
        if score < best:
            best, end = score, i
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(diagonal | right) & full, right & diagonal
    return best, end


def edit_distance_within(item: str | bytes, text: str | bytes) -> int:
    """The fewest edits that turn ``item`` into some part of ``text`` (bit-parallel, exact)."""
    return _search(item, text)[0]


class Text(NamedTuple):
    """A batch of texts as characters with single blanks for white space, and as one-byte codes of them.

    Equal characters have equal codes; the codes have a margin on both sides.
    """

    chars: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Text:
        values, _ = text_bytes(column)
        chars = np.frombuffer(values.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
        firsts = np.concatenate([[0], np.cumsum(pc.utf8_length(column).fill_null(0).to_numpy(zero_copy_only=False))])
        blank = (chars == 32) | (chars - np.uint32(9) < 5)
        after_blank = np.ones(len(chars) + 1, dtype=bool)
        after_blank[1:] = blank
        after_blank[firsts] = True
        keep = ~(blank & after_blank[:-1])
        kept = np.concatenate([[0], np.cumsum(keep)])
        chars = np.where(blank, np.uint32(32), chars)[keep]
        codes = np.zeros(len(chars) + 2 * _MARGIN, dtype=np.uint8)
        codes[_MARGIN:_MARGIN + len(chars)] = chars + (chars >> np.uint32(8)) * np.uint32(31)
        firsts = kept[firsts]
        ends = firsts[1:].copy()
        ends[ends > firsts[:-1]] -= chars[ends[ends > firsts[:-1]] - 1] == 32
        return cls(chars, firsts, ends, codes)

    def part(self, first: int, last: int) -> str:
        return self.chars[first:last].tobytes().decode("utf-32-le")


def _eights(codes: np.ndarray) -> np.ndarray:
    """The eight codes from each place on as one number, the first in the lowest byte."""
    return np.ndarray(len(codes) - 7, dtype="<u8", buffer=codes, strides=(1,))


def _low(chars: np.ndarray | int) -> np.ndarray:
    """A mask of the lowest ``chars`` bytes (fewer than eight)."""
    return (np.uint64(1) << np.asarray(8 * chars, dtype=np.uint64)) - np.uint64(1)


def _slots(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)).astype(np.int32)


def within_one_edit(wanted: np.ndarray, chars: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Whether ``wanted`` (so many bytes, six at most) may begin ``seen`` (eight bytes) with one edit at most."""
    mask = _low(chars)
    differ = (wanted ^ seen) & mask
    equal = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) >> 3  # bytes before the first edit
    found = differ == 0
    for shifted in (seen, seen << np.uint64(8), seen >> np.uint64(8)):
        rest = ((wanted ^ shifted) & mask) >> (np.minimum(equal + 1, 7).astype(np.uint64) * np.uint64(8))
        found |= rest == 0
    return found


class Seeds(NamedTuple):
    """Halves of pieces with one length, grouped by slot: slot s has the entries from ``begins[s]`` to ``begins[s + 1]``."""

    chars: int
    begins: np.ndarray
    segment: np.ndarray
    place: np.ndarray
    beside: np.ndarray
    beside_chars: np.ndarray
    ahead: np.ndarray

    @classmethod
    def of(cls, chars: int, entries: list[tuple]) -> Seeds:
        grams, segment, place, beside, beside_chars, ahead = (np.array(c) for c in zip(*entries, strict=True))
        slots = _slots(grams.astype(np.uint64))
        order = np.argsort(slots, kind="stable")
        begins = np.searchsorted(slots[order], np.arange((1 << _SLOT_BITS) + 1)).astype(np.int32)
        return cls(chars, begins, segment[order], place[order], beside.astype(np.uint64)[order], beside_chars[order],
                   ahead[order])

    def hits(self, codes: np.ndarray) -> np.ndarray:
        """Distinct (segment, where in ``codes`` it would begin), for each half found beside one that fits."""
        eights, occupied = _eights(codes), self.begins[1:] > self.begins[:-1]
        found = [np.zeros((0, 2), dtype=np.int64)]
        for first in range(_MARGIN, len(codes) - _MARGIN, _PLACES):
            slots = _slots(eights[first:min(first + _PLACES, len(codes) - _MARGIN)] & _low(self.chars))
            used = np.flatnonzero(occupied[slots])
            low = self.begins[slots[used]]
            count = self.begins[slots[used] + 1] - low
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            at = np.repeat(used + first, count)
            ahead = self.ahead[entry]
            seen = eights[np.where(ahead, at + self.chars, at - 8)]
            seen = np.where(ahead, seen, seen.byteswap())
            fits = within_one_edit(self.beside[entry], self.beside_chars[entry], seen)
            entry, at = entry[fits], at[fits]
            found.append(np.unique(np.stack([self.segment[entry], at - self.place[entry]], axis=1), axis=0))
        return np.concatenate(found)


class ItemIndex:
    """The segments of a block of benchmark items."""

    def __init__(self, ids: list[int], texts: pa.Array, short_items: bool = False):
        self.ids = ids
        text = Text.of(texts)
        self.passages = [text.part(a, b) for a, b in zip(text.firsts[:-1], text.ends, strict=True)]
        owners, offsets, lengths, edits, seeds = [], [], [], [], {}
        for i, passage in enumerate(self.passages):
            if not (is_passage(passage) or (short_items and passage.strip())):
                continue
            cut = best_cut(len(passage))
            first = int(text.firsts[i]) + _MARGIN
            bounds = [len(passage) * k // cut.segments for k in range(cut.segments + 1)]
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                for k in range(cut.pieces):
                    self._add_halves(seeds, text.codes, len(owners), first + a, k * cut.piece_chars, cut.piece_chars)
                owners.append(i)
                offsets.append(a)
                lengths.append(b - a)
                edits.append(cut.edits)
        self.owners, self.offsets, self.lengths, self.edits = (np.array(c, dtype=np.int64)
                                                               for c in (owners, offsets, lengths, edits))
        self.seeds = [Seeds.of(chars, entries) for chars, entries in sorted(seeds.items())]
        self.masks = np.zeros((len(owners), 256), dtype=np.uint64)
        for s, (i, offset, length) in enumerate(zip(owners, offsets, lengths, strict=True)):
            first = int(text.firsts[i]) + _MARGIN + offset
            np.bitwise_or.at(self.masks[s], text.codes[first:first + length],
                             np.uint64(1) << np.arange(length, dtype=np.uint64))

    @staticmethod
    def _add_halves(seeds: dict[int, list], codes: np.ndarray, segment: int, first: int, place: int, chars: int) -> None:
        piece = codes[first + place:first + place + chars].tobytes()
        half = min(_HALF, chars // 2)
        beside = min(_HALF, chars - half)
        entries = seeds.setdefault(half, [])
        entries.append((int.from_bytes(piece[:half], "little"), segment, place,
                        int.from_bytes(piece[half:half + beside], "little"), beside, True))
        entries.append((int.from_bytes(piece[-half:], "little"), segment, place + chars - half,
                        int.from_bytes(piece[-half - beside:-half], "big"), beside, False))

    def _segment_fits(self, segments: np.ndarray, begins: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Whether each segment occurs about where it would begin, with at most its share of edits."""
        one, masks = np.uint64(1), self.masks.ravel()
        slack, length = self.edits[segments], self.lengths[segments]
        rows, at, last = segments * 256, begins - slack, len(codes) - 1
        top = (length - 1).astype(np.uint64)
        up, down = np.full(len(segments), ~np.uint64(0)), np.zeros(len(segments), dtype=np.uint64)
        score = length.copy()
        best = score.copy()
        for step in range(int((length + 2 * slack).max(initial=0))):
            match = masks[rows + codes[np.clip(at + step, 0, last)]]
            diagonal = (((match & up) + up) ^ up) | match | down
            right, left = down | ~(diagonal | up), up & diagonal
            score += ((right >> top) & one).astype(np.int64) - ((left >> top) & one).astype(np.int64)
            np.minimum(best, score, out=best)
            right, left = right << one, left << one
            up, down = left | ~(diagonal | right), right & diagonal
        return best <= slack

    def candidates(self, text: Text) -> np.ndarray:
        """Distinct (text, item, place in all characters where the item would begin) of segments that occur."""
        found = [np.zeros((0, 3), dtype=np.int64)]
        for seeds in self.seeds:
            hits = seeds.hits(text.codes)
            for first in range(0, len(hits), _AT_ONCE):
                segments, begins = hits[first:first + _AT_ONCE].T
                fits = self._segment_fits(segments, begins, text.codes)
                segments, begins = segments[fits], begins[fits] - _MARGIN
                inside = np.clip(begins + self.lengths[segments] // 2, 0, len(text.chars) - 1)
                owner = np.searchsorted(text.firsts, inside, side="right") - 1
                found.append(np.stack([owner, self.owners[segments], begins - self.offsets[segments]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def matches(self, text: Text) -> Iterator[tuple[int, int, int, int]]:
        """Verified (text, item, first word in the text, edits): the first passage of each item in each text."""
        spans: list[list[int]] = []
        for row, item, begin in self.candidates(text).tolist():
            length = len(self.passages[item])
            slack = allowed_edits(length)
            low = max(int(text.firsts[row]), begin - slack)
            high = min(int(text.ends[row]), begin + length + slack)
            if spans and spans[-1][:2] == [row, item] and low <= spans[-1][3]:
                spans[-1][3] = max(high, spans[-1][3])
            else:
                spans.append([row, item, low, high])
        done = None
        for row, item, low, high in spans:
            if (row, item) == done:
                continue
            passage, part = self.passages[item], text.part(low, high)
            edits, end = _search(passage, part)
            if edits <= allowed_edits(len(passage)):
                done = (row, item)
                begin = low + end - _search(passage[::-1], part[:end][::-1])[1]
                yield row, item, int(np.count_nonzero(text.chars[text.firsts[row]:begin + 1] == 32)), edits


def benchmark_matches(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text", short_items: bool = False) -> DataFrame:
    """Find the documents that contain a benchmark item, up to 15 % edited characters.

    Every such document is found, wherever the edits are.  Returns one row per
    document and item found: ``doc_id``, ``item_id``, ``first_word`` (where the
    passage begins) and ``edits``.  Letter case and the kind and amount of white
    space do not count.  Clean documents have no row; nor do null or empty texts, and, unless ``short_items`` is
    set, items of fewer than five words and 40 characters, which turn up by chance.  Words are estimated from characters in scripts without blanks.
    The benchmark is compared in blocks of bounded size, each in one pass over
    the documents, so neither side is shuffled.
    """
    spark = docs.sparkSession
    items = (items.select(F.col(item_id_col).cast("long").alias("id"), F.lower(item_text_col).alias("text"))
             .where("text IS NOT NULL").distinct())
    blocks = 1 + int(items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]) // BLOCK_CHARS
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.lower(text_col).alias("text"))

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        index = spark.sparkContext.broadcast(ItemIndex([r.id for r in rows], pa.array([r.text for r in rows], pa.string()), short_items))

        def run(batches):
            for batch in in_slices(batches, 1):
                found = list(index.value.matches(Text.of(batch.column(1))))
                rows, which, first, edits = (list(c) for c in zip(*found, strict=True)) if found else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())),
                     pa.array([index.value.ids[i] for i in which], pa.int64()), pa.array(first, pa.int64()),
                     pa.array(edits, pa.int64())], schema=_FOUND)

        return texts.mapInArrow(run, "doc_id long, item_id long, first_word long, edits long")

    return reduce(DataFrame.unionByName, [search(b) for b in range(blocks)])
