"""Exact token ids of whole texts, remembered by word.

Byte-level and word-end vocabularies split a text at white space before they
merge anything, so the ids of a text are those of its words, joined.  Words
repeat a lot, and a worker gives each to the tokenizer only once.  They are
cut, hashed and looked up as arrays; no Python object is made for a known word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rowtally.llm.words import EXACT, WITHOUT_SEPARATORS, hash_words, text_bytes, word_bounds

# Words remembered, by 64-bit hashes; about 30 bytes each.
REMEMBERED = 2_000_000
# Words joined into one text for the tokenizer.
_TOGETHER = 500
# White space other than the six ASCII kinds, and control characters near it: such texts are encoded whole.
_UNUSUAL = "[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


class WordTokenizer:
    """Encodes texts as unsigned 32-bit ids, equal to those of ``Tokenizer.encode`` without special tokens."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        tokens = [self._tokenizer.id_to_token(i) or "" for i in range(self.size)]
        # A token has one character for each byte of text it covers, and maybe a mark for the end of a word.
        self._covers = np.array([len(t.removesuffix("</w>")) for t in tokens])
        # Vocabularies with word ends drop white space; in the others it belongs to the word after it.
        self._blanks = self._plain("a b").tolist() != [*self._plain("a"), *self._plain("b")]
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, dtype=np.uint64)
        self._begins = np.zeros(0, dtype=np.int64)
        self._sizes = np.zeros(0, dtype=np.int64)
        self._ids = np.zeros(0, dtype="<u4")

    def _plain(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _units(self, values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of the parts that are encoded by themselves, and each text's first part."""
        starts, ends, firsts = word_bounds(values, offsets)
        if not self._blanks:
            return starts, ends, firsts
        # A part runs from the end of a word to the end of the next; a text's bounds are bounds of its parts as well.
        edges = np.unique(offsets)
        at = np.searchsorted(ends, edges)
        absent = np.append(ends, -1)[at] != edges
        bounds = np.insert(ends, at[absent], edges[absent])
        return bounds[:-1], bounds[1:], np.searchsorted(bounds[:-1], offsets)

    def _encode_parts(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode parts, in an order of its own: their places among the parts, their numbers of ids, and the ids.

        Parts that white space begins (or that lose it) are encoded many at a time.
        """
        data = values.tobytes()
        parts = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        if self._blanks:
            blank = WITHOUT_SEPARATORS == 0
            joined = blank[values[starts]] & ~blank[values[ends - 1]]
        else:
            joined = np.ones(len(parts), dtype=bool)
        joins, alone = np.flatnonzero(joined), [np.flatnonzero(~joined)]
        order, sizes, ids = [], [], []
        for i in range(0, len(joins), _TOGETHER):
            group = joins[i:i + _TOGETHER]
            text = (b"" if self._blanks else b" ").join([parts[k] for k in group.tolist()]).decode()
            own = self._plain(text)
            if self._blanks:
                lengths = ends[group] - starts[group]
            else:
                lengths = [len(p.encode()) for p in self._tokenizer.normalizer.normalize_str(text).split()]
            last, covered = np.cumsum(lengths), np.cumsum(self._covers[own])
            cuts = np.searchsorted(covered, last, side="right")
            if len(lengths) == len(group) and np.array_equal(covered[cuts - 1], last):
                order.append(group)
                sizes.append(np.diff(cuts, prepend=0))
                ids.append(own)
            else:  # a part changed its length or holds a special token
                alone.append(group)
        alone = np.concatenate(alone)
        for found in self._tokenizer.encode_batch_fast([parts[k].decode() for k in alone.tolist()], add_special_tokens=False):
            ids.append(np.array(found.ids, dtype="<u4"))
            sizes.append([len(ids[-1])])
        return np.concatenate([*order, alone]), np.concatenate(sizes).astype(np.int64), np.concatenate(ids)

    def _learn(self, hashes: np.ndarray, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Remember the ids of new parts, given with their sorted hashes."""
        order, sizes, ids = self._encode_parts(values, starts, ends)
        begins = len(self._ids) + np.cumsum(sizes) - sizes
        back = np.argsort(order)
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._begins = np.insert(self._begins, at, begins[back])
        self._sizes = np.insert(self._sizes, at, sizes[back])
        self._ids = np.concatenate([self._ids, ids])

    def _missing(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self._hashes, hashes)
        return np.flatnonzero(np.append(self._hashes, np.uint64(0))[at] != hashes) if len(self._hashes) else np.arange(len(hashes))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn; null texts are empty."""
        unusual = pc.match_substring_regex(texts.fill_null(""), _UNUSUAL)
        values, offsets = text_bytes(pc.if_else(unusual, pa.scalar("", texts.type), texts))
        starts, ends, firsts = self._units(values, offsets)
        hashes = hash_words(values, starts, ends, EXACT if self._blanks else WITHOUT_SEPARATORS)
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._hashes) > REMEMBERED:
            self._forget()
        new = self._missing(distinct)
        if len(new):
            self._learn(distinct[new], values, starts[example[new]], ends[example[new]])
        known = np.searchsorted(self._hashes, distinct)[which]
        sizes = self._sizes[known]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        place = np.repeat(self._begins[known] - bounds[:-1], sizes) + np.arange(bounds[-1])
        ids, cuts = self._ids[place], bounds[firsts]
        for i, whole in enumerate(unusual.to_pylist()):
            yield self._plain(texts[i].as_py()) if whole else ids[cuts[i]:cuts[i + 1]]


_LOADED: dict[str, WordTokenizer] = {}


def word_tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer for a definition (the text of its JSON file), loaded once."""
    if definition not in _LOADED:
        _LOADED.clear()
        _LOADED[definition] = WordTokenizer(definition)
    return _LOADED[definition]
