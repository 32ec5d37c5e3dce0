"""Phrases that occur more often than their parts suggest, counted as stripes.

A stripe belongs to a prefix and counts the words that follow it.  Tasks build
the stripes of their texts and merge those of one prefix elementwise.  Merged
stripes give a phrase's extensions, the totals of its parts and the most frequent
phrase around it.  A phrase cannot be more frequent than its parts, so longer
phrases are counted only where both shorter ones were frequent.
"""

from __future__ import annotations

from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtally.llm.key_filter import KeyFilter, passes, write_key_filter
from rowtally.llm.words import hash_words, in_slices, mix64, text_bytes, word_bounds
from rowtally.session import new_work_dir, persist_table

# Bytes of text whose stripes a task merges before it moves them, and words whose stripes one group merges.
COUNTED_TEXT, WORDS_PER_GROUP = 8 << 20, 2_000_000
_NEXT = np.uint64(0xD6E8FEB86659FD93)
_STRIPES = pa.schema([("part", pa.int64()), ("prefixes", pa.binary()), ("sizes", pa.binary()), ("nexts", pa.binary()),
                      ("counts", pa.binary())])

_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_SEPARATOR = _BREAK.copy()
_SEPARATOR[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.where(_SEPARATOR, np.uint64(0), _LOWER.astype(np.uint64) + np.uint64(1))


def _words(batch: pa.RecordBatch):
    """Texts' bytes, word bounds, word keys (which differ between languages) and the piece each word lies in."""
    values, offsets = text_bytes(batch.column(1))
    starts, ends, firsts = word_bounds(values, offsets, _SEPARATOR)
    languages = batch.column(0).dictionary_encode()
    seeds = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little")
                      for x in languages.dictionary.to_pylist()], dtype=np.uint64)
    row = np.repeat(np.arange(batch.num_rows), np.diff(firsts))
    keys = mix64(hash_words(values, starts, ends, _CODES) ^ seeds[languages.indices.to_numpy()[row]]) if len(starts) else starts.view(np.uint64)
    pieces = np.cumsum(_BREAK[values], dtype=np.int64)[starts] + row if len(starts) else starts
    return values, starts, ends, keys, pieces, row


def _count_words(batches):
    for batch in in_slices(batches, 1, COUNTED_TEXT):
        values, starts, ends, keys, _, row = _words(batch)
        keys, at, counts = np.unique(keys, return_index=True, return_counts=True)
        sizes = ends[at] - starts[at]
        places = np.cumsum([0, *sizes])
        letters = _LOWER[values[np.arange(places[-1]) + np.repeat(starts[at] - places[:-1], sizes)]]
        words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(places.astype(np.int64)), pa.py_buffer(letters))
        yield pa.RecordBatch.from_pydict({"lang": batch.column(0).take(pa.array(row[at])), "word": words.cast(pa.string()),
                                          "key": keys.view(np.int64), "n": counts})


def _phrase_keys(keys: np.ndarray, pieces: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Key of the ``size`` words from each word on, and whether they lie in one piece."""
    runs = max(0, len(keys) - size + 1)
    mixed = keys[:runs]
    for k in range(1, size):
        mixed = mix64(mixed * _NEXT + keys[k:k + runs])
    return mixed, pieces[:runs] == pieces[size - 1:size - 1 + runs]


def _build_stripes(known: KeyFilter, size: int, parts: int):
    """Each slice's stripes of the phrases of ``size`` words whose two shorter phrases may be frequent."""
    def run(batches):
        for batch in in_slices(batches, 1, COUNTED_TEXT):
            _, _, _, keys, pieces, _ = _words(batch)
            shorter, _ = _phrase_keys(keys, pieces, size - 1)
            _, whole = _phrase_keys(keys, pieces, size)
            frequent = passes(known, shorter)
            at = np.flatnonzero(whole & frequent[:len(whole)] & frequent[1:len(whole) + 1])
            if not len(at):
                continue
            prefixes, nexts = shorter[at], keys[at + size - 1]
            part = (mix64(prefixes * _NEXT + nexts) % np.uint64(parts)).astype(np.int64)
            order = np.lexsort((nexts, prefixes, part))
            prefixes, nexts, part = prefixes[order], nexts[order], part[order]
            new_part = np.diff(part, prepend=-1) != 0
            new_prefix = new_part | np.append(True, prefixes[1:] != prefixes[:-1])
            first = np.flatnonzero(new_prefix | np.append(True, nexts[1:] != nexts[:-1]))
            counts = np.diff(first, append=len(part))
            stripe = np.flatnonzero(new_prefix[first])
            sizes = np.diff(stripe, append=len(first))
            begins = np.flatnonzero(new_part[first])
            for a, b in zip(begins, np.append(begins[1:], len(first)), strict=True):
                s, t = np.searchsorted(stripe, [a, b])
                yield pa.RecordBatch.from_pylist([{
                    "part": int(part[first[a]]), "prefixes": prefixes[first[stripe[s:t]]].tobytes(),
                    "sizes": sizes[s:t].astype(np.int32).tobytes(), "nexts": nexts[first[a:b]].tobytes(),
                    "counts": counts[a:b].astype(np.int32).tobytes()}], schema=_STRIPES)
    return run


def _merge_stripes(least: int):
    """Add up the stripes of each prefix word by word and keep the followers that are frequent."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        prefixes = np.concatenate([np.repeat(np.frombuffer(p, np.uint64), np.frombuffer(s, np.int32))
                                   for p, s in zip(rows["prefixes"], rows["sizes"], strict=True)])
        nexts = np.concatenate([np.frombuffer(x, np.uint64) for x in rows["nexts"]])
        counts = np.concatenate([np.frombuffer(x, np.int32) for x in rows["counts"]]).astype(np.int64)
        order = np.lexsort((nexts, prefixes))
        prefixes, nexts = prefixes[order], nexts[order]
        first = np.flatnonzero(np.append(True, (prefixes[1:] != prefixes[:-1]) | (nexts[1:] != nexts[:-1])))
        totals = np.add.reduceat(counts[order], first)
        first, totals = first[totals >= least], totals[totals >= least]
        prefixes, nexts = prefixes[first], nexts[first]
        return pd.DataFrame({"prefix": prefixes.view(np.int64), "next": nexts.view(np.int64),
                             "key": mix64(prefixes * _NEXT + nexts).view(np.int64), "n": totals})
    return run


def _scored(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """Each phrase with the cut that makes it least surprising: ``l``, ``r`` and ``score``."""
    words = F.split("phrase", " ")
    first, rest = (parts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
                   for name, count in (("first", "l"), ("rest", "r")))
    exact = "decimal(20,0)"
    cuts = (phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1)))
            .withColumn("first", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " "))
            .withColumn("rest", F.array_join(F.slice(words, F.col("cut") + 1, F.size(words)), " "))
            .join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
            .withColumn("score", F.expr(f"(cast(n as {exact}) * 2000000BD) div (cast(l as {exact}) + cast(r as {exact}))")))
    return (cuts.groupBy("lang", "phrase", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("c"))
            .select("lang", "phrase", F.col("n").alias("a"), "c.l", "c.r", "c.score"))


def collocations(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", most_words: int = 4, least: int = 30,
                 subsumed: int = 80, top: int | None = 2000) -> DataFrame:
    """The phrases of 2 to ``most_words`` words that stand out most in each language.

    Words are lower-cased (A-Z) and split at blanks and tabs; phrases do not cross
    ``. , ; : ! ?`` or line ends.  A phrase needs ``least`` occurrences (``a``).  For
    each cut into two parts with ``l`` and ``r`` occurrences the score is
    ``floor(2000000 * a / (l + r))``; the lowest counts.  A phrase is left out if a
    longer one around it has at least ``subsumed`` % of its occurrences.

    Returns ``lang``, ``rank`` (from 1, by score, then ``a``, then text), ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``; ``top``
    None returns all.  Null texts are empty, a null language is ``und``; repeated
    rows count each time, other columns are ignored.  Words are told apart by 64-bit
    hashes while phrases are counted.
    """
    folder = new_work_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("string").alias("text"))
    words = persist_table(texts.mapInArrow(_count_words, "lang string, word string, key long, n long")
                          .groupBy("lang", "word").agg(F.min("key").alias("key"), F.sum("n").alias("n")), f"{folder}/words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("words"))
    groups = 1 + (totals.agg(F.sum("words")).first()[0] or 0) // WORDS_PER_GROUP
    single = words.where(F.col("n") >= least).select("lang", F.col("word").alias("phrase"), "key", "n")
    last = single.select(F.col("phrase").alias("last"), F.col("key").alias("next"))
    levels = [single]
    for size in range(2, most_words + 1):
        known = write_key_filter(levels[-1].select("key"), f"{folder}/frequent-{size - 1}")
        stripes = (texts.mapInArrow(_build_stripes(known, size, groups),
                                    "part long, prefixes binary, sizes binary, nexts binary, counts binary")
                   .groupBy("part").applyInPandas(_merge_stripes(least), "prefix long, next long, key long, n long"))
        shorter = levels[-1].select("lang", "phrase", F.col("key").alias("prefix"))
        extended = (stripes.join(shorter, "prefix").join(last, "next")
                    .select("lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "key", "n"))
        levels.append(persist_table(extended, f"{folder}/phrases-{size}"))
    counted = reduce(DataFrame.unionByName, levels)
    phrases = reduce(DataFrame.unionByName, levels[1:])
    # The most frequent phrase one word longer bounds all longer ones, as occurrences only fall with length.
    inner = F.explode(F.array(F.regexp_replace("phrase", r" [^ ]*$", ""), F.regexp_replace("phrase", r"^[^ ]* ", "")))
    around = phrases.select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = (phrases.select("lang", "phrase", "n").join(around, ["lang", "phrase"], "left")
            .where(F.coalesce(F.col("longer") * 100 < F.col("n") * subsumed, F.lit(True))).drop("longer"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = _scored(free, counted.select("lang", "phrase", "n")).withColumn("rank", F.row_number().over(order).cast("long"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score")
