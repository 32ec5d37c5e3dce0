"""A word n-gram language model in memory-mapped Elias-Fano tries.

The first level holds every training word (as a 64-bit hash) with its exact
count.  Each further level holds the words that follow the entries of the level
before it, with quantised smoothed probabilities; it names those entries by
their numbers.  Such pairs of an entry and a word are stored under scrambled
keys, as common entries have so many followers that these would lie crowded in
a sequence ordered by entry, which makes it slow to search.  All levels are cut into files of bounded size that tasks build
side by side in a shared folder and map into memory to score texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtally.llm.elias_fano import EliasFano
from rowtally.llm.token_files import mapped_numbers, write_numbers
from rowtally.llm.words import column_words, in_slices, mix64

# Stands for the end of a text, which is also the word before its first one.
END = np.uint64(0x1234567)
_HASH_BITS = 62
# Pseudo-observations of the shorter context's distribution, for contexts of one word and of more.
PRIORS = (1000.0, 20.0)
# A quantised probability p stands for 10 ** (-p / STEPS).
STEPS = 24.0
_PROBABILITIES = 10.0 ** (np.arange(256) / -STEPS)
# Training tokens whose runs one file of a further level holds; a task has them all in memory to write it.
TOKENS_PER_FILE = 2_000_000
# A context seen more often than this has its followers spread over several files.
TOKENS_PER_CONTEXT = 500_000
# Bytes of text whose repeated words are added up before they are moved, and the same for runs, which repeat less often
# and take much more memory.
COUNTED_TEXT = 8 << 20
COUNTED_RUNS = 3 << 20

_SCORES = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                     ("base_score", pa.float64()), ("score", pa.float64())])


class Level(NamedTuple):
    """Runs of some number of words: entry ``e`` of file ``f`` has the number ``f << place_bits | e``."""

    files: int
    place_bits: int


class Model(NamedTuple):
    """Where a model lies: its folder, the words before each first-level file, its totals, and its further levels.

    ``priors`` are those it was fitted with, and ``per_context`` is how often a
    context may occur before its followers are spread over several files.
    """

    folder: str
    firsts: list[int]
    tokens: int
    words: int
    levels: list[Level]
    priors: tuple[float, ...] = PRIORS
    per_context: int = TOKENS_PER_CONTEXT

    def prior(self, level: int) -> float:
        return self.priors[min(level, len(self.priors) - 1)]

    def key_bits(self, level: int) -> int:
        """How many bits tell apart all pairs of an entry of the level before and a word: 64 at most."""
        contexts = self.levels[level - 1].files << self.levels[level - 1].place_bits if level else self.words
        return min(64, (contexts * self.words).bit_length())


class Found(NamedTuple):
    """Distinct words of some texts, which of them each token is, and their numbers (-1: unknown) and training counts."""

    distinct: np.ndarray
    at: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray


class Runs(NamedTuple):
    """Distinct runs of words in some texts.

    ``at`` tells which run ends at each token.  Of each run there are the number
    and training count of its context (all but its last word; -1: unknown or
    none), its last word's number, and, if the model has runs of this length,
    the context's own part of the last word's probability.
    """

    at: np.ndarray
    contexts: np.ndarray
    seen: np.ndarray
    words: np.ndarray
    shares: np.ndarray | None


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's words with an end after each text, and where each text begins (one more at the end)."""
    words, firsts = column_words(column)
    words = words >> np.uint64(64 - _HASH_BITS)
    return np.insert(words, firsts[1:], END), firsts + np.arange(len(firsts))


def _save(folder: str, name: str, arrays: list[np.ndarray]) -> None:
    """Write arrays one after another as 64-bit words, after their lengths."""
    padded = [np.frombuffer(a.tobytes() + b"\0" * (-a.nbytes % 8), dtype=np.uint64) for a in arrays]
    write_numbers(folder, name, np.concatenate([np.array([len(padded), *map(len, padded)], dtype=np.uint64), *padded]))


def _load(folder: str, name: str) -> list[np.ndarray]:
    data = np.asarray(mapped_numbers(folder, name, np.uint64))
    count = int(data[0])
    ends = list(accumulate(data[1:count + 1].tolist(), initial=count + 1))
    return [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _sequence(arrays: list[np.ndarray]) -> EliasFano:
    low, high, ones, zeros, shape = arrays
    return EliasFano(low, high, ones.view(np.int64), zeros.view(np.int64), shape)


class Words:
    """The first level: hashes in order, and the running total of their counts."""

    def __init__(self, model: Model):
        self.model = model
        self.bits = (len(model.firsts) - 1).bit_length()
        self.files: dict[int, tuple[EliasFano, EliasFano]] = {}

    def _file(self, k: int) -> tuple[EliasFano, EliasFano]:
        if k not in self.files:
            arrays = _load(self.model.folder, f"words-{k}")
            self.files[k] = _sequence(arrays[:5]), _sequence(arrays[5:])
        return self.files[k]

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (-1: unknown) and training count of each of some sorted hashes."""
        numbers, counts = np.full(len(hashes), -1), np.zeros(len(hashes), dtype=np.int64)
        bounds = np.searchsorted(hashes >> np.uint64(_HASH_BITS - self.bits), np.arange(len(self.model.firsts) + 1))
        for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if a == b or self.model.firsts[k] < 0:
                continue
            known, totals = self._file(k)
            place = known.find(hashes[a:b])
            there = np.flatnonzero(place >= 0)
            numbers[a + there] = place[there] + self.model.firsts[k]
            counts[a + there] = totals.steps(place[there])
        return numbers, counts

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.model.tokens + 0.5 * (self.model.words + 1))


@lru_cache(maxsize=2)
def _words(folder: str, firsts: tuple[int, ...], tokens: int, words: int) -> Words:
    return Words(Model(folder, list(firsts), tokens, words, []))


@lru_cache(maxsize=8192)
def _level_file(folder: str, level: int, k: int) -> tuple[EliasFano, EliasFano, np.ndarray]:
    arrays = _load(folder, f"level-{level}-{k}")
    return _sequence(arrays[:5]), _sequence(arrays[5:10]), arrays[10].view(np.uint8)


def _open(model: Model) -> Words:
    return _words(model.folder, tuple(model.firsts), model.tokens, model.words)


def _file_of(model: Model, contexts: np.ndarray, seen: np.ndarray, words: np.ndarray, files: int) -> np.ndarray:
    """The file that holds a word after a context: one for rare contexts, several side by side for common ones."""
    parts = (seen // model.per_context + 1).astype(np.uint64)
    return ((mix64(contexts.astype(np.uint64)) + mix64(words.astype(np.uint64)) % parts) % np.uint64(files)).astype(np.int64)


def _keys(model: Model, level: int, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A key for each word after its context, spread evenly; all pairs have different keys while 64 bits can tell them apart."""
    bits = model.key_bits(level)
    most, half = np.uint64((1 << bits) - 1), np.uint64((bits + 1) // 2)
    keys = contexts.astype(np.uint64) * np.uint64(model.words) + words.astype(np.uint64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        keys = keys * np.uint64(factor) & most
        keys ^= keys >> half
    return keys


def _by_file(file: np.ndarray, keys: np.ndarray, files: int) -> np.ndarray:
    """The order by file and then by key."""
    order = np.argsort(keys)
    return order[np.argsort(file[order].astype(np.min_scalar_type(files)), kind="stable")]


def _find(model: Model, level: int, contexts: np.ndarray, seen: np.ndarray,
          words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number (-1: unknown), training count and share of probability of each word after its context."""
    numbers, counts, shares = np.full(len(words), -1), np.zeros(len(words), dtype=np.int64), np.zeros(len(words))
    files, bits = model.levels[level]
    asked = np.flatnonzero((contexts >= 0) & (words >= 0))
    file = _file_of(model, contexts[asked], seen[asked], words[asked], files)
    keys = _keys(model, level, contexts[asked], words[asked])
    order = _by_file(file, keys, files)
    asked, keys = asked[order], keys[order]
    bounds = np.append(0, np.cumsum(np.bincount(file, minlength=files)))
    for k in np.flatnonzero(np.diff(bounds)).tolist():
        known, totals, quantised = _level_file(model.folder, level, k)
        found = known.find(keys[bounds[k]:bounds[k + 1]])
        there = np.flatnonzero(found >= 0)
        at, found = asked[bounds[k] + there], found[there]
        numbers[at] = (k << bits) | found
        shares[at] = _PROBABILITIES[quantised[found]]
        if totals.length:
            counts[at] = totals.steps(found)
    return numbers, counts, shares


def _find_words(model: Model, tokens: np.ndarray) -> Found:
    distinct, at = np.unique(tokens, return_inverse=True)
    return Found(distinct, at, *_open(model).look_up(distinct))


def _runs(model: Model, found: Found, starts: np.ndarray, levels: int) -> Iterator[Runs]:
    """The runs of two words, of three and so on, for some number of levels: those of the model and at most one more.

    The first word of a text follows an end; no longer context crosses into another text.
    """
    distinct, word, numbers, counts = found
    known_words, at, before_text = numbers, word, int(np.searchsorted(distinct, END))
    for level in range(levels):
        before = np.roll(at, 1)
        before[starts] = before_text
        runs, at = np.unique((before.astype(np.uint64) << np.uint64(32)) | word.astype(np.uint64), return_inverse=True)
        context, last = (runs >> np.uint64(32)).astype(np.int64), (runs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        asked = numbers[context], counts[context], known_words[last]
        if level == len(model.levels):
            yield Runs(at, *asked, None)
            return
        numbers, counts, shares = _find(model, level, *asked)
        yield Runs(at, *asked, shares)
        numbers, counts, before_text = np.append(numbers, -1), np.append(counts, 0), len(runs)


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers by byte position, after how many bytes the largest has: the upper bytes of sorted numbers hardly change."""
    width = max(1, (int(numbers.max()).bit_length() + 7) // 8)
    return bytes([width]) + numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_planes(data: bytes | pa.Buffer) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8)
    if not len(planes):
        return np.zeros(0, dtype=np.uint64)
    width = int(planes[0])
    numbers = np.zeros(((len(planes) - 1) // width, 8), dtype=np.uint8)
    numbers[:, :width] = planes[1:].reshape(width, -1).T
    return numbers.view("<u8").ravel()


def _count_words(batches):
    for batch in in_slices(batches, 0, COUNTED_TEXT):
        words, counts = np.unique(_tokens(batch.column(0))[0], return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": words.astype(np.int64), "n": counts})


def _write_words(folder: str):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("word")
        k, counts = int(rows["file"].iloc[0]), np.cumsum(np.append(0, rows["n"]))
        _save(folder, f"words-{k}", EliasFano.build(rows["word"].to_numpy(), 1 << _HASH_BITS).arrays()
              + EliasFano.build(counts, int(counts[-1]) + 1).arrays())
        return pd.DataFrame({"file": [k], "words": [len(rows)], "tokens": [int(counts[-1])]})
    return run


def _count_runs(model: Model, files: int):
    """Counts of the runs that are one word longer than the model's longest, by the file that will hold them."""
    def run(batches):
        for batch in in_slices(batches, 0, COUNTED_RUNS):
            tokens, firsts = _tokens(batch.column(0))
            if not len(tokens):
                continue
            *_, runs = _runs(model, _find_words(model, tokens), firsts[:-1], len(model.levels) + 1)
            counts = np.bincount(runs.at, minlength=len(runs.words))
            inside = np.flatnonzero(runs.contexts >= 0)
            contexts, seen, words = runs.contexts[inside], runs.seen[inside], runs.words[inside]
            columns = {"contexts": contexts, "seen": seen, "words": words, "counts": counts[inside]}
            file = _file_of(model, contexts, seen, words, files)
            order = _by_file(file, contexts, files)  # sorted contexts take less room when moved
            found, begins = np.unique(file[order], return_index=True)
            parts = np.split(order, begins[1:]) if len(found) else []
            yield pa.RecordBatch.from_pydict({"file": pa.array(found, pa.int64())} | {
                name: pa.array([_planes(values[p]) for p in parts], pa.binary()) for name, values in columns.items()})
    return run


def _write_level(model: Model, above: bool):
    """Write one file of the model's next level; with the runs' own counts if there will be a level ``above`` it."""
    level = len(model.levels)

    def run(rows: pa.Table) -> pa.Table:
        def column(name: str) -> np.ndarray:
            return np.concatenate([_from_planes(x.as_buffer()) for x in rows[name]])

        keys, at = np.unique(_keys(model, level, column("contexts"), column("words")), return_inverse=True)
        counts = np.bincount(at, weights=column("counts"))
        seen = np.zeros(len(keys), dtype=np.uint64)
        seen[at] = column("seen")
        del at
        share = counts / (seen + model.prior(level))  # the context's own part; the rest is the shorter one's
        quantised = np.clip(np.rint(-STEPS * np.log10(share)), 0, 255).astype(np.uint8)
        totals = np.cumsum(np.append(0, counts) if above else []).astype(np.uint64)
        k = rows["file"][0].as_py()
        _save(model.folder, f"level-{level}-{k}",
              EliasFano.build(keys, 1 << model.key_bits(level)).arrays()
              + EliasFano.build(totals, int(counts.sum()) + 1 if above else 0).arrays() + [quantised])
        return pa.table({"runs": [len(keys)]})
    return run


def fit_language_model(texts: DataFrame, folder: str, text_col: str = "text", order: int = 3,
                       priors: tuple[float, ...] = PRIORS) -> Model:
    """Count all runs of up to ``order`` words and write the model to ``folder``, which all tasks must reach.

    Words are lower-cased (A-Z) and split at white space; every text ends with
    an end token.  Nothing is pruned.  Each further word costs one more pass
    over the texts.  ``priors`` say how many observations the shorter context's
    probability counts for, after one word, two and so on; the last holds for
    all longer contexts.
    """
    spark = texts.sparkSession
    texts = texts.select(F.col(text_col).cast("string").alias("text"))
    bits = max(1, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    counted = (texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
               .withColumn("file", F.shiftright("word", _HASH_BITS - bits)))
    files = {r.file: r for r in counted.groupBy("file").applyInPandas(
        _write_words(folder), "file long, words long, tokens long").collect()}
    before = accumulate((files[k].words if k in files else 0 for k in range(1 << bits)), initial=0)
    firsts = [n if k in files else -1 for k, n in zip(range(1 << bits), before, strict=False)]
    tokens = sum(r.tokens for r in files.values())
    model = Model(folder, firsts, tokens, sum(r.words for r in files.values()), [], priors, TOKENS_PER_CONTEXT)
    if model.words >= 1 << 32:
        raise ValueError(f"{model.words} distinct words; runs hold word numbers of 32 bits")
    parts = 1 + tokens // TOKENS_PER_FILE
    for length in range(2, order + 1 if tokens else 2):
        nothing = [F.lit(b"").alias(c) for c in ("contexts", "seen", "words", "counts")]
        # Every file gets written, also where no run falls to it, so that a missing file is always an error.
        runs = (texts.mapInArrow(_count_runs(model, parts), "file long, contexts binary, seen binary, words binary, counts binary")
                .unionByName(spark.range(parts).select(F.col("id").alias("file"), *nothing)))
        largest = (runs.repartition(parts, "file").groupBy("file")
                   .applyInArrow(_write_level(model, above=length < order), "runs long").agg(F.max("runs")).first()[0])
        model = model._replace(levels=[*model.levels, Level(parts, int(largest).bit_length())])
    return model


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts by log10 probability.

    Returns per row ``doc_id``, ``n_tokens`` (words and the end), ``n_known``
    (tokens seen in training), ``base_score`` (words taken alone, from exact
    counts) and ``score`` (each word after those before it, as many as the model
    knows).  Null and empty
    texts are a lone end token.  Untrained models give unknown words
    probability 1.
    """
    def run(batches):
        for batch in in_slices(batches, 1):
            tokens, firsts = _tokens(batch.column(1))
            found = _find_words(model, tokens)
            plain = _open(model).probability(found.counts)
            at, smooth = found.at, plain
            for level, runs in enumerate(_runs(model, found, firsts[:-1], len(model.levels)) if len(tokens) else ()):
                shorter = np.empty(len(runs.words))
                shorter[runs.at] = smooth[at]
                prior = model.prior(level)
                at, smooth = runs.at, np.where(runs.contexts >= 0, shorter * prior / (runs.seen + prior) + runs.shares, shorter)
            sums = [np.add.reduceat(x, firsts[:-1]) if len(tokens) else np.zeros(0)
                    for x in ((found.counts > 0).astype(np.int64)[found.at], np.log10(plain)[found.at], np.log10(smooth)[at])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(firsts)), pa.array(sums[0], pa.int64()),
                                              pa.array(sums[1]), pa.array(sums[2])], schema=_SCORES)

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double"))
