"""A text quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtally.llm.words import column_words, gram_hashes, in_slices

# Hashed n-grams share this many weights.
BUCKETS = 1 << 20
# Labelled texts that a model is fitted on at most, and the shards that learn side by side.
MAX_LABELLED = 24_000
SHARDS = 8
EPOCHS = 5
# Bytes of text whose features are joined.
_JOINED_TEXT = 1 << 20
# Step size, its offset, and the two penalties of the leader.
ALPHA, BETA, L1, L2 = 5.0, 1.0, 0.02, 0.0

_SCORES = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])


def features(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's buckets and their values: damped counts of words and word pairs at unit length, and a constant.

    All pairs of a word with itself share a bucket, as stuttering text repeats words of any kind.
    """
    pairs = gram_hashes(words, 2) if len(words) > 1 else words[:0]
    pairs = np.where(words[1:] == words[:-1], np.uint64(0), pairs)
    found, counts = np.unique(np.concatenate([words, pairs]) % np.uint64(BUCKETS - 1), return_counts=True)
    values = 1 + np.log(counts)
    values /= max(1.0, np.sqrt((values * values).sum()))
    return np.append(found.astype(np.int64), BUCKETS - 1), np.append(values, 1.0)


class Leader:
    """Weights that minimise all losses so far, linearised, plus per-coordinate proximal terms and the penalties."""

    def __init__(self):
        self.z = np.zeros(BUCKETS)
        self.n = np.zeros(BUCKETS)

    def weights(self, at=slice(None)) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(self.n[at])) / ALPHA + L2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: float) -> None:
        weights = self.weights(at)
        slope = (_logistic(values @ weights) - label) * values
        squares = slope * slope
        self.z[at] += slope - (np.sqrt(self.n[at] + squares) - np.sqrt(self.n[at])) / ALPHA * weights
        self.n[at] += squares


def _logistic(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def _examples(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every text's features, joined for many texts: thousands of small arrays would keep memory after their use."""
    for batch in in_slices([pa.RecordBatch.from_arrays([texts], ["text"])], 0, _JOINED_TEXT):
        words, firsts = column_words(batch.column(0))
        places, values = zip(*(features(words[a:b]) for a, b in zip(firsts[:-1], firsts[1:], strict=True)), strict=True)
        ends = np.cumsum([*map(len, places)])[:-1]
        yield from zip(np.split(np.concatenate(places).astype(np.int32), ends), np.split(np.concatenate(values), ends), strict=True)


def _fit_shard(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["order", "text"])
    examples = list(_examples(pa.array(rows["text"], pa.string())))
    labels, leader = rows["label"].tolist(), Leader()
    for _ in range(EPOCHS):
        for (at, values), label in zip(examples, labels, strict=True):
            leader.learn(at, values, label)
    return pd.DataFrame({"examples": [len(rows)], "weights": [leader.weights().astype("<f4").tobytes()]})


def fit_quality(labelled: DataFrame, id_col: str, text_col: str, label_col: str,
                max_labelled: int = MAX_LABELLED) -> np.ndarray:
    """Fit the classifier on rows with a 0/1 label and return its weights.

    At most ``max_labelled`` rows are used, those with the smallest hash of
    their id.  Shards learn in parallel from whole texts and their weights are
    averaged by number of examples.  Rows without an id or label teach nothing;
    without any usable row all weights are 0 and every text scores 0.5.
    """
    order = F.xxhash64(id_col)
    usable = labelled.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    share = max_labelled / max(1, usable.count())
    if share < 1:  # hashes are uniform, so a share of their range is the same share of the rows
        usable = usable.where(order < F.lit(int(-2**63 + share * 2**64)))
    rows = usable.select(order.alias("order"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                         F.col(label_col).cast("double").alias("label"))
    shards = (rows.groupBy(F.pmod("order", F.lit(SHARDS)).alias("shard"))
              .applyInPandas(_fit_shard, "examples long, weights binary").collect())
    total = np.zeros(BUCKETS)
    for shard in shards:
        total += np.frombuffer(shard.weights, dtype="<f4") * float(shard.examples)
    return (total / max(1, sum(s.examples for s in shards))).astype(np.float32)


def _scores(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    words, firsts = column_words(column)
    scores = np.empty(len(column))
    for i in range(len(column)):
        at, values = features(words[firsts[i]:firsts[i + 1]])
        scores[i] = _logistic(values @ weights[at])
    return scores


def keep_quality(docs: DataFrame, weights: np.ndarray, least: float, text_col: str = "text") -> DataFrame:
    """The rows whose text scores at least ``least``, with all their columns; nothing is shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    place = docs.columns.index(text_col)

    def run(batches):
        for batch in in_slices(batches, place):
            yield batch.filter(pa.array(_scores(batch.column(place), shared.value) >= least))

    return docs.mapInArrow(run, docs.schema)


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts: ``doc_id`` and ``score`` from 0 to 1, higher for texts likelier to be labelled 1.

    One row per input row, null ids included; null, empty and blank texts get
    the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        for batch in in_slices(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(batch.column(1), shared.value))],
                                             schema=_SCORES)

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, score double"))
