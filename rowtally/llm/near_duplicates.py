"""Near-duplicate documents by SuperMinHash signatures, banding, verification and union-find.

Texts are compared as sets of word shingles.  Documents with equal sets are
merged first, so only one of them goes on.  Signatures of the rest are cut into
bands; documents that agree in a band are candidates, and every link is
confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtally.llm.components import connected_components
from rowtally.llm.words import column_words, gram_hashes, in_slices, mix64
from rowtally.session import join_small, new_work_dir, persist_table, row_count_at_most

# Bands of ROWS slots each; a pair of similarity 0.75 misses all of them with probability 2e-5.
BANDS, ROWS = 28, 4
# The permutation of an element is slot = a + b * rank modulo this prime, which is at least BANDS * ROWS.
SLOTS = 113
# 64-bit words of a set's parity sketch.
PARITY_WORDS = 16
# Most document ids that are broadcast (8 bytes each, some tens of MB as a hash table).
BROADCAST_IDS = 500_000
# Documents with equal sets that may meet in one task.
LARGE_GROUP = 1000

_SKETCH = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("print_a", pa.int64()),
                     ("print_b", pa.int64()), ("bands", pa.list_(pa.int64()))])
_SETS = pa.schema([("doc_id", pa.int64()), ("shingles", pa.list_(pa.int64())), ("parity", pa.list_(pa.int64()))])


def superminhash(elements: np.ndarray) -> np.ndarray:
    """Signature of a set of 64-bit hashes: SLOTS values, equal in a slot with the sets' Jaccard similarity.

    Each element visits the slots in the order of its own permutation and
    offers (rank, random) there; a slot keeps the smallest offer.  Ranks are
    correlated between slots, which lowers the variance, and visiting stops once
    no slot can still be lowered: a large set needs only one or two ranks.
    """
    signature = np.full(SLOTS, np.iinfo(np.uint64).max, dtype=np.uint64)
    seeds = mix64(elements + np.uint64(0x632BE59BD9B4E019))
    first = (seeds >> np.uint64(33)) % np.uint64(SLOTS)
    stride = (seeds & np.uint64(0x7FFFFFFF)) % np.uint64(SLOTS - 1) + np.uint64(1)
    rank = 0
    while len(elements) and rank < SLOTS and int(signature.max()) >= rank << 32:
        ranks = np.arange(rank, min(SLOTS, rank + 1 + 4 * SLOTS // len(elements)), dtype=np.uint64)[:, None]
        slots = (first + stride * ranks) % np.uint64(SLOTS)
        offers = (ranks << np.uint64(32)) | (mix64(seeds + ranks * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32))
        np.minimum.at(signature, slots.ravel().astype(np.int64), offers.ravel())
        rank += len(ranks)
    return signature


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of a signature."""
    rows = signature[:BANDS * ROWS].reshape(BANDS, ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        key = mix64(key * np.uint64(0xD6E8FEB86659FD93) + rows[:, k])
    return key


def parity_sketch(elements: np.ndarray) -> np.ndarray:
    """For each of 1024 classes of hashes, whether the set has an odd number of them.

    Two sketches differ in at most as many bits as the sets differ in elements,
    so the sketches of a pair can rule a link out but never hide one.
    """
    odd = np.bincount((elements % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _shingle_sets(batch: pa.RecordBatch, size: int):
    """The distinct shingle hashes of each row's text, sorted."""
    words, firsts = column_words(batch.column(1))
    for i in range(batch.num_rows):
        yield np.unique(gram_hashes(words[firsts[i]:firsts[i + 1]], size))


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    flat = np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def _sketches(size: int):
    def run(batches):
        for batch in in_slices(batches, 1):
            counts, prints, bands = [], [], []
            for shingles in _shingle_sets(batch, size):
                counts.append(len(shingles))
                prints.append((int(shingles.sum(dtype=np.uint64)), int(mix64(shingles).sum(dtype=np.uint64))))
                bands.append(band_keys(superminhash(shingles)) if len(shingles) else shingles)
            prints = np.array(prints, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
                 _lists(bands)], schema=_SKETCH)
    return run


def _sets(size: int):
    def run(batches):
        for batch in in_slices(batches, 1):
            sets = list(_shingle_sets(batch, size))
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(sets), _lists([*map(parity_sketch, sets)])],
                                             schema=_SETS)
    return run


def _sets_of(texts: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """Full shingle sets of the documents listed in ``ids``; the texts are shuffled only if the list is long."""
    if row_count_at_most(ids, BROADCAST_IDS):
        ids = F.broadcast(ids)
    return texts.join(ids, "doc_id", "left_semi").mapInArrow(
        _sets(size), "doc_id long, shingles array<long>, parity array<long>")


def _copies(known: DataFrame, heads: DataFrame, same: list[str]) -> DataFrame:
    """Each document that repeats another's set, with the group's smallest id.

    Large groups are few, so their heads go to the documents, which stay where
    they are; only documents of small groups are moved to meet their head.
    """
    large = heads.where(F.col("n") > LARGE_GROUP).select(*same, "head")
    marked = join_small(known, large, same, "left")
    small = marked.where("head IS NULL").drop("head").join(heads.where(F.col("n") <= LARGE_GROUP), same)
    return (marked.where("head IS NOT NULL").select("doc_id", "head").unionByName(small.select("doc_id", "head"))
            .where("doc_id != head"))


def _pivots(members: DataFrame, each: int) -> DataFrame:
    """The documents that a round compares with their whole bucket.

    The first round takes each bucket's smallest id, so that all buckets of a
    group agree on it.  Later rounds leave out the bucket's largest component
    and take up to ``each`` documents of the others.
    """
    chosen = F.min(F.struct("doc_id", "n_shingles", "component", "parity")).alias("p")
    if each == 1:
        return members.groupBy("band").agg(chosen).select("band", "p.*")
    largest = (members.groupBy("band", "component").count()
               .groupBy("band").agg(F.max_by("component", F.struct("count", "component")).alias("largest")))
    return (members.join(largest, "band").where("component != largest")
            .groupBy("band", F.pmod(F.xxhash64("doc_id"), F.lit(each)).alias("lot")).agg(chosen).select("band", "p.*"))


def _links(members: DataFrame, pivots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between pivots and the members of their buckets that lie in other components.

    With a share s of similarity, sets of n and m elements differ in at most
    (n + m) * (1 - s) / (1 + s) of them; the parity sketches drop most other
    pairs before any full set is moved.
    """
    other = pivots.select("band", F.col("doc_id").alias("b"), F.col("n_shingles").alias("n_b"),
                          F.col("component").alias("component_b"), F.col("parity").alias("parity_b"))
    differing = sum(F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("parity_b")[k])) for k in range(PARITY_WORDS))
    pairs = (members.join(other, "band")
             .where("component != component_b")
             .where(F.least("n_shingles", "n_b") * 100 >= F.greatest("n_shingles", "n_b") * percent)
             .where(differing * (100 + percent) <= (F.col("n_shingles") + F.col("n_b")) * (100 - percent))
             .select(F.col("doc_id").alias("a"), "b", (F.col("n_shingles") + F.col("n_b")).alias("total")).distinct())
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .where(both * 100 >= (F.col("total") - both) * percent)
            .select("a", "b"))


def _unfinished(members: DataFrame, pivots: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the buckets that still hold several components, with their new component and without the pivots."""
    left = (members.drop("component").join(pivots.select("band", "doc_id"), ["band", "doc_id"], "left_anti")
            .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = (left.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("band"))
    return left.join(mixed, "band", "left_semi")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle_words: int = 5,
                    percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have at least ``percent`` % Jaccard similarity.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct
    shingles), ``component_id`` (smallest id reachable over links, itself
    included) and ``kept`` (the row's id is its component's).  A text with fewer
    words than a shingle is one shingle of all its words; null, empty and blank
    texts have none and link with nothing.  Rows that share an id are one
    document.  Rows without an id get no component and are kept.

    Within a band's bucket the documents are not all paired.  Each round
    compares a few pivots with the members of other components, unites what is
    linked, and retires the pivots; a bucket is finished when one component is
    left in it.  Each round takes 32 times as many pivots as the last.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = persist_table(texts.mapInArrow(_sketches(shingle_words), "doc_id long, n_shingles long, print_a long, "
                                              "print_b long, bands array<long>"), f"{folder}/sketches")
    same = ["n_shingles", "print_a", "print_b"]
    known = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    heads = known.groupBy(*same).agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    copies = persist_table(_copies(known.select("doc_id", *same), persist_table(heads, f"{folder}/heads"), same),
                           f"{folder}/copies")

    banded = (known.join(copies.select("doc_id"), "doc_id", "left_anti")
              .select("doc_id", "n_shingles", F.col("doc_id").alias("component"), F.explode("bands").alias("band")))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = persist_table(banded.join(shared, "band"), f"{folder}/members")
    sets = persist_table(_sets_of(texts, members.select("doc_id").distinct(), shingle_words), f"{folder}/sets")
    members = persist_table(members.join(sets.select("doc_id", "parity"), "doc_id"), f"{folder}/members-0")

    groups = connected_components(copies, "doc_id", "head")
    each, step = 1, 0
    while not members.isEmpty():
        step += 1
        pivots = persist_table(_pivots(members, each), f"{folder}/pivots-{step}")
        links = persist_table(_links(members, pivots, sets, percent), f"{folder}/links-{step}")
        if not links.isEmpty():
            groups = connected_components(groups.toDF("a", "b").unionByName(links), "a", "b")
        members = persist_table(_unfinished(members, pivots, groups), f"{folder}/members-{step}")
        each *= 32
    return (sketches.select("doc_id", "n_shingles").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
