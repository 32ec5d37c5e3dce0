"""Hard negatives for contrastive training, by exact inner-product search with coordinate pruning.

Vectors lie in buckets of similar length.  For an anchor and the lowest score that
still matters, a bucket's lengths give the least cosine a vector of it needs, and
that limits the values its single coordinates can have.  The anchor's largest
(focus) coordinates look up their ranges in the bucket's sorted coordinate lists;
only vectors in all of them are multiplied out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtally.session import new_work_dir, persist_table

# Vectors in a length bucket, and anchors in a block that is compared with a bucket at once.
BUCKET, ANCHOR_BLOCK = 2048, 1024
# Anchors broadcast at once (8 bytes a component); more of them take several passes over the buckets.
ANCHORS_PER_PASS = 50_000
# Coordinates of an anchor whose ranges are intersected.
FOCUS = 3

_PACKED = "label long, longest double, lowest double, ids binary, vectors binary, positives binary"
_EXACT = 2.0 ** 53
_INT64 = np.iinfo(np.int64)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _pack(width: int, scale: float, size: int):
    """Pack runs of rows with one label into buckets of floored, scaled vectors."""
    def run(batches):
        for batch in batches:
            labels = batch.column(0).to_numpy()
            edges = np.flatnonzero(np.diff(labels)) + 1
            for a, b in zip([0, *edges], [*edges, len(labels)], strict=True):
                for at in range(a, b, size):
                    rows = batch.slice(at, min(size, b - at))
                    vectors = np.zeros((rows.num_rows, width))
                    parts = rows.column(2)
                    sizes = parts.value_lengths().to_numpy()
                    flat = np.floor(parts.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
                    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    vectors[np.repeat(np.arange(len(sizes)), sizes), place] = flat
                    positives = rows.column(3).to_pylist()
                    listed = np.array([(i, p["id"], p["score"]) for i, ps in enumerate(positives) for p in ps or []],
                                      dtype=np.int64).reshape(-1, 3)
                    yield pa.RecordBatch.from_pydict({
                        "label": pa.array([labels[at]], pa.int64()), "longest": [float(_lengths(vectors).max())],
                        "lowest": [float(listed[:, 2].min()) if len(listed) else 0.0],
                        "ids": [rows.column(1).to_numpy().astype(np.int64).tobytes()], "vectors": [vectors.tobytes()],
                        "positives": [listed.tobytes()]})
    return run


class Bucket:
    """Vectors of one length bucket with a sorted list of each coordinate of their directions."""

    def __init__(self, ids: bytes, vectors: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        self.vectors = np.frombuffer(vectors, np.float64).reshape(len(self.ids), -1)
        lengths = _lengths(self.vectors)
        self.longest = float(lengths.max())
        self.directions = self.vectors / np.where(lengths > 0, lengths, 1.0)[:, None]
        self.order = np.argsort(self.directions, axis=0, kind="stable")
        self.lists = np.take_along_axis(self.directions, self.order, axis=0).T.copy()

    def candidates(self, anchor: np.ndarray, length: float, lowest: float) -> np.ndarray | None:
        """Rows whose product with the anchor can reach ``lowest``; None stands for all."""
        if lowest <= 0:
            return None
        reach = length * self.longest
        least = lowest / reach * (1 - 1e-9) if reach > 0 else 2.0
        if least > 1:
            return np.zeros(0, dtype=np.int64)
        focus = np.argpartition(np.abs(anchor), -min(FOCUS, len(anchor)))[-FOCUS:]
        value = anchor[focus] / length
        across = np.sqrt(np.clip(1 - value * value, 0, None)) * np.sqrt(1 - least * least)
        low = np.where(value < -least, -1.0, value * least - across) - 1e-9
        high = np.where(value > least, 1.0, value * least + across) + 1e-9
        begins = [int(np.searchsorted(self.lists[f], v)) for f, v in zip(focus, low, strict=True)]
        ends = [int(np.searchsorted(self.lists[f], v, side="right")) for f, v in zip(focus, high, strict=True)]
        k = int(np.argmin(np.subtract(ends, begins)))
        rows = self.order[begins[k]:ends[k], focus[k]]
        for f, a, b in zip(focus, low, high, strict=True):
            seen = self.directions[rows, f]
            rows = rows[(seen >= a) & (seen <= b)]
        return rows

    def scores(self, anchor: np.ndarray, length: float, rows: np.ndarray | None) -> np.ndarray:
        """Exact integer inner products; those beyond 64 bits become the largest or smallest number there."""
        vectors = self.vectors if rows is None else self.vectors[rows]
        if length * self.longest < _EXACT:
            return (vectors @ anchor).astype(np.int64)
        exact = [sum(int(x) * int(y) for x, y in zip(v, anchor, strict=True)) for v in vectors]
        return np.array([min(max(x, _INT64.min), _INT64.max) for x in exact], dtype=np.int64)


def _first(ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Order by score, high first, then id."""
    return np.lexsort((ids, ~scores))


def _best_positives(count: int):
    """Per task, the best rows of the same label for each anchor; what is found raises the score that others need."""
    def run(batches):
        found: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                bucket = Bucket(row["ids"], row["vectors"])
                anchor_ids = np.frombuffer(row["anchor_ids"], np.int64)
                anchors = np.frombuffer(row["anchor_vectors"], np.float64).reshape(len(anchor_ids), -1)
                for anchor_id, anchor, length in zip(anchor_ids.tolist(), anchors, _lengths(anchors), strict=True):
                    ids, scores = found.get(anchor_id, (np.zeros(0, np.int64),) * 2)
                    lowest = float(scores[-1]) if len(scores) == count else 0.0
                    rows = bucket.candidates(anchor, length, lowest)
                    new_ids = bucket.ids if rows is None else bucket.ids[rows]
                    new_scores = bucket.scores(anchor, length, rows)
                    ids = np.concatenate([ids, new_ids[new_ids != anchor_id]])
                    scores = np.concatenate([scores, new_scores[new_ids != anchor_id]])
                    best = _first(ids, scores)[:count]
                    found[anchor_id] = [ids[best], scores[best]]
        for anchor_id, (ids, scores) in found.items():
            yield pa.RecordBatch.from_pydict({"anchor_id": pa.array([anchor_id] * len(ids), pa.int64()), "id": ids,
                                              "score": scores})
    return run


def _best_negatives(count: int, least: int):
    """Per task, the best rows of other labels in each positive's score range."""
    def run(batches):
        found: dict[tuple[int, int], tuple] = {}
        for batch in batches:
            for row in batch.to_pylist():
                bucket = Bucket(row["ids"], row["vectors"])
                anchor_ids = np.frombuffer(row["anchor_ids"], np.int64)
                anchors = np.frombuffer(row["anchor_vectors"], np.float64).reshape(len(anchor_ids), -1)
                listed = np.frombuffer(row["positives"], np.int64).reshape(-1, 3)
                begins = np.searchsorted(listed[:, 0], np.arange(len(anchor_ids) + 1))
                for i, (anchor, length) in enumerate(zip(anchors, _lengths(anchors), strict=True)):
                    wanted = []
                    for _, positive, score in listed[begins[i]:begins[i + 1]].tolist():
                        if score < 0:
                            continue  # no score lies between a share of a negative number and that number
                        _, ids, scores = found.get((int(anchor_ids[i]), positive), (score, *(np.zeros(0, np.int64),) * 2))
                        floor = -(-least * score // 100)
                        wanted.append((positive, score, max(floor, int(scores[-1])) if len(scores) == count else floor,
                                       ids, scores))
                    if not wanted:
                        continue
                    rows = bucket.candidates(anchor, length, float(min(w[2] for w in wanted)))
                    ids = bucket.ids if rows is None else bucket.ids[rows]
                    scores = bucket.scores(anchor, length, rows)
                    order = _first(ids, scores)
                    ids, scores = ids[order], scores[order]
                    for positive, score, floor, old_ids, old_scores in wanted:
                        begin = int(np.searchsorted(~scores, ~score))
                        end = min(begin + count, int(np.searchsorted(~scores, ~floor, side="right")))
                        if end > begin:
                            new_ids = np.concatenate([old_ids, ids[begin:end]])
                            new_scores = np.concatenate([old_scores, scores[begin:end]])
                            best = _first(new_ids, new_scores)[:count]
                            found[int(anchor_ids[i]), positive] = score, new_ids[best], new_scores[best]
        for (anchor_id, positive), (score, ids, scores) in found.items():
            yield pa.RecordBatch.from_pydict({
                "anchor_id": pa.array([anchor_id] * len(ids), pa.int64()),
                "positive_id": pa.array([positive] * len(ids), pa.int64()),
                "positive_score": pa.array([score] * len(ids), pa.int64()), "negative_id": ids, "negative_score": scores})
    return run


def hard_negatives(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   anchor_col: str = "anchor", positives: int = 5, negatives: int = 5, least: int = 80,
                   scale: float = 256.0) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score nearly as high.

    ``anchor_col`` marks the anchors.  Components become ``floor(scale * x)`` and
    scores are exact integer inner products, higher first, ties by smaller id.
    An anchor's positives are its ``positives`` best other rows of the same label;
    a positive's negatives are the ``negatives`` best rows of other labels that
    score at least ``least`` % of the positive and at most as much.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without id, label or vector,
    or with a null or non-finite component, take no part.  Of rows that share an
    id, the one with the smallest label and vector counts.  Shorter vectors count
    as padded with zeros.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "hard-negatives")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                           F.col(vector_col).alias("vector"), F.col(anchor_col).alias("anchor"))
            .where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(finite)
            .groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r")).select("id", "r.*"))
    rows = persist_table(rows, f"{folder}/rows")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    none = F.lit(None).cast("array<struct<id:long,score:long>>")
    by_length = (rows.select("label", "id", "vector", none.alias("positives"), length.alias("squares"))
                 .repartitionByRange("label", F.desc("squares"), "id").sortWithinPartitions("label", F.desc("squares"), "id"))
    buckets = persist_table(by_length.drop("squares").mapInArrow(_pack(width, scale, BUCKET), _PACKED), f"{folder}/buckets")

    def packed(anchors: DataFrame, name: str) -> list[DataFrame]:
        """Anchors in blocks of one label, in parts small enough to be broadcast."""
        passes = 1 + anchors.count() // ANCHORS_PER_PASS
        part = F.pmod(F.xxhash64("id"), F.lit(passes))
        return [persist_table(anchors.where(part == k).select("label", "id", "vector", "positives")
                              .repartition("label").sortWithinPartitions("label")
                              .mapInArrow(_pack(width, scale, ANCHOR_BLOCK), _PACKED), f"{folder}/{name}-{k}")
                for k in range(passes)]

    def against(blocks: DataFrame, condition, step, schema: str) -> DataFrame:
        other = blocks.select(F.col("label").alias("anchor_label"), F.col("longest").alias("anchor_longest"),
                              F.col("lowest").alias("anchor_lowest"), F.col("ids").alias("anchor_ids"),
                              F.col("vectors").alias("anchor_vectors"), F.col("positives").alias("anchor_positives"))
        pairs = buckets.join(F.broadcast(other), condition)
        return pairs.select("ids", "vectors", "anchor_ids", "anchor_vectors",
                            F.col("anchor_positives").alias("positives")).mapInArrow(step, schema)

    anchors = rows.where("anchor").select("id", "label", "vector", none.alias("positives"))
    same = F.col("label") == F.col("anchor_label")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    best = [against(blocks, same, _best_positives(positives), "anchor_id long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
            for blocks in packed(anchors, "anchors")]
    listed = [b.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
              for b in best]
    chosen = persist_table(_union(listed), f"{folder}/positives")
    # A bucket whose longest vector cannot reach the lowest wanted score of a block is never compared with it.
    reachable = ((F.col("label") != F.col("anchor_label"))
                 & (F.col("longest") * F.col("anchor_longest") * 1.000001 >= F.col("anchor_lowest") * (least / 100)))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = [against(blocks, reachable, _best_negatives(negatives, least),
                     "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
             for blocks in packed(anchors.drop("positives").join(chosen, "id"), "judged")]
    return _union(found).select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id",
                                "positive_score", "negative_score")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
