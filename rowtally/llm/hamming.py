"""Exact nearest neighbours of binary codes by incremental multi-index hashing."""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtally.llm.token_files import mapped_numbers, write_numbers
from rowtally.session import join_small, new_work_dir, persist_table

SEGMENTS, SEGMENT_BITS = 4, 16
# Most index rows (16 bytes each) that are broadcast to be joined with what was found.
BROADCAST_ROWS = 500_000
# Codes in one file of the index (64 bytes each), and queries that a task takes.
CODES_PER_FILE, QUERIES_PER_TASK = 1_000_000, 1000
# Queries searched together, and codes compared with them at once.
_TOGETHER, _AT_ONCE = 128, 1 << 20


def sign_code(vector: Column) -> Column:
    """A 64-bit code of a vector: the signs of its components (missing ones count as negative).

    Vectors of more than 64 components are an error, as their code would leave some out.
    """
    bits = [F.when(F.get(vector, F.lit(i)) > 0, F.lit(1 << i if i < 63 else -(1 << 63))).otherwise(0) for i in range(64)]
    too_long = F.raise_error(F.lit("a sign code has 64 bits; the vector has more components")).cast("long")
    return F.when(F.size(vector) > 64, too_long).otherwise(sum(bits[1:], bits[0]))


def _segment(codes: np.ndarray, i: int) -> np.ndarray:
    return ((codes >> np.uint64(SEGMENT_BITS * i)) & np.uint64(0xFFFF)).astype(np.int64)


@lru_cache(maxsize=None)
def _flips(radius: int) -> np.ndarray:
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], dtype=np.int64)


def _write_file(folder: str):
    """Write codes and their smallest ids in the order of each segment, and where each value of a segment begins."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        codes, ids = rows["code"].to_numpy().view(np.uint64), rows["id"].to_numpy()
        number, segments = int(rows["file"].iloc[0]), [_segment(codes, i) for i in range(SEGMENTS)]
        orders = [np.argsort(s, kind="stable") for s in segments]
        write_numbers(folder, f"codes-{number}", np.concatenate([codes[o] for o in orders]))
        write_numbers(folder, f"ids-{number}", np.concatenate([ids[o] for o in orders]))
        write_numbers(folder, f"begins-{number}", np.concatenate(
            [np.cumsum(np.append(0, np.bincount(s, minlength=1 << SEGMENT_BITS))) for s in segments]))
        return pd.DataFrame({"file": [number]})
    return run


@lru_cache(maxsize=64)
def _file(folder: str, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return tuple(mapped_numbers(folder, f"{name}-{number}", kind).reshape(SEGMENTS, -1)
                 for name, kind in (("codes", np.uint64), ("ids", np.int64), ("begins", np.int64)))


class _Nearest:
    """The ``k`` nearest codes found so far for some queries, ties by smaller id, and the distance worth looking for."""

    def __init__(self, queries: np.ndarray, k: int):
        self.queries, self.k = queries, k
        self.bound = np.full(len(queries), 64)
        self.query, self.distance, self.id = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self.code = np.zeros(0, dtype=np.uint64)

    def compare(self, query: np.ndarray, begins: np.ndarray, ends: np.ndarray, codes: np.ndarray, ids: np.ndarray) -> None:
        """Compare each listed query with the codes from its begin to its end."""
        some = ends > begins
        query, begins, sizes = query[some], begins[some], (ends - begins)[some]
        done = np.cumsum(sizes)
        first = 0
        while first < len(query):
            last = max(first + 1, int(np.searchsorted(done, done[first] - sizes[first] + _AT_ONCE, side="right")))
            size = sizes[first:last]
            at = np.arange(size.sum()) + np.repeat(begins[first:last] - np.cumsum(size) + size, size)
            asked = np.repeat(query[first:last], size)
            distance = np.bitwise_count(codes[at] ^ self.queries[asked])
            near = np.flatnonzero(distance <= self.bound[asked])
            self._add(asked[near], distance[near].astype(np.int64), ids[at[near]], codes[at[near]])
            first = last

    def _add(self, *found: np.ndarray) -> None:
        query, distance, id_, code = (np.concatenate(both) for both in zip(
            (self.query, self.distance, self.id, self.code), found, strict=True))
        order = np.lexsort((id_, distance, query))
        again = (np.diff(query[order], prepend=-1) == 0) & (np.diff(code[order], prepend=code[order][:1]) == 0)
        order = order[~again]
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        last = order[rank == self.k - 1]
        self.bound[query[last]] = distance[last]
        order = order[rank < self.k]
        self.query, self.distance, self.id, self.code = query[order], distance[order], id_[order], code[order]


def _search(folder: str, files: list[int], k: int):
    """Look up each query's segments in every file with 0, 1, 2, ... flipped bits until its k-th distance is covered."""
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _TOGETHER):
                best = _Nearest(batch.column(0).slice(start, _TOGETHER).to_numpy().view(np.uint64), k)
                for number in files:
                    codes, ids, begins = _file(folder, number)
                    left, radius = np.arange(len(best.queries)), 0
                    while len(left) and SEGMENTS * len(_flips(radius)) < codes.shape[1]:
                        for i in range(SEGMENTS):
                            place = (_segment(best.queries[left], i)[:, None] ^ _flips(radius)).ravel()
                            best.compare(np.repeat(left, len(_flips(radius))), begins[i][place], begins[i][place + 1], codes[i], ids[i])
                        left = left[best.bound[left] > SEGMENTS * (radius + 1) - 1]
                        radius += 1
                    # More look-ups than codes: what is left is compared with all of them.
                    best.compare(left, np.zeros_like(left), np.full_like(left, codes.shape[1]), codes[0], ids[0])
                yield pa.RecordBatch.from_pydict({"query": best.queries[best.query].view(np.int64), "code": best.code.view(np.int64),
                                                  "distance": best.distance.astype(np.int32)})
    return run


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10, *, id_col: str = "vec_id",
                  code_col: str = "code") -> DataFrame:
    """The ``k`` rows with the smallest Hamming distance to each query, exact, ties by smaller id.

    Codes within distance 4r + 3 agree with the query in some segment up to r
    flipped bits.  So the search looks up all segments with 0, then 1, 2, ...
    flipped bits, and a query is finished once its k-th distance is covered.
    The index lies in files of the shared folder that tasks map into memory;
    queries are dealt to tasks, so look-ups are never rows of a table.

    Returns ``query_id``, ``rank`` from 1, ``neighbour_id`` and ``distance``; a
    query that is also a row finds itself.  Equal codes are searched once and
    keep only their k smallest ids, so a very common code costs no more than
    others.  Rows without id or code are neither found nor searched for.
    """
    folder = new_work_dir(rows.sparkSession, "nearest-codes")
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(code_col).cast("long").alias("code")).dropna()
    queries = queries.select(F.col(id_col).cast("long").alias("query_id"), F.col(code_col).cast("long").alias("query")).dropna()
    order = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    index = persist_table(rows.distinct().withColumn("n", order).where(F.col("n") <= k), f"{folder}/rows")
    codes = index.where("n = 1").select("id", "code")
    size = codes.count()
    file = F.pmod(F.xxhash64("code"), F.lit(1 + size // CODES_PER_FILE)).alias("file")
    files = [r.file for r in codes.select("*", file).groupBy("file").applyInPandas(_write_file(folder), "file long").collect()]
    asked = persist_table(queries.select("query").distinct(), f"{folder}/queries")
    # The k nearest rows have codes among the k nearest codes.
    found = persist_table(asked.repartition(1 + asked.count() // QUERIES_PER_TASK, "query").mapInArrow(
        _search(folder, files, min(k, size)), "query long, code long, distance int"), f"{folder}/found")
    nearest = F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))
    best = (join_small(found, index.select("id", "code"), "code", limit=BROADCAST_ROWS)
            .withColumn("rank", nearest).where(F.col("rank") <= k))
    return queries.join(best, "query").select("query_id", "rank", F.col("id").alias("neighbour_id"), "distance")
