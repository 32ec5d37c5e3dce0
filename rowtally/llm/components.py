"""Connected components of a link table, as rounds of joins and grouped minima."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtally.session import new_work_dir, persist_table


def _union_find(batches):
    """Replace a task's links by links from each node to the smallest node it reaches in them.

    The forest is emptied whenever it holds a million nodes, so memory stays
    bounded; later rounds join what one task saw in parts.
    """
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    def stars() -> pd.DataFrame:
        pairs = [(x, root(x)) for x in list(parent)]
        parent.clear()
        return pd.DataFrame([p for p in pairs if p[0] != p[1]], columns=["node", "low"], dtype="int64")

    for batch in batches:
        for a, b in zip(batch["node"].tolist(), batch["low"].tolist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        if len(parent) > 1_000_000:
            yield stars()
    yield stars()


def _finished(stars: DataFrame) -> bool:
    """Whether every node has one link and none leads to a node that has a link itself."""
    ends = (stars.select("node", F.lit(1).alias("links"), F.lit(0).alias("linked"))
            .unionByName(stars.select(F.col("low").alias("node"), F.lit(0).alias("links"), F.lit(1).alias("linked"))))
    return (ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("linked").alias("linked"))
            .where("links > 1 OR links = 1 AND linked = 1").isEmpty())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Give each linked node the smallest node it can reach: columns ``node``, ``component``.

    Each task first unites its own links (union-find), and few links meet in few
    tasks; rounds of large-star and small-star steps then join the trees across
    tasks until each is a star.
    Every step is a grouped minimum and a join, so a node with very many links
    is aggregated before the shuffle and its join partition can be split.
    Nodes without a link to another node get no row.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")
    start = (links.select(F.greatest(a, b).cast("long").alias("node"), F.least(a, b).cast("long").alias("low"))
             .where("node != low").hint("rebalance"))
    stars = persist_table(start.mapInPandas(_union_find, "node long, low long").distinct(), f"{folder}/0")
    step = 0
    while not _finished(stars):
        step += 1
        both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
        large = (both.join(lowest, "node").where("low > node")
                 .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())
        lowest = large.groupBy("node").agg(F.min("low").alias("least"))
        small = (large.join(lowest, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("least").alias("low")),
                                           F.struct(F.col("low").alias("node"), F.col("least").alias("low")))).alias("s"))
                 .select("s.*").where("node != low").distinct())
        stars = persist_table(small, f"{folder}/{step}")
    return stars.select("node", F.col("low").alias("component"))
