"""Session-level helpers: where the library may write, and how it joins small tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Most rows a side may have before it is no longer broadcast.  A manifest row is
# a few hundred bytes, so this keeps a broadcast side well under 100 MB.
BROADCAST_ROW_LIMIT = 200_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Runs write their snapshots, manifests and stores below it.  The library
    never invents a machine-local folder: a session without the setting is an
    error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; rowtally needs a shared folder to write to")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/rowtally/{name}-{uuid.uuid4().hex}"


def persist_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    This cuts the lineage of small derived tables (manifests, counts) so later
    stages neither recompute them nor see a live source change under them, and
    it gives the optimizer real size statistics for join planning.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most ``limit + 1`` rows."""
    return df.limit(limit + 1).count() <= limit


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` to a side expected to be small.

    The small side is broadcast only after its row count is checked; beyond
    the limit the join is left to the planner (sort-merge with adaptive skew
    splitting), so a manifest that grows with thousands of tasks still runs.
    """
    if row_count_at_most(small, limit):
        small = F.broadcast(small)
    return big.join(small, on, how)
