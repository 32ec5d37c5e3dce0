"""Whole-table row counts taken from Parquet file footers, without reading any column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def footer_session(spark: SparkSession) -> SparkSession:
    """A session beside ``spark``, in the same application, whose Parquet scans answer counts from footers."""
    session = spark.newSession()
    listed = session.conf.get("spark.sql.sources.useV1SourceList").split(",")
    session.conf.set("spark.sql.sources.useV1SourceList", ",".join(s for s in listed if s.strip().lower() != "parquet"))
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return session


def stored_rows(session: SparkSession, path: str, by: tuple[str, ...] = ()) -> DataFrame:
    """How many rows the Parquet files below ``path`` hold, as ``row_count``.

    ``session`` comes from :func:`footer_session`.  ``by`` may name all partition
    columns of the folder, in their order, for one count per partition: where
    relations are partitions, that counts each of them whole.  Repeated rows and
    rows of nulls count; a table without rows gives 0, or no row with ``by``.
    """
    # A pushed count over no files at all is null.
    count = F.greatest(F.count(F.lit(1)), F.lit(0).cast("long"))
    return session.read.parquet(path).groupBy(*by).agg(count.alias("row_count"))
