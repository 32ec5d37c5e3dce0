"""Counts kept per input file, so that a run reads only files that are new or rewritten.

For every file the store keeps how many rows each table gains at which cut-off.
A count at any later cut-off is a sum over the files that are there, which also
takes back what removed and replaced files once contributed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtally.functions.predicates import resolve_columns, scope_bucket
from rowtally.functions.timestamps import add_minutes
from rowtally.operators.counts import (KEYS, REPLICA, SOURCE, Side, _restore_keys, audit_candidates, counted, delete_candidates,
                                       relation_names, replica_filters, scope_join, with_verdict)
from rowtally.session import persist_table

FILE = ("path", "modified", "size")
_COUNTS = "path string, modified timestamp, size long, task_name string, table_name string, due timestamp_ntz, n long"


def _plain(path: Column) -> Column:
    """A file's path without the scheme, which readers write with one or three slashes."""
    return F.regexp_replace(path, r"^file:/+", "/")


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The Parquet files below the paths with their time of change and size; no content is read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    return files.load(paths).select(F.col("path").alias("location"), _plain(F.col("path")).alias("path"), F.col("modificationTime").alias("modified"),
                                    F.col("length").alias("size"))


class IncrementalCounts:
    """Counts per file, written below one folder and brought up to date by each run of this object.

    Cut-offs may only move on by whole steps of their task; another step, or
    another manifest, needs a new folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.files: dict[str, DataFrame] = {}
        self.counts: dict[str, DataFrame] = {}
        self.files_read: dict[str, DataFrame] = {}

    def _count_files(self, rows: DataFrame, scopes: DataFrame, side: Side, names: dict) -> DataFrame:
        """Rows of each file by table and the first cut-off that includes them."""
        rows = rows.withColumns({"_path": _plain(F.col("_metadata.file_path")), "_modified": F.col("_metadata.file_modification_time"),
                                 "_size": F.col("_metadata.file_size")})
        joined = scope_join(rows, scopes.where(counted(scopes, side)), side, KEYS, names,
                            extra=(F.col("w0").alias("_w0"), F.col("step").alias("_step")))
        time_value, key_value = resolve_columns(rows, F.col("_audit"), audit_candidates(names))
        k = scope_bucket(time_value, key_value, F.col("_audit"), F.col("_grain"), F.col("_w0"), F.col("_step"))
        keep = k.isNotNull()
        if side is REPLICA:
            keep = keep & replica_filters(rows, F.col("_kind"), F.col("_dsn"), F.col("_del"), delete_candidates(names))
        due = _restore_keys(joined.withColumn("due", add_minutes(F.col("_w0"), k * F.col("_step"))).where(keep), rows, KEYS)
        return (due.groupBy(F.col("_path").alias("path"), F.col("_modified").alias("modified"), F.col("_size").alias("size"),
                            *KEYS, "due").agg(F.count(F.lit(1)).alias("n")))

    def update(self, side: Side, paths: list[str], schema, scopes: DataFrame) -> DataFrame:
        """Count the side's new and rewritten files, forget those that are gone, and return all counts per file.

        ``scopes`` come from :func:`rowtally.plans.series.grid_scopes`.  The files
        that were read are in ``files_read``.
        """
        version = f"{self.folder}/{side.name}-{uuid.uuid4().hex}"
        present = persist_table(list_files(self.spark, paths), f"{version}/files")
        known = self.counts.get(side.name)
        new = present if known is None else present.join(self.files[side.name], list(FILE), "left_anti")
        new = persist_table(new, f"{version}/read")
        names = relation_names(scopes)
        parts = [] if known is None else [known.join(present, list(FILE), "left_semi")]
        # Only names of files that this run has to read reach the driver.
        wanted = [r.location for r in new.select("location").toLocalIterator()]
        if wanted:
            parts.append(self._count_files(self.spark.read.schema(schema).parquet(*wanted), scopes, side, names))
        counts = reduce(DataFrame.unionByName, [p.select(*FILE, *KEYS, "due", "n") for p in parts]) if parts else (
            self.spark.createDataFrame([], _COUNTS))
        self.counts[side.name] = persist_table(counts, f"{version}/counts")
        self.files[side.name], self.files_read[side.name] = present, new
        return self.counts[side.name]


def incremental_verdicts(source: DataFrame, replica: DataFrame, scopes: DataFrame) -> DataFrame:
    """Counts and verdicts at the scopes' cut-offs (``w0``) from both sides' counts per file."""
    out = scopes.withColumn("cutoff", F.col("w0"))
    for counts, side, name in ((source, SOURCE, "source_count"), (replica, REPLICA, "target_count")):
        total = (counts.join(out.select(*KEYS, "cutoff"), list(KEYS)).where(F.col("due") <= F.col("cutoff"))
                 .groupBy(*KEYS).agg(F.sum("n").alias("_n")))
        out = (out.join(total, list(KEYS), "left")
               .withColumn(name, F.when(counted(out, side), F.coalesce(F.col("_n"), F.lit(0)))).drop("_n"))
    return with_verdict(out)
