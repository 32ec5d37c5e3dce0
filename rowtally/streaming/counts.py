"""Keeping counts current as rows land, with Structured Streaming.

Both jobs read append-only file streams and keep only small aggregates as
state: one row per (table, side, grid index) for the reconciliation, one
row per replica relation for freshness.  No watermark is set, because a row
that lands days late must still count; the state stays small because its
keys are tables and grid points, not rows.  Progress (offsets and state)
lives in the checkpoint folder, so a restarted query resumes exactly where
it stopped without losing or double-counting rows.  Each micro-batch
publishes the complete current result with an idempotent overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtally.functions.predicates import resolve_columns, scope_bucket
from rowtally.functions.timestamps import add_minutes
from rowtally.functions.verdicts import diff_count, recon_status
from rowtally.operators.counts import (KEYS, REPLICA, SOURCE, Side, _restore_keys, audit_candidates, counted,
                                       delete_candidates, relation_names, replica_filters, scope_join)


def file_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    """An append-only Parquet file stream over ``folder`` (optionally only files matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """The stream of a table ``<folder>/<name>.parquet``, which is a single file or a folder of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return file_stream(spark, str(path.toString()), schema)
    return file_stream(spark, folder, schema, f"{name}.parquet")


def _tagged_buckets(rows: DataFrame, scopes: DataFrame, side: Side, names) -> DataFrame:
    sc = scopes.where(counted(scopes, side))
    joined = scope_join(rows, sc, side, KEYS, prune=names,
                        extra=(F.col("w0").alias("_w0"), F.col("step").alias("_step")))
    time_v, key_v = resolve_columns(rows, F.col("_audit"), audit_candidates(names))
    k = scope_bucket(time_v, key_v, F.col("_audit"), F.col("_grain"), F.col("_w0"), F.col("_step"))
    keep = k.isNotNull()
    if side is REPLICA:
        keep = keep & replica_filters(rows, F.col("_kind"), F.col("_dsn"), F.col("_del"), delete_candidates(names))
    due = add_minutes(F.col("_w0"), k * F.col("_step"))
    tagged = _restore_keys(joined.withColumn("due", due).where(keep), rows, KEYS)
    return tagged.select(*KEYS, "due", F.lit(side.name).alias("side"))


def on_grid(due_counts: DataFrame, grid: DataFrame, n: int) -> DataFrame:
    """Counts by the cut-off from which rows are due, as counts by index on the grid that starts at ``w0``."""
    late = F.timestamp_diff("MICROSECOND", F.col("w0"), F.col("due"))
    step = F.col("step").cast("bigint") * 60_000_000
    k = F.when(late <= 0, F.lit(0)).otherwise(F.floor((late - 1) / step) + 1).cast("bigint")
    return (due_counts.join(grid.select(*KEYS, "w0", "step"), list(KEYS)).withColumn("k", k).where(F.col("k") < n)
            .groupBy(*KEYS, "side", "k").agg(F.sum("rows").alias("rows")))


def grid_verdicts(bucket_counts: DataFrame, scopes: DataFrame, n: int) -> DataFrame:
    """Cumulative counts and verdicts on the grid from per-(table, side, k) row counts."""
    grid = scopes.select(*KEYS, "w0", "step", "problem", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("k"))
    wide = (bucket_counts.groupBy(*KEYS, "k")
            .agg(F.sum(F.when(F.col("side") == "source", F.col("rows"))).alias("_s"),
                 F.sum(F.when(F.col("side") == "replica", F.col("rows"))).alias("_r")))
    g = grid.join(wide, [*KEYS, "k"], "left")
    upto = Window.partitionBy(*KEYS).orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    out = g.select(*KEYS, add_minutes(F.col("w0"), F.col("k") * F.col("step")).alias("cutoff"),
                   F.when(counted(g, SOURCE), F.sum(F.coalesce("_s", F.lit(0))).over(upto)).cast("bigint")
                   .alias("source_count"),
                   F.when(counted(g, REPLICA), F.sum(F.coalesce("_r", F.lit(0))).over(upto)).cast("bigint")
                   .alias("target_count"))
    out = out.withColumn("diff_count", diff_count(F.col("source_count"), F.col("target_count")))
    return out.withColumn("recon_status", recon_status(F.col("diff_count")))


def start_reconcile_stream(source_stream: DataFrame, replica_stream: DataFrame, scopes: DataFrame, n: int,
                           checkpoint: str, output: str, trigger_once: bool = True):
    """Start the incremental reconciliation; verdicts are published to ``output`` after every batch.

    ``scopes`` comes from :func:`rowtally.plans.series.grid_scopes` and is
    static (the manifest and the grid origin).  State is kept by absolute
    cut-off time, rows beyond the grid's end included, so a query may resume from
    its checkpoint after the stored cut-off has moved by whole steps.  Another
    step needs a new checkpoint.  Returns the StreamingQuery.
    """
    names = relation_names(scopes)
    tagged = _tagged_buckets(source_stream, scopes, SOURCE, names).unionByName(
        _tagged_buckets(replica_stream, scopes, REPLICA, names))
    counts = tagged.groupBy(*KEYS, "side", "due").agg(F.count(F.lit(1)).alias("rows"))
    grid = scopes.select(*KEYS, "w0", "step", "problem")

    def publish(batch: DataFrame, epoch_id: int) -> None:
        grid_verdicts(on_grid(batch, grid, n), grid, n).write.mode("overwrite").parquet(output)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_freshness_stream(replica_stream: DataFrame, checkpoint: str, output: str, trigger_once: bool = True):
    """Start tracking each replica relation's rows, latest audit value, landing time and sequence."""
    agg = replica_stream.groupBy("target_db", "target_table").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.max("updated_at").alias("max_updated"),
        F.max("landed_at").alias("max_landed"),
        F.max("change_seq").alias("max_seq"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = (agg.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()
