"""Verdicts on a grid of cut-offs in one scan per side.

Counting at n successive cut-offs would take n scans.  Instead every row in
scope gets the index k of the first grid cut-off that includes it (cut-offs
are closed on the right), rows are counted per (table, k) with a partial
aggregate, and a running sum over each table's grid gives the cumulative
count at every cut-off.  The grid has n rows per table, so the window works
on output-sized data; data rows are never windowed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtally.functions.predicates import resolve_columns, scope_bucket
from rowtally.functions.timestamps import DEFAULT_STEP_MINUTES, add_minutes, as_datetime, ntz, step_minutes
from rowtally.functions.verdicts import diff_count, recon_status
from rowtally.operators.control import control_read
from rowtally.operators.counts import (KEYS, REPLICA, SOURCE, Side, _restore_keys, audit_candidates, counted,
                                       delete_candidates, relation_names, replica_filters, scope_join)

GRID_FLOOR = dt.datetime(2025, 1, 1)


def grid_scopes(manifest: DataFrame, control: DataFrame, minutes: int = DEFAULT_STEP_MINUTES) -> DataFrame:
    """Manifest rows of tasks with a control row, with the grid origin ``w0`` and the task's step."""
    cur = control_read(control).select("task_name", F.col("cutoff").alias("w0"))
    return (manifest.join(cur, "task_name")
            .withColumn("step", step_minutes(F.col("source_engine"), minutes))
            .withColumns({"lower": F.lit(None).cast("timestamp_ntz"), "upper": F.col("w0")}))


def bucket_counts(rows: DataFrame, scopes: DataFrame, side: Side, n: int | None, keys=KEYS,
                  names=True) -> DataFrame:
    """Rows per (key, k): k is the first grid cut-off ``w0 + k * step`` whose scope includes the row.

    Rows already in scope at ``w0`` get k = 0; with ``n`` set, rows first
    included at or after the n-th cut-off are dropped before the shuffle.
    """
    sc = scopes.where(counted(scopes, side))
    if names is True:
        names = relation_names(sc)
    joined = scope_join(rows, sc, side, keys, names, extra=(F.col("w0").alias("_w0"), F.col("step").alias("_step")))
    time_v, key_v = resolve_columns(rows, F.col("_audit"), audit_candidates(names))
    k = scope_bucket(time_v, key_v, F.col("_audit"), F.col("_grain"), F.col("_w0"), F.col("_step"))
    keep = k.isNotNull()
    if n is not None:
        keep = keep & (k < n)
    if side is REPLICA:
        keep = keep & replica_filters(rows, F.col("_kind"), F.col("_dsn"), F.col("_del"), delete_candidates(names))
    tagged = _restore_keys(joined.withColumn("_bucket", k).where(keep), rows, keys)
    return tagged.groupBy(*keys, F.col("_bucket").alias("k")).agg(F.count(F.lit(1)).alias("n"))


def series_counts(source_rows: DataFrame, replica_rows: DataFrame, scopes: DataFrame, n: int,
                  keys=KEYS) -> DataFrame:
    """Counts and verdicts at cut-offs ``w0 + k * step`` for k = 0..n-1, per scope key."""
    grid = scopes.select(*keys, "w0", "step", "problem", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("k"))
    names = relation_names(scopes)
    src = bucket_counts(source_rows, scopes, SOURCE, n, keys, names).withColumnRenamed("n", "_s")
    rep = bucket_counts(replica_rows, scopes, REPLICA, n, keys, names).withColumnRenamed("n", "_r")
    g = grid.join(src, [*keys, "k"], "left").join(rep, [*keys, "k"], "left")
    upto = Window.partitionBy(*keys).orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    s = F.sum(F.coalesce("_s", F.lit(0))).over(upto)
    r = F.sum(F.coalesce("_r", F.lit(0))).over(upto)
    out = g.select(*keys, "k", add_minutes(F.col("w0"), F.col("k") * F.col("step")).alias("cutoff"),
                   F.when(counted(g, SOURCE), s).cast("bigint").alias("source_count"),
                   F.when(counted(g, REPLICA), r).cast("bigint").alias("target_count"),
                   "step")
    out = out.withColumn("diff_count", diff_count(F.col("source_count"), F.col("target_count")))
    return out.withColumn("recon_status", recon_status(F.col("diff_count")))


def reconcile_series(source_rows: DataFrame, replica_rows: DataFrame, manifest: DataFrame, control: DataFrame,
                     task: str, n: int = 12, minutes: int = DEFAULT_STEP_MINUTES) -> DataFrame:
    """The verdicts n successive cut-off runs of ``task`` would give on today's data."""
    scopes = grid_scopes(manifest.where(F.col("task_name") == task), control, minutes)
    return series_counts(source_rows, replica_rows, scopes, n).select(
        "task_name", "table_name", "cutoff", "source_count", "target_count", "diff_count", "recon_status")


def first_divergent_cutoff(source_rows: DataFrame, replica_rows: DataFrame, manifest: DataFrame,
                           control: DataFrame, minutes: int = DEFAULT_STEP_MINUTES, floor=GRID_FLOOR,
                           names=True) -> DataFrame:
    """For each failing table, the earliest grid cut-off from which the counts differ at every step up to w.

    The grid runs back from the current cut-off w in steps (w - j * step, no
    earlier than ``floor``).  Rows are counted by the first grid point that
    includes them, so the difference of the counts changes only at points that
    gain rows.  Only those are kept: a table fails from the first of them after
    the last one without a difference.
    """
    cur = control_read(control).select("task_name", F.col("cutoff").alias("w"))
    sc = (manifest.join(cur, "task_name")
          .withColumn("step", step_minutes(F.col("source_engine"), minutes))
          .withColumn("last", F.floor(F.timestamp_diff("MINUTE", ntz(as_datetime(floor)), F.col("w"))
                                      / F.col("step")).cast("bigint"))
          .where(F.col("last") >= 0)
          .withColumn("w0", add_minutes(F.col("w"), -(F.col("last") * F.col("step"))))
          .withColumns({"lower": F.lit(None).cast("timestamp_ntz"), "upper": F.col("w")}))
    if names is True:
        names = relation_names(sc)
    gained = (bucket_counts(source_rows, sc, SOURCE, None, KEYS, names)
              .unionByName(bucket_counts(replica_rows, sc, REPLICA, None, KEYS, names).withColumn("n", -F.col("n"))))
    grid = sc.where(counted(sc, SOURCE) & counted(sc, REPLICA)).select(*KEYS, "w0", "step", "last")
    points = (gained.groupBy(*KEYS, "k").agg(F.sum("n").alias("n")).join(grid, list(KEYS)).where(F.col("k") <= F.col("last")))
    table = Window.partitionBy(*KEYS)
    upto = table.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    failing = (points.withColumn("diff", F.sum("n").over(upto))
               .withColumn("last_equal", F.max(F.when(F.col("diff") == 0, F.col("k"))).over(table))
               .where(F.col("last_equal").isNull() | (F.col("k") > F.col("last_equal")))
               .groupBy(*KEYS).agg(F.min(F.struct("k", "diff", "w0", "step")).alias("f")).select(*KEYS, "f.*"))
    first_bad = add_minutes(F.col("w0"), F.col("k") * F.col("step"))
    return failing.select(*KEYS, first_bad.alias("first_bad"),
                          F.when(F.col("k") > 0, add_minutes(F.col("w0"), (F.col("k") - 1) * F.col("step"))).alias("last_good"),
                          F.col("diff").cast("bigint").alias("diff_at_first"))
