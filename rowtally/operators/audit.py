"""Audit rows: building them for a run, and reading the audit history.

History analyses work on distinct rows (a retried run wrote some rows twice)
and recompute every verdict from the recorded counts, since older rows
carry a zero difference and PASSED whatever the counts were.  Per-table
orderings are window functions partitioned by (source_schema, source_table):
a partition holds one table's runs, never one table's data rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtally.functions.ids import recon_id
from rowtally.functions.timestamps import stamp
from rowtally.functions.verdicts import diff_count, recon_status, run_status
from rowtally.schemas import AUDIT_COLUMNS

CHECK_TYPE = "COUNT"
FILE_KIND = "part-files"


def audit_record(verdicts: DataFrame, profiles: DataFrame, job_start: Column) -> DataFrame:
    """The 24-column audit row of each reconciled table.

    ``verdicts`` holds task_name, table_name, replica_kind, target_system,
    target_table, audit_col, cutoff (the recorded cut-off or range start),
    the counts and verdicts.  ``job_start`` is a column or literal.
    """
    prof = profiles.select("task_name", "lake_db", "source_schema", "audit_col_type")
    v = verdicts.join(prof, "task_name", "left").withColumn("_j", job_start)
    rid = recon_id(F.col("task_name"), F.col("table_name"), F.col("_j"))
    return v.select(
        rid.alias("recon_id"),
        rid.alias("batch_id"),
        "lake_db",
        "source_schema",
        F.col("table_name").alias("source_table"),
        F.when(F.col("replica_kind") == "database", F.col("target_system")).otherwise(F.col("lake_db"))
        .alias("target_db"),
        "target_table",
        F.col("_j").alias("job_start"),
        F.col("_j").alias("recon_start"),
        F.lit(CHECK_TYPE).alias("check_type"),
        "source_count", "target_count", "diff_count",
        F.col("_j").alias("recorded_at"),
        F.lit(None).cast("string").alias("note"),
        F.lit(FILE_KIND).alias("file_kind"),
        F.lit(0).cast("bigint").alias("reject_count"),
        F.col("source_count").alias("rows_read"),
        F.col("target_count").alias("rows_written"),
        "run_status",
        "audit_col",
        "audit_col_type",
        F.col("cutoff").alias("last_upd_value"),
        "recon_status",
    )


def distinct_audit(audit: DataFrame) -> DataFrame:
    """Audit rows with exact repeats (all 24 columns, NULLs equal) collapsed."""
    return audit.select(*AUDIT_COLUMNS).distinct()


def with_true_verdict(audit: DataFrame) -> DataFrame:
    """Add true_diff, true_status and true_run_status recomputed from the recorded counts."""
    s, t = F.col("source_count"), F.col("target_count")
    return (audit.withColumn("true_diff", diff_count(s, t))
            .withColumn("true_status", recon_status(F.col("true_diff")))
            .withColumn("true_run_status", run_status(s, t)))


def audit_dedup(audit: DataFrame) -> DataFrame:
    """One row per distinct audit row, with how many input rows it collapses."""
    return (audit.groupBy(*AUDIT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .select("recon_id", "source_table", "job_start", "recon_start", "source_count", "target_count",
                    "recon_status", "copies"))


def audit_verdict_recheck(audit: DataFrame) -> DataFrame:
    """Distinct audit rows whose stored difference, status or run status disagrees with the counts."""
    r = with_true_verdict(distinct_audit(audit))
    wrong = (~F.col("diff_count").eqNullSafe(F.col("true_diff"))
             | ~F.col("recon_status").eqNullSafe(F.col("true_status"))
             | ~F.col("run_status").eqNullSafe(F.col("true_run_status")))
    return r.where(wrong).select("recon_id", "source_table", "job_start", "diff_count", "true_diff",
                                 "recon_status", "true_status", "run_status", "true_run_status")


_TABLE = ("source_schema", "source_table")


def _run_order() -> Window:
    """A table's runs in cut-off order, then start, then id; unknown values sort last.

    Rows a retried run wrote with the same id but different counts are
    ordered by their counts, so every evaluation orders them the same way.
    """
    return Window.partitionBy(*_TABLE).orderBy(*[F.col(c).asc_nulls_last() for c in (
        "last_upd_value", "recon_start", "recon_id", "source_count", "target_count")])


def latest_verdict_per_table(audit: DataFrame) -> DataFrame:
    """Each audited table's most recent result (by cut-off, then start, then id), status recomputed."""
    r = with_true_verdict(distinct_audit(audit))
    latest = r.groupBy(*_TABLE).agg(F.max(F.struct(
        "last_upd_value", "recon_start", "recon_id", "source_count", "target_count", "true_status")).alias("l"))
    return latest.select(*_TABLE, "l.last_upd_value", "l.recon_start", "l.source_count", "l.target_count",
                         "l.true_status")


def failure_streaks(audit: DataFrame, k: int = 2) -> DataFrame:
    """Maximal runs of consecutive recomputed failures of one table, at least ``k`` long."""
    r = with_true_verdict(distinct_audit(audit))
    order = _run_order()
    failed = F.col("true_status") == "FAILED"
    # Rows of one streak share (position - failures so far); passes break the sequence.
    r = (r.withColumn("_pos", F.row_number().over(order))
         .withColumn("_fails", F.sum(failed.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))))
    streaks = (r.where(failed).withColumn("_grp", F.col("_pos") - F.col("_fails"))
               .groupBy(*_TABLE, "_grp").agg(
                   F.min_by("last_upd_value", "_pos").alias("first_cutoff"),
                   F.max_by("last_upd_value", "_pos").alias("last_cutoff"),
                   F.count(F.lit(1)).alias("runs"),
                   F.max(F.abs("true_diff")).alias("max_abs_diff")))
    return streaks.where(F.col("runs") >= k).select(
        *_TABLE, "first_cutoff", "last_cutoff", F.col("runs").cast("bigint").alias("runs"),
        F.col("max_abs_diff").cast("bigint").alias("max_abs_diff"))


def audit_count_trend(audit: DataFrame) -> DataFrame:
    """How each table's audited source count moved between consecutive runs; drops are flagged."""
    r = distinct_audit(audit).where(F.col("source_count").isNotNull())
    order = Window.partitionBy(*_TABLE).orderBy(
        F.col("last_upd_value").asc_nulls_last(), F.col("recon_start").asc_nulls_last(), "source_count")
    r = r.withColumn("prev_count", F.lag("source_count").over(order))
    change = F.col("source_count") - F.col("prev_count")
    return r.select(*_TABLE, "last_upd_value", "recon_start", "source_count", "prev_count",
                    change.alias("change"), F.when(F.col("prev_count").isNotNull(), change < 0).alias("dropped"))


def task_health_daily(audit: DataFrame) -> DataFrame:
    """Per source schema and day of job start: runs, checks, failures, errors and the failing share."""
    r = with_true_verdict(distinct_audit(audit)).withColumn("day", F.to_date("job_start"))
    out = r.groupBy("source_schema", "day").agg(
        F.countDistinct("job_start").alias("runs"),
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("true_status") == "FAILED").alias("failed"),
        F.count_if(F.col("source_count").isNull() | F.col("target_count").isNull()).alias("errored"))
    return out.select("source_schema", "day", *[F.col(c).cast("bigint").alias(c) for c in
                                                 ("runs", "checks", "failed", "errored")],
                      (F.col("failed") / F.col("checks")).cast("double").alias("fail_share"))


def audit_gap_check(audit: DataFrame, schema_steps: DataFrame) -> DataFrame:
    """Gaps between consecutive audited cut-offs of a schema that exceed its task's step.

    ``schema_steps`` maps source_schema to step_minutes (one row per schema).
    """
    cuts = audit.select("source_schema", "last_upd_value").where(F.col("last_upd_value").isNotNull()).distinct()
    order = Window.partitionBy("source_schema").orderBy("last_upd_value")
    pairs = (cuts.join(schema_steps, "source_schema")
             .withColumn("gap_end", F.lead("last_upd_value").over(order))
             .where(F.col("gap_end").isNotNull()))
    gap_us = F.timestamp_diff("MICROSECOND", F.col("last_upd_value"), F.col("gap_end"))
    step_us = F.col("step_minutes").cast("bigint") * 60_000_000
    return (pairs.where(gap_us > step_us)
            .select("source_schema", F.col("last_upd_value").alias("gap_start"), "gap_end",
                    (F.floor(gap_us / step_us) - 1).cast("bigint").alias("missing_runs")))


def audit_id_check(audit: DataFrame) -> DataFrame:
    """Distinct audit rows whose id's trailing stamp disagrees with the recorded start."""
    r = distinct_audit(audit)
    st = F.when(F.length("recon_id") >= 14, F.substring("recon_id", -14, 14)).otherwise(F.col("recon_id"))
    r = r.withColumn("stamp", st).withColumn("expected", stamp(F.col("recon_start")))
    only_year = ((F.substring("stamp", 5, 10) == F.substring("expected", 5, 10))
                 & (F.substring("stamp", 1, 4) != F.substring("expected", 1, 4))
                 & F.regexp_like(F.col("stamp"), F.lit(r"^\d{14}$")))
    return (r.where(~F.col("stamp").eqNullSafe(F.col("expected")))
            .select("recon_id", "recon_start", "stamp", "expected",
                    F.coalesce(only_year, F.lit(False)).alias("wrong_year")))


def run_summary(audit: DataFrame) -> DataFrame:
    """One row per run (lake_db, source_schema, job_start): tables checked, passed, failed, errored."""
    r = distinct_audit(audit)
    tbl = F.col("source_table")
    out = r.groupBy("lake_db", "source_schema", "job_start").agg(
        F.countDistinct(tbl).alias("tables_checked"),
        F.countDistinct(F.when(F.col("recon_status") == "PASSED", tbl)).alias("passed"),
        F.countDistinct(F.when(F.col("recon_status") == "FAILED", tbl)).alias("failed"),
        F.countDistinct(F.when(F.col("source_count").isNull() | F.col("target_count").isNull(), tbl))
        .alias("errored"),
        F.min("recon_start").alias("first_start"),
        F.max("recon_start").alias("last_start"))
    return out.select("lake_db", "source_schema", "job_start",
                      *[F.col(c).cast("bigint").alias(c) for c in ("tables_checked", "passed", "failed", "errored")],
                      "first_start", "last_start")


def error_tables(audit: DataFrame, manifest: DataFrame) -> DataFrame:
    """Tables whose count could not be taken: in the audit history, or flagged in the manifest.

    A table that several tasks list appears once, with all its problems in alphabetical order.
    """
    r = distinct_audit(audit).where(F.col("source_count").isNull() | F.col("target_count").isNull())
    from_audit = r.groupBy(*_TABLE).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("audit").alias("origin"), *_TABLE, F.col("n").cast("string").alias("detail"))
    from_manifest = (manifest.where(F.col("problem").isNotNull())
                     .select(F.lit("manifest").alias("origin"), F.col("source_system").alias("source_schema"),
                             F.col("table_name").alias("source_table"), F.col("problem").alias("detail"))
                     .groupBy("origin", "source_schema", "source_table")
                     .agg(F.array_join(F.array_sort(F.collect_set("detail")), ",").alias("detail")))
    return from_audit.unionByName(from_manifest)
