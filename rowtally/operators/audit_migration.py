"""Repairing the audit history that older runs left, with quarantine for what cannot be repaired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtally.functions.timestamps import stamp
from rowtally.functions.verdicts import diff_count, recon_status, run_status
from rowtally.schemas import AUDIT_COLUMNS


def _right_year(audit_id: Column, start: Column) -> Column:
    """The id with the calendar year of its run, where its stamp is wrong in the year alone.

    Ids of runs around New Year were once formed with the week-based year.
    """
    expected = stamp(start)
    only_year = ((F.length(audit_id) >= 14) & (F.right(audit_id, F.lit(10)) == F.right(expected, F.lit(10)))
                 & (F.right(audit_id, F.lit(14)) != expected))
    before = F.left(audit_id, F.length(audit_id) - 14)
    return F.when(F.coalesce(only_year, F.lit(False)), F.concat(before, expected)).otherwise(audit_id)


def corrected_history(audit: DataFrame) -> DataFrame:
    """Audit rows with verdicts that follow from their counts and ids that name their start; equal rows become one."""
    source, target = F.col("source_count"), F.col("target_count")
    return (audit.select(*AUDIT_COLUMNS)
            .withColumns({"diff_count": diff_count(source, target), "run_status": run_status(source, target),
                          "note": F.when(F.col("note") != "NULL", F.col("note")),
                          "recon_id": _right_year(F.col("recon_id"), F.col("recon_start")),
                          "batch_id": _right_year(F.col("batch_id"), F.col("recon_start"))})
            .withColumn("recon_status", recon_status(F.col("diff_count")))
            .select(*AUDIT_COLUMNS).distinct())


def migrate_history(audit: DataFrame) -> DataFrame:
    """Every corrected row with ``reason``: NULL if it stays, else why it is quarantined.

    'damaged_id': the two ids of a row differ.  'ambiguous_id': different rows share an
    id, and nothing tells which of them is right.  Applied to the rows that stay,
    the job changes nothing.
    """
    rows = corrected_history(audit)
    sound = F.col("batch_id").eqNullSafe(F.col("recon_id"))
    shared = (rows.where(sound).groupBy("recon_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select(F.col("recon_id").alias("shared_id")))
    reason = F.when(~sound, "damaged_id").when(F.col("shared_id").isNotNull(), "ambiguous_id")
    return (rows.join(shared, F.col("recon_id").eqNullSafe(F.col("shared_id")), "left").withColumn("reason", reason)
            .select(*AUDIT_COLUMNS, "reason"))
