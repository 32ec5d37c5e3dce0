"""Runs that may start at the same time on one store.

Two runs that read the same control row would both advance the task by the same
step.  Before a run counts anything it therefore claims, for each of its tasks,
the version that it starts from, by writing a file that must not exist yet.  Of
two runs one wins the task; the other leaves it alone, reports it and goes on
with its remaining tasks.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtally.functions.ids import recon_id
from rowtally.operators.control import control_read
from rowtally.plans.reconcile import Reconciler
from rowtally.sources.store import ReconStore, read_small, write_new


class ClaimingReconciler(Reconciler):
    """Runs like those of :class:`Reconciler` that share their store with other runs.

    A claim names the start time of the run that holds it, so a run that is
    repeated with its start time goes on where it stopped.  The tasks of a run
    that stopped half-way wait for that repetition.  Runs of one task that are
    executed together share the claim of the first.  Refused tasks go to the
    store's report ``refused-tasks-<start time>``, with the run that holds them.
    """

    def admitted(self, starts: DataFrame) -> DataFrame:
        first = starts.groupBy("task_name").agg(F.min(F.struct("base_version", F.col("job_start").cast("string"))).alias("f"))
        refused, own = [], None
        # One small file per task of the run, as many as the config has tasks.
        for task, (version, job_start) in first.toLocalIterator():
            own = min(own or job_start, job_start)
            path = f"{self.store.root}/claims/{quote(task, safe='')}/{version}"
            if not write_new(self.spark, path, job_start):
                holder = read_small(self.spark, path)
                if holder != job_start:
                    refused.append((task, version, job_start, holder))
        report = self.spark.createDataFrame(refused, "task_name string, base_version long, job_start string, held_by string")
        report = report.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("job_start", "held_by")})
        self.store.write_report(f"refused-tasks-{own}", report)
        return starts.join(F.broadcast(report.select("task_name")), "task_name", "left_anti") if refused else starts


def task_outcomes(store: ReconStore, manifest: DataFrame) -> DataFrame:
    """Each task's current control row, the run that wrote it and that run's audit rows.

    Columns: task_name, version, last_upd_value, job_start, audit_rows, passed.
    """
    current = control_read(store.control()).select("task_name", "version", F.col("cutoff").alias("last_upd_value"),
                                                   F.col("recon_datetime").alias("job_start"))
    expected = manifest.select("task_name", "table_name").join(current, "task_name").select(
        "task_name", recon_id(F.col("task_name"), F.col("table_name"), F.col("job_start")).alias("recon_id"))
    written = expected.join(store.audit().select("recon_id", "recon_status"), "recon_id").groupBy("task_name").agg(
        F.count(F.lit(1)).alias("audit_rows"), F.count_if(F.col("recon_status") == "PASSED").alias("passed"))
    return current.join(written, "task_name")
