"""Claims: of runs that read the same control row, one goes on."""

import datetime as dt

from rowtally import commands
from rowtally.plans.simultaneous import ClaimingReconciler, task_outcomes
from rowtally.sources.store import read_small, write_new

TASK = "FLEET_CORE_DWH"
FIRST, SECOND = dt.datetime(2026, 7, 1, 6), dt.datetime(2026, 7, 1, 6, 0, 1)


def test_a_file_is_written_once(spark, tmp_path):
    path = str(tmp_path / "claim")
    assert write_new(spark, path, "one") and not write_new(spark, path, "two")
    assert read_small(spark, path) == "one"
    assert [p.name for p in tmp_path.iterdir() if not p.name.startswith(".")] == ["claim"]


def test_second_run_is_refused_and_the_first_can_be_repeated(spark, sf0001):
    rec = commands.reconciler(spark, sf0001, ClaimingReconciler)
    control = rec.store.control()
    starts = [rec._start_points(rec.single_run(TASK, at), control) for at in (FIRST, SECOND)]
    assert rec.admitted(starts[0]).count() == 1
    assert rec.admitted(starts[1]).count() == 0
    report = spark.read.parquet(rec.store.reports["refused-tasks-2026-07-01 06:00:01"]).first()
    assert (report.task_name, report.held_by) == (TASK, FIRST)
    # The holder stopped before it wrote anything: its repetition finishes the work, once.
    results = []
    for _ in range(2):
        rec.reconcile_cutoff(TASK, job_start=FIRST)
        results.append((task_outcomes(rec.store, rec.manifest()).where(f"task_name = '{TASK}'").first(), rec.store.audit().count()))
    assert results[0] == results[1] and results[0][0].job_start == FIRST
    # A run that starts later claims the next version.
    rec.reconcile_cutoff(TASK, job_start=SECOND)
    latest = task_outcomes(rec.store, rec.manifest()).where(f"task_name = '{TASK}'").first()
    assert (latest.job_start, latest.version) == (SECOND, results[0][0].version + 1)
