"""Runs write their audit and control rows once, restart cleanly and agree with each other."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowtally import commands
from rowtally.operators.counts import count_pairing, cutoff_scopes, with_verdict
from rowtally.plans.reconcile import ReconError
from rowtally.session import new_work_dir
from rowtally.sources.store import ReconStore
from rowtally.sources.tables import load_tables

J = dt.datetime(2026, 7, 1, 6, 0, 0)
TASK = "FLEET_CORE_DWH"


def fresh(spark, folder):
    return commands.reconciler(spark, folder)


def control_rows(rec, task=TASK):
    return rec.store.control().where(F.col("task_name") == task).distinct().count()


def test_cutoff_run_appends_once_and_advances(spark, sf001):
    rec = fresh(spark, sf001)
    before_audit = rec.store.audit().count()
    before_ctl = control_rows(rec)
    first = {r.table_name: tuple(r) for r in rec.reconcile_cutoff(TASK, 240, J).collect()}
    audit_after = rec.store.audit().count()
    assert audit_after == before_audit + len(first)
    assert control_rows(rec) == before_ctl + 1
    cur = rec.store.control().where(F.col("task_name") == TASK).orderBy(F.col("version").desc()).first()
    assert cur.recon_datetime == J
    start = next(iter(first.values()))[4]
    assert cur.last_upd_value == start + dt.timedelta(minutes=240)
    # A rerun with the same start time counts from the same cut-off and writes nothing.
    again = {r.table_name: tuple(r) for r in rec.reconcile_cutoff(TASK, 240, J).collect()}
    assert again == first
    assert rec.store.audit().count() == audit_after
    assert control_rows(rec) == before_ctl + 1


def test_restart_writes_only_missing_rows(spark, sf001):
    rec = fresh(spark, sf001)
    t = load_tables(spark, sf001)
    scopes = cutoff_scopes(rec.manifest().where(F.col("task_name") == TASK), rec.store.control())
    from rowtally.operators.audit import audit_record
    from rowtally.functions.timestamps import ntz
    rows = audit_record(with_verdict(count_pairing(t.source_rows, t.replica_rows, scopes)), rec.cfg.profiles,
                        ntz(J))
    # Made up for the test: the stopped run managed to write the audit row of one table only.
    rec.store.append_audit(rows.where(F.col("source_table") == "SERVICE_EVENT"))
    out = {r.table_name: r.written_now for r in rec.reconcile_restart(TASK, 240, J).collect()}
    assert out["SERVICE_EVENT"] is False
    assert sum(out.values()) == len(out) - 1
    ids = rec.store.audit().where(F.col("recon_id").endswith("_20260701060000"))
    assert ids.count() == ids.select("recon_id").distinct().count() == len(out)
    assert control_rows(rec) == rec.store.control().where(F.col("task_name") == TASK).select("version").distinct().count()


def test_missing_task_is_a_clear_error(spark, sf001):
    rec = fresh(spark, sf001)
    with pytest.raises(ReconError):
        rec.reconcile_cutoff("NO_SUCH_TASK", 240, J)


def test_series_equals_repeated_cutoff_counts(spark, sf001):
    rec = fresh(spark, sf001)
    t = load_tables(spark, sf001)
    series = rec.reconcile_series(TASK, 5, 240).collect()
    by_cut = {}
    for r in series:
        by_cut.setdefault(r.cutoff, {})[r.table_name] = (r.source_count, r.target_count)
    assert len(by_cut) == 5
    m = rec.manifest().where(F.col("task_name") == TASK)
    for cut, expected in by_cut.items():
        scopes = m.withColumns({"lower": F.lit(None).cast("timestamp_ntz"),
                                "upper": F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz"),
                                "cutoff": F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz")})
        got = {r.table_name: (r.source_count, r.target_count)
               for r in count_pairing(t.source_rows, t.replica_rows, scopes).collect()}
        assert got == expected
    counts = sorted((r.table_name, r.cutoff, r.source_count) for r in series)
    for a, b in zip(counts, counts[1:]):
        if a[0] == b[0]:
            assert b[2] >= a[2]


def test_catchup_matches_series_and_stops(spark, sf0001):
    rec = fresh(spark, sf0001)
    w0 = rec.store.control().where(F.col("task_name") == TASK).agg(F.max_by("last_upd_value", "version")).first()[0]
    until = w0 + dt.timedelta(hours=10)
    series = {(r.table_name, r.cutoff): tuple(r) for r in rec.reconcile_series(TASK, 3, 240).collect()}
    out = rec.cutoff_catchup(TASK, 240, until).collect()
    cuts = sorted({r.cutoff for r in out})
    assert cuts == [w0, w0 + dt.timedelta(hours=4), w0 + dt.timedelta(hours=8)]
    assert {(r.table_name, r.cutoff): tuple(r) for r in out} == series
    top = rec.store.control().where(F.col("task_name") == TASK).orderBy(F.col("version").desc()).first()
    assert top.last_upd_value == w0 + dt.timedelta(hours=12)
    assert rec.cutoff_catchup(TASK, 240, until).count() == 0


def test_all_tasks_equals_one_run_per_task(spark, sf0001):
    rec = fresh(spark, sf0001)
    fields = ("task_name", "table_name", "cutoff", "source_count", "target_count", "diff_count", "recon_status",
              "run_status")
    together = {(r.task_name, r.table_name): tuple(r[f] for f in fields)
                for r in rec.reconcile_all_tasks(240, J).collect()}
    tasks = sorted({k[0] for k in together})
    assert len(tasks) >= 2
    for task in tasks:
        single = fresh(spark, sf0001).reconcile_cutoff(task, 240, J)
        got = {(r.task_name, r.table_name): tuple(r[f] for f in fields) for r in single.collect()}
        assert got == {k: v for k, v in together.items() if k[0] == task}


def test_requests_resubmission_writes_once(spark, sf0001):
    rec = fresh(spark, sf0001)
    t = load_tables(spark, sf0001)
    before = rec.store.audit().count()
    out = rec.reconcile_requests(t.requests).collect()
    assert len({(r.request_id, r.table_name) for r in out}) == len(out)
    runs = rec.request_runs(t.requests)
    expected_ids = (runs.join(rec.manifest().select("task_name", "table_name"), "task_name")
                    .select(F.concat_ws("_", F.lit("RECON"), "task_name", "table_name",
                                        F.date_format("job_start", "yyyyMMddHHmmss"))).distinct().count())
    assert rec.store.audit().count() - before == expected_ids
    # Resubmitted requests (attempt 2) repeat their first submission's rows.
    by_req = {}
    for r in out:
        by_req.setdefault(r.request_id, set()).add((r.table_name, r.source_count, r.target_count))
    req = {r.request_id: (r.task_name, r.args, r.job_start) for r in t.requests.collect()}
    for a_id, a_rows in by_req.items():
        for b_id, b_rows in by_req.items():
            if req[a_id] == req[b_id]:
                assert a_rows == b_rows
    assert rec.rejected_requests(t.requests).count() > 0


def test_snapshot_is_read_back_and_replaced(spark, sf0001):
    store = ReconStore(spark, new_work_dir(spark, "snap-test"))
    df = spark.createDataFrame([("T", "A", 1), ("T", "B", None)], "task_name string, table_name string, source_count long")
    store.snapshot_counts(df, "r1")
    back = store.snapshot_counts(df, "r1")
    assert sorted((r.task_name, r.table_name, r.source_count) for r in back.collect()) == [("T", "A", 1), ("T", "B", None)]


def test_range_run_records_lower_bound_and_can_skip_the_advance(spark, sf0001):
    rec = fresh(spark, sf0001)
    before = control_rows(rec)
    out = rec.reconcile_range(TASK, "2026-02-01", "2026-03-01", J, advance=False).collect()
    assert {r.cutoff for r in out} == {dt.datetime(2026, 2, 1)}
    assert control_rows(rec) == before
    audited = rec.store.audit().where(F.col("recon_id").endswith("_20260701060000")).collect()
    assert len(audited) == len(out) and {r.last_upd_value for r in audited} == {dt.datetime(2026, 2, 1)}
    rec.reconcile_range(TASK, "2026-02-01", "2026-03-01", dt.datetime(2026, 7, 1, 7), advance=True)
    assert control_rows(rec) == before + 1
