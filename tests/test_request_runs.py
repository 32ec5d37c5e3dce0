"""Submitted runs of one task follow each other, and what does not run is reported."""

import datetime as dt

from pyspark.sql import functions as F

from rowtally import commands

TASK = "FLEET_CORE_DWH"
SCHEMA = "request_id long, task_name string, args string, job_start timestamp_ntz, attempt int"


def test_each_run_starts_where_the_one_before_it_ended(spark, sf0001):
    rec = commands.reconciler(spark, sf0001)
    lines = rec.inputs.config_lines
    # A configured task without a control row.
    rec.inputs.config_lines = lines.unionByName(lines.where(F.col("task_name") == TASK).withColumn("task_name", F.lit("NEW_TASK")))
    stored = rec.store.control().where(F.col("task_name") == TASK).orderBy(F.desc("version")).first()
    at = lambda hour, micro=0: dt.datetime(2026, 7, 2, hour, 0, 0, micro)
    requests = spark.createDataFrame([
        (5, TASK, f"{TASK} -f 60", at(3), 1),
        (2, TASK, TASK, at(1), 1),
        (9, TASK, TASK, at(1), 2),  # a resubmission
        (3, TASK, f"{TASK} INC 2026-04-01 2026-04-30", at(2), 1),
        (4, TASK, f"{TASK} -f 30", at(2, 5), 1),  # starts within the same second
        (6, "NEW_TASK", "NEW_TASK", at(1), 1),
        (7, TASK, f"{TASK} -f", at(4), 1)], SCHEMA)
    tables = rec.manifest().where(F.col("task_name") == TASK).count()
    found = rec.reconcile_requests(requests)
    cutoffs = {(r.request_id, r.mode, r.cutoff) for r in found.collect()}
    moved = lambda minutes: stored.last_upd_value + dt.timedelta(minutes=minutes)
    assert cutoffs == {(2, "cutoff", moved(0)), (9, "cutoff", moved(0)), (3, "range", dt.datetime(2026, 4, 1)),
                       (5, "cutoff", moved(480))}
    assert found.count() == 4 * tables
    reasons = {r.request_id: r.reason for r in spark.read.parquet(rec.store.reports["rejected-requests"]).collect()}
    assert reasons == {4: "same_second", 6: "no_control", 7: "bad_step"}

    def written():
        new = rec.store.control().where((F.col("task_name") == TASK) & (F.col("version") > stored.version))
        rows = [(r.version - stored.version, r.last_upd_value) for r in new.orderBy("version").collect()]
        ids = [r[0] for r in rec.store.audit().where(F.col("job_start") >= at(0)).select("recon_id").collect()]
        return rows, sorted(ids)

    rows, ids = written()
    assert rows == [(1, moved(240)), (2, moved(480)), (3, moved(540))]
    assert len(ids) == len(set(ids)) == 3 * tables
    # The same requests once more find their own rows and add nothing.
    assert {(r.request_id, r.mode, r.cutoff) for r in rec.reconcile_requests(requests).collect()} == cutoffs
    assert written() == (rows, ids)


def test_one_append_holds_an_audit_id_once(spark, sf0001):
    store = commands.reconciler(spark, sf0001).store
    row = store.audit().limit(1)
    new = row.withColumn("recon_id", F.lit("NEW"))
    store.append_audit(new.unionByName(new.withColumn("source_count", F.lit(-1).cast("long"))))
    assert [r.source_count for r in store.audit().where("recon_id = 'NEW'").collect()] == [-1]
