"""Runs over many tables, folders of part files, repeated start times and moved cut-offs."""

import datetime as dt

from pyspark.sql import functions as F

from rowtally import commands
from rowtally.operators import counts as K
from rowtally.operators.manifest import cache_config, parse_config
from rowtally.operators.requests import run_request_parse
from rowtally.plans.series import grid_scopes
from rowtally.streaming.counts import file_stream, start_reconcile_stream

TASK = "FLEET_CORE_DWH"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_thousands_of_tables_still_read_few_columns(spark, sf0001):
    rec = commands.reconciler(spark, sf0001)
    scopes = K.cutoff_scopes(rec.manifest(), rec.store.control())
    more = scopes.crossJoin(spark.range(1, 2001)).withColumns({
        "task_name": F.concat("task_name", F.lit("#"), "id"), "target_table": F.concat("target_table", F.lit("#"), "id"),
        "table_name": F.concat("table_name", F.lit("#"), "id")}).drop("id")
    many = K.target_counts_union(rec.inputs.replica_rows, scopes.unionByName(more))
    assert "payload" not in many._jdf.queryExecution().executedPlan().toString()
    assert rows(many.where("NOT contains(task_name, '#')")) == rows(K.target_counts_union(rec.inputs.replica_rows, scopes))


def test_streams_read_tables_of_part_files(spark, sf0001, tmp_path):
    for name in ("recon_config_lines", "relation_catalog", "source_rows", "replica_rows", "recon_control", "recon_audit"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(2).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert rows(commands.reconcile_stream(spark, str(tmp_path))) == rows(commands.reconcile_series(spark, sf0001))
    assert commands.replica_freshness_stream(spark, str(tmp_path)).count() > 0


def test_stream_resumed_after_the_cutoff_moved_equals_series(spark, sf0001, tmp_path):
    rec = commands.reconciler(spark, sf0001)
    manifest, control = rec.manifest().where(F.col("task_name") == TASK), rec.store.control()
    source, replica = rec.inputs.source_rows, rec.inputs.replica_rows
    # An earlier cut-off than the stored one, so that rows lie beyond the first grid.
    earlier = control.withColumn("last_upd_value", F.expr("last_upd_value - INTERVAL 16 HOURS"))
    for wave, stored in enumerate((earlier, control)):
        source.where(F.col("row_id") % 2 == wave).write.mode("append").parquet(str(tmp_path / "source"))
        replica.where(F.col("row_id") % 2 == wave).write.mode("append").parquet(str(tmp_path / "replica"))
        start_reconcile_stream(
            file_stream(spark, str(tmp_path / "source"), source.schema), file_stream(spark, str(tmp_path / "replica"), replica.schema),
            grid_scopes(manifest, stored, 240), 3, str(tmp_path / "state"), str(tmp_path / "out")).awaitTermination()
    found = spark.read.parquet(str(tmp_path / "out")).select(
        "task_name", "table_name", "cutoff", "source_count", "target_count", "diff_count", "recon_status")
    assert rows(found) == rows(rec.reconcile_series(TASK, 3, 240))


def test_a_run_may_start_when_the_first_cutoff_was_stored(spark, sf0001):
    rec = commands.reconciler(spark, sf0001)
    control = rec.store.control().where(F.col("task_name") == TASK)
    first = control.orderBy("version").first()
    latest = control.agg(F.max("version")).first()[0]
    ran = rows(rec.reconcile_cutoff(TASK, 240, first.recon_datetime))
    assert len(ran) == rec.manifest().where(F.col("task_name") == TASK).count() > 0
    assert rows(rec.reconcile_cutoff(TASK, 240, first.recon_datetime)) == ran
    assert rec.store.control().where(F.col("task_name") == TASK).agg(F.max("version")).first()[0] == latest + 1


def test_runs_report_what_they_left_out(spark, sf0001):
    rec = commands.reconciler(spark, sf0001)
    rec.reconcile_all_tasks(240, dt.datetime(2026, 7, 2))
    requests = spark.read.parquet(f"{sf0001}/run_requests.parquet")
    rec.reconcile_requests(requests)
    for name, expected in (("unrunnable-tasks", rec.unrunnable_tasks()), ("rejected-requests", rec.rejected_requests(requests))):
        assert rows(spark.read.parquet(rec.store.reports[name])) == rows(expected)


def test_credentials_are_not_cached(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/recon_config_lines.parquet")
    assert cache_config(parse_config(lines)).lookups.where("upper(key) IN ('PASSWORD', 'USERNAME')").isEmpty()


def test_steps_may_have_any_number_of_digits(spark):
    lines = spark.createDataFrame([("T", "tables.txt", 1, "A")], "task_name string, file_name string, line_no int, line string")
    args = ["T -f 2000000000", "T -f 0000000240", "T -f 0", "T -f"]
    requests = spark.createDataFrame([(i, "T", a) for i, a in enumerate(args)], "request_id long, task_name string, args string")
    parsed = {r.request_id: (r.valid, r.step_minutes) for r in run_request_parse(requests, lines).collect()}
    assert parsed == {0: (True, 2000000000), 1: (True, 240), 2: (False, None), 3: (False, None)}
