"""The incremental reconciliation resumes from its checkpoint and ends equal to the batch grid."""

from pyspark.sql import functions as F

from rowtally import commands
from rowtally.plans.series import grid_scopes
from rowtally.streaming.counts import file_stream, start_freshness_stream, start_reconcile_stream

TASK = "FLEET_CORE_DWH"


def test_stream_restart_equals_series(spark, sf0001, tmp_path):
    rec = commands.reconciler(spark, sf0001)
    scopes = grid_scopes(rec.manifest().where(F.col("task_name") == TASK), rec.store.control(), 240)
    src, rep = rec.inputs.source_rows, rec.inputs.replica_rows
    src_dir, rep_dir = tmp_path / "src", tmp_path / "rep"
    # Rows land in two waves; the second wave holds rows landing late.
    src.where(F.col("row_id") % 2 == 0).write.mode("append").parquet(str(src_dir))
    rep.where(F.col("change_seq") % 2 == 0).write.mode("append").parquet(str(rep_dir))
    ckpt, out = str(tmp_path / "ckpt"), str(tmp_path / "out")

    def run():
        s = file_stream(spark, str(src_dir), src.schema, files_per_trigger=1)
        r = file_stream(spark, str(rep_dir), rep.schema, files_per_trigger=1)
        start_reconcile_stream(s, r, scopes, 6, ckpt, out).awaitTermination()
        return sorted(tuple(x) for x in spark.read.parquet(out).select(
            "task_name", "table_name", "cutoff", "source_count", "target_count", "diff_count", "recon_status").collect())

    first = run()
    src.where(F.col("row_id") % 2 == 1).write.mode("append").parquet(str(src_dir))
    rep.where(F.col("change_seq") % 2 == 1).write.mode("append").parquet(str(rep_dir))
    second = run()
    batch = sorted(tuple(x) for x in rec.reconcile_series(TASK, 6, 240).collect())
    assert second == batch
    assert first != second
    # A third run with nothing new changes nothing (no row counted twice).
    assert run() == batch


def test_freshness_stream(spark, sf0001, tmp_path):
    rep = spark.read.parquet(f"{sf0001}/replica_rows.parquet")
    d = tmp_path / "rep"
    rep.repartition(3).write.parquet(str(d))
    q = start_freshness_stream(file_stream(spark, str(d), rep.schema, files_per_trigger=1), str(tmp_path / "c"),
                               str(tmp_path / "o"))
    q.awaitTermination()
    got = {(r.target_db, r.target_table): (r.rows, r.max_seq) for r in spark.read.parquet(str(tmp_path / "o")).collect()}
    exp = {(r.target_db, r.target_table): (r.n, r.m) for r in rep.groupBy("target_db", "target_table").agg(
        F.count(F.lit(1)).alias("n"), F.max("change_seq").alias("m")).collect()}
    assert got == exp
