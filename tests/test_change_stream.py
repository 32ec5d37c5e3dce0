"""Live counts follow corrections and deletes, in whatever order changes arrive, over a restart."""

import datetime as dt

from pyspark.sql import functions as F

from rowtally import commands
from rowtally.plans.series import grid_scopes
from rowtally.streaming.changes import newest_changes, published_verdicts, start_change_stream
from rowtally.streaming.counts import file_stream


def test_contributions_are_taken_back(spark, sf0001, tmp_path):
    rec = commands.reconciler(spark, sf0001)
    scope = grid_scopes(rec.manifest(), rec.store.control()).where(
        "problem IS NULL AND replica_kind = 'database' AND audit_col = 'updated_at' AND grain = 'exact' AND dsn_value IS NOT NULL").limit(1).cache()
    s = scope.first()
    early, late = s.w0 - dt.timedelta(days=1), s.w0 + dt.timedelta(minutes=s.step)
    schema = rec.inputs.replica_rows.schema

    def land(*changes):
        """Made-up changes of one replica: (row_id, change_seq, op, updated_at, dsn)."""
        rows = [{"target_db": s.target_system, "target_table": s.target_table, "row_id": i, "change_seq": seq, "op": op,
                 "updated_at": at, "dsn": dsn} for i, seq, op, at, dsn in changes]
        full = [tuple(r.get(f.name) for f in schema) for r in rows]
        relaxed = type(schema)([type(f)(f.name, f.dataType, True) for f in schema])
        spark.createDataFrame(full, relaxed).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))

    def live():
        start_change_stream(file_stream(spark, str(tmp_path / "feed"), schema), rec.inputs.source_rows, scope, 3,
                            str(tmp_path / "progress"), str(tmp_path / "out")).awaitTermination()
        return [r.live_count for r in published_verdicts(spark, str(tmp_path / "out")).orderBy("cutoff").collect()]

    own = s.dsn_value
    land((1, 1, "I", early, own), (2, 2, "I", early, own), (3, 9, "D", early, own), (4, 3, None, early, own),
         (5, 4, "I", early, own), (6, 5, "I", early, own + "x"), (7, 6, "I", early, None))
    assert live() == [4, 4, 4]
    # Row 1 moves one step on, row 2 is deleted, row 3's older insert arrives late, row 4 repeats, row 5 loses its audit value.
    land((1, 11, "U", late, own), (2, 12, "D", early, own), (3, 7, "I", early, own), (4, 3, None, early, own),
         (5, 13, "U", None, own))
    assert live() == [1, 2, 2]
    assert live() == [1, 2, 2]
    # Row 2 is inserted again, twice in one batch; the newer change holds.
    land((2, 15, "U", late, own), (2, 14, "I", early, own))
    assert live() == [1, 3, 3]
    assert published_verdicts(spark, str(tmp_path / "out")).where(F.col("diff_count") != F.col("source_count") - F.col("live_count")).isEmpty()


def test_newest_changes_without_a_call_per_row(spark):
    """Made-up changes of 300,000 rows; one call of Python for each would take minutes."""
    keyed = spark.range(300_000).select(F.lit("t").alias("task_name"), F.lit("r").alias("table_name"), F.col("id").alias("row_id"))
    earlier = keyed.where("row_id % 2 = 0").withColumns({"change_seq": F.lit(5), "due": F.lit(10)})
    arrived = keyed.withColumns({"change_seq": F.when(F.col("row_id") % 4 == 0, 4).otherwise(6), "due": F.when(F.col("row_id") % 3 != 0, 20)})
    found = newest_changes(arrived, earlier)
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.due, r.was): r["count"] for r in found.groupBy("due", "was").count().collect()} == {
        (10, 10): 75_000, (20, 10): 50_000, (None, 10): 25_000, (20, None): 100_000, (None, None): 50_000}
