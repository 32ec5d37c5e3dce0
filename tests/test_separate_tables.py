"""Counts of relations that are catalog tables of their own."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from rowtally.operators.counts import REPLICA
from rowtally.plans.separate_tables import table_counts

AT = dt.datetime(2026, 1, 1)
SCOPE = ("run_id string, task_name string, table_name string, target_system string, target_table string, audit_col string, "
         "grain string, lower timestamp_ntz, upper timestamp_ntz, replica_kind string, dsn_value string, delete_col string, "
         "problem string")


def test_many_tables_take_few_jobs(spark, tmp_path):
    database = f"own_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    # Table t<i> has i rows that count, one deleted, one of another system and one after the cut-off.
    rows = [(f"t{i}", AT + dt.timedelta(days=late), dsn, op) for i in range(40)
            for late, dsn, op in [(0, "A", "I")] * i + [(0, "A", "D"), (0, "B", "I"), (1, "A", "I")]]
    spark.createDataFrame(rows, "t string, updated_at timestamp_ntz, dsn string, op string").write.partitionBy("t").parquet(str(tmp_path / "rows"))
    for i in range(40):
        spark.sql(f"CREATE TABLE {database}.t{i} (updated_at timestamp_ntz, dsn string, op string) USING parquet LOCATION '{tmp_path}/rows/t=t{i}'")
    spark.sql(f"CREATE VIEW {database}.seen AS SELECT * FROM {database}.t7")
    spark.sql(f"CREATE TABLE {database}.bare USING parquet AS SELECT updated_at FROM {database}.t7")
    names = [*(f"t{i}" for i in range(40)), "seen", "bare", "gone"]
    tables = spark.createDataFrame([("replica", "S", n, f"{database}.{n}") for n in names],
                                   "side string, system_name string, table_name string, identifier string")
    scopes = spark.createDataFrame([("r", "T", n, "S", n, "updated_at", "exact", None, AT, kind, "A", "op", None)
                                    for n in names for kind in ["lake" if n == "t3" else "database"]], SCOPE)
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "counts")
    found = {r.table_name: r.n for r in table_counts(scopes, tables, REPLICA, "n").select("table_name", F.col("n")).collect()}
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found == {f"t{i}": i for i in range(40)} | {"t3": 5, "seen": 7, "bare": None, "gone": None}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) < 40
