"""Reconciliation laws on a small made-up task: self-reconciliation passes, k removed rows give a difference of k."""

import datetime as dt

from pyspark.sql import functions as F

from rowtally import commands

W = dt.datetime(2024, 1, 15, 12, 0, 0)
TASK = "T_PROP"


def _config(spark, folder, history_folder):
    # Made-up config for the test: one Oracle task with three tables, one counted whole.
    lines = [("tables.txt", "A"), ("tables.txt", "B "), ("tables.txt", "C"), ("tables.txt", "# comment"),
             ("audit_cols.properties", "A=updated_at"), ("audit_cols.properties", "B = updated_at"),
             ("audit_cols.properties", "C="),
             ("source.conn", "DB_TYPE=ORACLE"), ("source.conn", "SCHEMA_NAME=SRC"), ("source.conn", "TARGET=HIVE"),
             ("source.conn", "DB_NAME=LK"), ("source.conn", "DB_NAME_ATT="), ("source.conn", "AUDIT_COL_TYPE=TIMESTAMP")]
    rows, counters = [], {}
    for f, line in lines:
        counters[f] = counters.get(f, 0) + 1
        rows.append((TASK, f, counters[f], line))
    spark.createDataFrame(rows, "task_name string, file_name string, line_no int, line string") \
        .write.parquet(f"{folder}/recon_config_lines.parquet")
    cols = ["row_id", "created_at", "updated_at", "change_key", "status", "amount", "payload"]
    rcols = ["change_seq", "row_id", "created_at", "updated_at", "change_key", "op", "dsn", "landed_at", "status",
             "amount", "payload"]
    cat = [("source", "SRC", t, "ORACLE", cols) for t in "ABC"] + [("replica", "LK_RAW", t, "HIVE", rcols) for t in "ABC"]
    spark.createDataFrame(cat, "side string, system_name string, table_name string, engine string, "
                               "column_names array<string>").write.parquet(f"{folder}/relation_catalog.parquet")
    spark.createDataFrame([(TASK, 1, W, W, "ORACLE", "TIMESTAMP", None)],
                          "task_name string, version bigint, last_upd_value timestamp_ntz, recon_datetime timestamp_ntz, "
                          "source_db_type string, audit_col_type string, recon_frequency_in_mins int") \
        .write.parquet(f"{folder}/recon_control.parquet")
    audit = spark.read.parquet(f"{history_folder}/recon_audit.parquet").limit(0)
    audit.write.parquet(f"{folder}/recon_audit.parquet")


def _source(spark):
    base = dt.datetime(2024, 1, 15, 0, 0)
    rows = []
    for i in range(60):
        t = "ABC"[i % 3]
        upd = base + dt.timedelta(minutes=23 * i)          # some after the cut-off
        if i % 11 == 0:
            upd = W                                        # exactly at the cut-off
        if i % 13 == 0:
            upd = None                                     # no audit value
        rows.append((i, "SRC", t, base, upd, None, "s", 1.0, "p"))
    return spark.createDataFrame(rows, "row_id long, source_schema string, table_name string, created_at timestamp_ntz, "
                                       "updated_at timestamp_ntz, change_key long, status string, amount double, "
                                       "payload string")


def _replica_from(src, drop_ids=()):
    r = src.where(~F.col("row_id").isin(list(drop_ids)) if drop_ids else F.lit(True))
    return r.select(F.col("row_id").alias("change_seq"), F.lit("LK_RAW").alias("target_db"),
                    F.col("table_name").alias("target_table"), "row_id", "created_at", "updated_at", "change_key",
                    F.lit("I").alias("op"), F.lit("EAST").alias("dsn"), F.col("created_at").alias("landed_at"),
                    "status", "amount", "payload")


def _folder(spark, tmp_path, data_root, drop_ids=()):
    folder = str(tmp_path / "tables")
    _config(spark, folder, str(data_root / "sf0.001"))
    src = _source(spark)
    src.write.parquet(f"{folder}/source_rows.parquet")
    _replica_from(src, drop_ids).write.parquet(f"{folder}/replica_rows.parquet")
    return folder


def _run(spark, folder):
    rec = commands.reconciler(spark, folder)
    return {r.table_name: r for r in rec.reconcile_cutoff(TASK, 240, dt.datetime(2024, 1, 16)).collect()}


def test_table_reconciles_with_itself(spark, tmp_path, data_root):
    out = _run(spark, _folder(spark, tmp_path, data_root))
    assert set(out) == {"A", "B", "C"}
    assert all(r.recon_status == "PASSED" and r.diff_count == 0 for r in out.values())
    src = _source(spark)
    in_scope_a = src.where((F.col("table_name") == "A") & (F.col("updated_at") <= W)).count()
    assert out["A"].source_count == in_scope_a
    assert out["C"].source_count == src.where(F.col("table_name") == "C").count()   # counted whole


def test_removing_k_rows_in_scope_gives_difference_k(spark, tmp_path, data_root):
    src = _source(spark)
    in_scope = [r.row_id for r in src.where((F.col("table_name") == "B") & (F.col("updated_at") <= W)).collect()]
    out_of_scope = [r.row_id for r in src.where((F.col("table_name") == "B") & (F.col("updated_at") > W)).collect()]
    drop = in_scope[:3] + out_of_scope[:2]
    out = _run(spark, _folder(spark, tmp_path, data_root, drop))
    assert out["B"].diff_count == 3 and out["B"].recon_status == "FAILED"
    assert out["A"].recon_status == "PASSED"
