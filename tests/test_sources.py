"""Config text files, JDBC readers on an in-process Derby database and catalog lake tables."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from rowtally.operators.manifest import config_lint, parse_config
from rowtally.sources.config import lookup_scan, manifest_scan, read_config_folder
from rowtally.sources.lake import lake_counts


def test_config_folder_lines_and_parse_rules(spark, tmp_path):
    task = tmp_path / "cfg" / "TASK_A"
    task.mkdir(parents=True)
    # Made-up config files for the test, with comments, CRLF endings and a repeated key.
    (task / "tables.txt").write_bytes(b"# tables\r\nORDERS  \r\n\r\nLINES\r\nORDERS\r\n")
    (task / "audit_cols.properties").write_text("ORDERS = stale\nORDERS=updated_at\nLINES=\nGHOST=updated_at\nnoequals\n")
    (task / "source.conn").write_text("DB_TYPE=oracle\nPASSWORD=made-up=secret\nTARGET=HIVE\nSCHEMA_NAME=S\n")
    lines = read_config_folder(spark, str(tmp_path / "cfg"))
    assert lines.where(F.col("file_name") == "tables.txt").count() == 5
    tables = {(r.table_name, r.list_position) for r in manifest_scan(lines).collect()}
    assert tables == {("ORDERS", 2), ("LINES", 4)}
    kv = {(r.file_name, r.key): (r.value, r.line_no) for r in lookup_scan(lines).collect()}
    assert kv[("audit_cols.properties", "ORDERS")] == ("updated_at", 2)
    assert kv[("audit_cols.properties", "LINES")] == ("", 3)
    assert kv[("audit_cols.properties", "noequals")] == ("", 5)
    assert kv[("source.conn", "PASSWORD")] == ("made-up=secret", 2)
    prof = parse_config(lines).profiles.collect()
    assert prof[0].source_engine == "ORACLE" and "PASSWORD" not in str(prof)
    issues = {(r.file_name, r.line_no): r.issue for r in config_lint(lines).collect()}
    assert issues[("tables.txt", 2)] == "trailing_space"
    assert issues[("audit_cols.properties", 1)] == "overridden_key"
    assert issues[("audit_cols.properties", 3)] == "empty_value"
    assert issues[("audit_cols.properties", 4)] == "unknown_table"


def test_lake_counts_from_catalog_tables(spark):
    db = f"lake_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    spark.createDataFrame([(dt.datetime(2024, 1, 1, 10),), (dt.datetime(2024, 1, 2, 10),), (None,)],
                          "updated_at timestamp_ntz").write.saveAsTable(f"{db}.orders")
    scopes = [{"task_name": "T", "table_name": "ORDERS", "target_system": db, "target_table": "orders",
               "audit_col": "updated_at", "grain": "date", "lower": None, "upper": dt.datetime(2024, 1, 1, 0, 0)},
              {"task_name": "T", "table_name": "GONE", "target_system": db, "target_table": "gone",
               "audit_col": None, "grain": "exact", "lower": None, "upper": dt.datetime(2024, 1, 1)}]
    got = {r.table_name: r.target_count for r in lake_counts(spark, scopes).collect()}
    assert got == {"ORDERS": 1, "GONE": None}
