"""Fixed schemas of the tables the service writes."""

from __future__ import annotations

from pyspark.sql import types as T

AUDIT_SCHEMA = T.StructType([
    T.StructField("recon_id", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("lake_db", T.StringType()),
    T.StructField("source_schema", T.StringType()),
    T.StructField("source_table", T.StringType()),
    T.StructField("target_db", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("job_start", T.TimestampNTZType()),
    T.StructField("recon_start", T.TimestampNTZType()),
    T.StructField("check_type", T.StringType()),
    T.StructField("source_count", T.LongType()),
    T.StructField("target_count", T.LongType()),
    T.StructField("diff_count", T.LongType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("note", T.StringType()),
    T.StructField("file_kind", T.StringType()),
    T.StructField("reject_count", T.LongType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("run_status", T.StringType()),
    T.StructField("audit_col", T.StringType()),
    T.StructField("audit_col_type", T.StringType()),
    T.StructField("last_upd_value", T.TimestampNTZType()),
    T.StructField("recon_status", T.StringType()),
])

CONTROL_SCHEMA = T.StructType([
    T.StructField("task_name", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("last_upd_value", T.TimestampNTZType()),
    T.StructField("recon_datetime", T.TimestampNTZType()),
    T.StructField("source_db_type", T.StringType()),
    T.StructField("audit_col_type", T.StringType()),
    T.StructField("recon_frequency_in_mins", T.IntegerType()),
])

AUDIT_COLUMNS = tuple(f.name for f in AUDIT_SCHEMA.fields)
CONTROL_COLUMNS = tuple(f.name for f in CONTROL_SCHEMA.fields)
