"""Submitted run requests: parsing their command lines and forming their ids.

A request's command line is ``TASK``, ``TASK -f MINUTES`` or
``TASK INC yyyy-MM-dd yyyy-MM-dd``.  Parsing is column expressions over the
split tokens; malformed requests are kept with the reason they were rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtally.functions.ids import job_id, recon_id
from rowtally.functions.text import strip_edges
from rowtally.functions.timestamps import DEFAULT_STEP_MINUTES
from rowtally.sources.config import TABLE_LIST_FILE

RANGE_FLAG = "INC"
STEP_FLAG = "-f"
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
_INT_TEXT = r"^\d+$"


def _token(tokens, i):
    return F.when(F.size(tokens) > i, tokens.getItem(i))


def _date_token(t):
    return F.when(F.regexp_like(t, F.lit(_DATE_TEXT)), F.try_to_date(t, "yyyy-MM-dd"))


def run_request_parse(requests: DataFrame, config_lines: DataFrame) -> DataFrame:
    """One row per request: mode, step, range bounds, and whether it is valid (else why not).

    Columns: request_id, task_name, mode, step_minutes, lower, upper, valid, reason.
    """
    listed = (config_lines.where(F.col("file_name") == TABLE_LIST_FILE)
              .select(F.col("task_name").alias("_listed")).distinct())
    tokens = F.split(strip_edges(F.col("args")), r"\s+")
    r = (requests.withColumn("_tok", tokens)
         .join(listed, F.col("task_name") == F.col("_listed"), "left"))
    t0, t1, t2, t3 = (_token(F.col("_tok"), i) for i in range(4))
    lo, hi = _date_token(t2), _date_token(t3)
    step_ok = F.regexp_like(F.coalesce(t2, F.lit("")), F.lit(_INT_TEXT))
    step_val = F.when(step_ok, t2.try_cast("int"))
    is_range = F.coalesce(t1 == RANGE_FLAG, F.lit(False))
    is_step = F.coalesce(t1 == STEP_FLAG, F.lit(False))
    known = F.coalesce(t0 == F.col("task_name"), F.lit(False)) & F.col("_listed").isNotNull()
    reason = (F.when(~known, F.lit("unknown_task"))
              .when(is_range & (lo.isNull() | hi.isNull() | (lo > hi)), F.lit("bad_date"))
              .when(is_step & ~F.coalesce(step_val > 0, F.lit(False)), F.lit("bad_step")))
    valid = reason.isNull()
    mode = F.when(is_range, F.lit("range")).otherwise(F.lit("cutoff"))
    step = F.when(is_step, step_val).otherwise(F.lit(DEFAULT_STEP_MINUTES))
    return r.select(
        "request_id", "task_name",
        F.when(valid, mode).alias("mode"),
        F.when(valid, step).cast("int").alias("step_minutes"),
        F.when(valid & is_range, lo.cast("timestamp_ntz")).alias("lower"),
        F.when(valid & is_range, hi.cast("timestamp_ntz")).alias("upper"),
        valid.alias("valid"),
        reason.alias("reason"))


def run_identifiers(parsed: DataFrame, requests: DataFrame, tables: DataFrame) -> DataFrame:
    """The job id and per-table audit ids of each valid request; a resubmission gets the same ids."""
    ok = (parsed.where(F.col("valid")).select("request_id")
          .join(requests.select("request_id", "task_name", "job_start"), "request_id"))
    return ok.join(tables.select("task_name", "table_name"), "task_name").select(
        "request_id", "table_name",
        job_id(F.col("task_name"), F.col("job_start")).alias("job_id"),
        recon_id(F.col("task_name"), F.col("table_name"), F.col("job_start")).alias("recon_id"))
