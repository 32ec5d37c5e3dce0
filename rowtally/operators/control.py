"""The versioned control table: current cut-offs, their advance and the health of their history.

The control table is append-only: a task's current state is its row with the
highest version, and storing a new cut-off appends version + 1.  Identical
repeated rows (a write that was retried) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtally.functions.timestamps import DEFAULT_STEP_MINUTES, add_minutes, step_minutes, ntz

CONTROL_COLUMNS = ("task_name", "version", "last_upd_value", "recon_datetime", "source_db_type",
                   "audit_col_type", "recon_frequency_in_mins")


def control_read(control: DataFrame) -> DataFrame:
    """Each task's current row: cut-off, run time, engine as written and step (240 when unset).

    Columns: task_name, version, cutoff, recon_datetime, source_db_type, frequency_minutes.
    """
    current = control.groupBy("task_name").agg(F.max(F.struct(
        "version", "last_upd_value", "recon_datetime", "source_db_type", "recon_frequency_in_mins")).alias("c"))
    return current.select(
        "task_name",
        F.col("c.version").alias("version"),
        F.col("c.last_upd_value").alias("cutoff"),
        F.col("c.recon_datetime").alias("recon_datetime"),
        F.col("c.source_db_type").alias("source_db_type"),
        F.coalesce(F.col("c.recon_frequency_in_mins"), F.lit(DEFAULT_STEP_MINUTES)).cast("int").alias(
            "frequency_minutes"))


def cutoff_advance(control: DataFrame, profiles: DataFrame, minutes: int = DEFAULT_STEP_MINUTES) -> DataFrame:
    """Each task's next cut-off: one day on for AS400 DB2, else ``minutes`` on.

    The engine comes from the task's profile, or from the control row when the
    task has no config.  Columns: task_name, cutoff, step_minutes, next_cutoff.
    """
    cur = control_read(control)
    engines = profiles.select("task_name", F.col("source_engine").alias("profile_engine"))
    joined = cur.join(engines, "task_name", "left").withColumn(
        "engine", F.coalesce(F.col("profile_engine"), F.upper(F.col("source_db_type"))))
    step = step_minutes(F.col("engine"), minutes)
    return joined.select("task_name", "cutoff", step.alias("step_minutes"),
                         add_minutes(F.col("cutoff"), step).alias("next_cutoff"))


def next_control_rows(control: DataFrame, profiles: DataFrame, minutes: int, run_time,
                      tasks: DataFrame | None = None) -> DataFrame:
    """The rows one run at ``run_time`` appends: version + 1 at the advanced cut-off.

    Only tasks with config (a profile) are advanced, optionally limited to
    ``tasks`` (a ``task_name`` column).  A task that already holds a row
    written at ``run_time`` gets none, so storing the same run twice adds
    nothing.
    """
    cur = control_read(control)
    adv = cutoff_advance(control, profiles, minutes).select("task_name", "next_cutoff")
    prof = profiles.select("task_name", "source_engine", "audit_col_type")
    rows = cur.join(adv, "task_name").join(prof, "task_name")
    if tasks is not None:
        rows = rows.join(tasks.select("task_name").distinct(), "task_name", "left_semi")
    done = control.where(F.col("recon_datetime") == ntz(run_time)).select("task_name").distinct()
    rows = rows.join(done, "task_name", "left_anti")
    return rows.select(
        "task_name",
        (F.col("version") + 1).cast("bigint").alias("version"),
        F.col("next_cutoff").alias("last_upd_value"),
        ntz(run_time).alias("recon_datetime"),
        F.col("source_engine").alias("source_db_type"),
        "audit_col_type",
        F.lit(int(minutes)).cast("int").alias("recon_frequency_in_mins"))


def control_history_check(control: DataFrame) -> DataFrame:
    """Per task: distinct versions, repeated rows, version gaps and cut-offs that did not move forward."""
    per_task = control.groupBy("task_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("version").alias("versions"),
        F.max("version").alias("top"))
    distinct_rows = control.distinct().groupBy("task_name").agg(F.count(F.lit(1)).alias("distinct_rows"))
    by_version = control.groupBy("task_name", "version").agg(F.max("last_upd_value").alias("w"))
    w = Window.partitionBy("task_name").orderBy("version")
    steps = (by_version.withColumn("prev", F.lag("w").over(w))
             .groupBy("task_name").agg(
                 F.count_if(F.col("prev").isNotNull() & ~F.coalesce(F.col("w") > F.col("prev"), F.lit(False)))
                 .alias("backward_steps"),
                 F.min_by("w", "version").alias("first_cutoff"),
                 F.max_by("w", "version").alias("last_cutoff")))
    return (per_task.join(distinct_rows, "task_name").join(steps, "task_name")
            .select("task_name",
                    F.col("versions").cast("bigint").alias("versions"),
                    (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
                    (F.col("top") - F.col("versions")).cast("bigint").alias("missing_versions"),
                    F.col("backward_steps").cast("bigint").alias("backward_steps"),
                    "first_cutoff", "last_cutoff"))


def stale_tasks(control: DataFrame, profiles: DataFrame, now, k: int = 6) -> DataFrame:
    """Tasks whose stored cut-off lags ``now`` by more than ``k`` steps of their own frequency."""
    cur = control_read(control)
    engines = profiles.select("task_name", F.col("source_engine").alias("profile_engine"))
    cur = cur.join(engines, "task_name", "left").withColumn(
        "engine", F.coalesce(F.col("profile_engine"), F.upper(F.col("source_db_type"))))
    step = step_minutes(F.col("engine"), F.col("frequency_minutes"))
    lag_us = F.timestamp_diff("MICROSECOND", F.col("cutoff"), ntz(now))
    behind = F.when(lag_us <= 0, F.lit(0)).otherwise(F.floor(lag_us / (step.cast("bigint") * 60_000_000)))
    return (cur.select("task_name", "cutoff", step.alias("step_minutes"), behind.cast("bigint").alias("steps_behind"))
            .where(F.col("steps_behind") > k))


def task_inventory(config_lines: DataFrame, control: DataFrame, requests: DataFrame,
                   tables: DataFrame) -> DataFrame:
    """Every task known to config, control or requests, with what it lacks before it can run."""
    from rowtally.sources.config import SOURCE_PROFILE_FILE, TABLE_LIST_FILE

    cfg = config_lines.groupBy("task_name").agg(
        F.max((F.col("file_name") == TABLE_LIST_FILE).cast("int")).alias("list_flag"),
        F.max((F.col("file_name") == SOURCE_PROFILE_FILE).cast("int")).alias("profile_flag"))
    ctl = control.select("task_name").distinct().withColumn("has_control", F.lit(True))
    req = requests.groupBy("task_name").agg(F.count(F.lit(1)).alias("requests"))
    listed = tables.groupBy("task_name").agg(F.count(F.lit(1)).alias("listed_tables"))
    names = (cfg.select("task_name").union(ctl.select("task_name")).union(req.select("task_name")).distinct())
    out = (names.join(cfg, "task_name", "left").join(ctl, "task_name", "left")
           .join(req, "task_name", "left").join(listed, "task_name", "left"))
    has_list = F.coalesce(F.col("list_flag") == 1, F.lit(False))
    has_profile = F.coalesce(F.col("profile_flag") == 1, F.lit(False))
    has_control = F.coalesce(F.col("has_control"), F.lit(False))
    in_cfg = F.col("list_flag").isNotNull()
    n_req = F.coalesce(F.col("requests"), F.lit(0))
    status = (F.when(has_list & has_profile & has_control, F.lit("ready"))
              .when(has_control & ~in_cfg & (n_req == 0), F.lit("retired"))
              .when(~has_control & ~in_cfg & (n_req > 0), F.lit("unknown"))
              .otherwise(F.lit("incomplete")))
    return out.select("task_name", has_list.alias("has_list"), has_profile.alias("has_profile"),
                      has_control.alias("has_control"), n_req.cast("bigint").alias("requests"),
                      F.coalesce(F.col("listed_tables"), F.lit(0)).cast("bigint").alias("listed_tables"),
                      status.alias("status"))


def schema_steps(control: DataFrame, profiles: DataFrame) -> DataFrame:
    """The cut-off step of each source schema's task: its current frequency, one day for AS400 DB2.

    Columns: source_schema, step_minutes; schemas without a configured task are absent.
    """
    cur = control_read(control).select("task_name", "frequency_minutes", "source_db_type")
    p = profiles.select("task_name", "source_schema", "source_engine").where(F.col("source_schema").isNotNull())
    j = p.join(cur, "task_name", "left")
    engine = F.coalesce(F.upper(F.col("source_db_type")), F.col("source_engine"))
    freq = F.coalesce(F.col("frequency_minutes"), F.lit(DEFAULT_STEP_MINUTES))
    return (j.select("source_schema", step_minutes(engine, freq).alias("step_minutes"))
            .groupBy("source_schema").agg(F.min("step_minutes").alias("step_minutes")))
