"""Runnable commands: each takes a session and a folder of input tables and returns a DataFrame.

These are the service's entry points.  Each reads the Parquet tables it needs
from the folder (``recon_config_lines``, ``relation_catalog``,
``source_rows``, ``replica_rows``, ``recon_control``, ``recon_audit``,
``run_requests``), runs one operator or job with its default parameters, and
returns the result lazily.  Jobs that write (audit, control, snapshots) write
into a fresh store below the session's shared checkpoint folder, seeded with
the folder's audit and control history, so the input folder is only read.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtally.functions.timestamps import DEFAULT_STEP_MINUTES, ntz
from rowtally.operators import audit as audit_ops
from rowtally.operators import control as control_ops
from rowtally.operators import counts as count_ops
from rowtally.operators import diagnostics as diag_ops
from rowtally.operators import filters as filter_ops
from rowtally.functions.verdicts import diff_count, recon_status
from rowtally.operators import manifest as manifest_ops
from rowtally.operators import replica_state as state_ops
from rowtally.operators import requests as request_ops
from rowtally.operators.audit_migration import migrate_history
from rowtally.plans.reconcile import Reconciler, ReconInputs
from rowtally.session import new_work_dir, persist_table
from rowtally.sources import config as config_src
from rowtally.sources.footers import footer_session, stored_rows
from rowtally.sources.store import ReconStore
from rowtally.sources.tables import TABLE_NAMES, load_tables, read_table

# Defaults of the commands.
DEFAULT_TASK = "FLEET_CORE_DWH"
DEFAULT_JOB_START = dt.datetime(2026, 7, 1, 6, 0, 0)
DEFAULT_CUTOFF = dt.datetime(2026, 4, 30, 12, 0, 0)
DEFAULT_RANGE = (dt.date(2026, 4, 1), dt.date(2026, 4, 30))
DEFAULT_DSN = "EAST"
DEFAULT_NOW = dt.datetime(2026, 7, 1, 0, 0, 0)


def _cfg(spark, folder):
    return manifest_ops.parse_config(read_table(spark, folder, "recon_config_lines"))


# Validated manifests already written in this session, by input fingerprint.
_MANIFESTS: dict = {}
MANIFEST_INPUTS = ("recon_config_lines", "relation_catalog")


def _fingerprint(spark, folder) -> tuple:
    """Length and modification time of the manifest's input tables; a change means a rebuild."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in MANIFEST_INPUTS:
        p = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        fs = p.getFileSystem(conf)
        out.append((name, int(fs.getContentSummary(p).getLength()), int(fs.getFileStatus(p).getModificationTime())))
    return tuple(out)


def _manifest(spark, folder):
    """The folder's tables, parsed config and validated manifest.

    The manifest is written once per session and input version: later
    commands over unchanged config and catalog tables read the same table.
    """
    from rowtally.session import shared_dir
    from rowtally.sources.store import path_exists
    t = load_tables(spark, folder)
    key = (spark.sparkContext.applicationId, shared_dir(spark), folder, _fingerprint(spark, folder))
    hit = _MANIFESTS.get(key)
    if hit is not None and path_exists(spark, hit[1]):
        return t, hit[0], spark.read.parquet(hit[1])
    path = f"{new_work_dir(spark, 'manifest')}/manifest"
    cfg = manifest_ops.cache_config(manifest_ops.parse_config(t.config_lines))
    m = persist_table(manifest_ops.manifest_build(cfg, t.catalog), path)
    _MANIFESTS[key] = (cfg, path, count_ops.relation_names(m))
    return t, cfg, m


def _manifest_names(spark, folder):
    """Relation and column names of the whole manifest (a superset for any of its scopes), listed once."""
    from rowtally.session import shared_dir
    key = (spark.sparkContext.applicationId, shared_dir(spark), folder, _fingerprint(spark, folder))
    hit = _MANIFESTS.get(key)
    return hit[2] if hit is not None else True


def reconciler(spark: SparkSession, folder: str, kind: type[Reconciler] = Reconciler) -> Reconciler:
    """A reconciler over the folder's tables with a fresh store seeded from its history."""
    t, cfg, m = _manifest(spark, folder)
    root = new_work_dir(spark, "store")
    store = ReconStore(spark, root, audit_history=t.audit, control_history=t.control)
    inputs = ReconInputs(t.config_lines, t.catalog, t.source_rows, t.replica_rows)
    names = _manifest_names(spark, folder)
    return kind(spark, inputs, store, f"{root}/work", config=cfg, manifest=m,
                names=names if isinstance(names, dict) else None)


# -- config ------------------------------------------------------------------
def manifest_scan(spark: SparkSession, folder: str) -> DataFrame:
    return config_src.manifest_scan(read_table(spark, folder, "recon_config_lines"))


def lookup_scan(spark: SparkSession, folder: str) -> DataFrame:
    return config_src.lookup_scan(read_table(spark, folder, "recon_config_lines"))


def profile_scan(spark: SparkSession, folder: str) -> DataFrame:
    return config_src.profile_scan(read_table(spark, folder, "recon_config_lines"))


def audit_column_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return manifest_ops.audit_column_lookup(_cfg(spark, folder))


def target_routing(spark: SparkSession, folder: str) -> DataFrame:
    return manifest_ops.target_routing(_cfg(spark, folder))


def target_name_affix(spark: SparkSession, folder: str) -> DataFrame:
    return manifest_ops.target_name_affix(_cfg(spark, folder))


def target_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return manifest_ops.target_name_lookup(_cfg(spark, folder))


def manifest_build(spark: SparkSession, folder: str) -> DataFrame:
    _, _, m = _manifest(spark, folder)
    return manifest_ops.manifest_view(m)


def config_lint(spark: SparkSession, folder: str) -> DataFrame:
    return manifest_ops.config_lint(read_table(spark, folder, "recon_config_lines"))


# -- control -----------------------------------------------------------------
def control_read(spark: SparkSession, folder: str) -> DataFrame:
    return control_ops.control_read(read_table(spark, folder, "recon_control"))


def cutoff_advance(spark: SparkSession, folder: str) -> DataFrame:
    cfg = _cfg(spark, folder)
    return control_ops.cutoff_advance(read_table(spark, folder, "recon_control"), cfg.profiles, DEFAULT_STEP_MINUTES)


# -- counts ------------------------------------------------------------------
def _cutoff_scopes(spark, folder):
    t, cfg, m = _manifest(spark, folder)
    return t, cfg, m, count_ops.cutoff_scopes(m, t.control)


def _names(spark, folder):
    return _manifest_names(spark, folder)


def source_counts_union(spark: SparkSession, folder: str) -> DataFrame:
    t, _, _, scopes = _cutoff_scopes(spark, folder)
    return count_ops.source_counts_union(t.source_rows, scopes, _names(spark, folder))


def target_counts_union(spark: SparkSession, folder: str) -> DataFrame:
    t, _, _, scopes = _cutoff_scopes(spark, folder)
    return count_ops.target_counts_union(t.replica_rows, scopes, _names(spark, folder))


def count_pairing(spark: SparkSession, folder: str) -> DataFrame:
    t, _, _, scopes = _cutoff_scopes(spark, folder)
    return count_ops.count_pairing(t.source_rows, t.replica_rows, scopes, names=_names(spark, folder)).select(
        "task_name", "table_name", "source_count", "target_count")


def count_verdict(spark: SparkSession, folder: str) -> DataFrame:
    t, _, _, scopes = _cutoff_scopes(spark, folder)
    return count_ops.with_verdict(count_ops.count_pairing(t.source_rows, t.replica_rows, scopes,
                                                          names=_names(spark, folder))).select(
        "task_name", "table_name", "source_count", "target_count", "diff_count", "recon_status", "run_status")


def audit_record(spark: SparkSession, folder: str) -> DataFrame:
    t, cfg, _, scopes = _cutoff_scopes(spark, folder)
    verdicts = count_ops.with_verdict(count_ops.count_pairing(t.source_rows, t.replica_rows, scopes,
                                                              names=_names(spark, folder)))
    return audit_ops.audit_record(verdicts, cfg.profiles, ntz(DEFAULT_JOB_START))


# -- jobs --------------------------------------------------------------------
def reconcile_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return reconciler(spark, folder).reconcile_cutoff(DEFAULT_TASK, DEFAULT_STEP_MINUTES, DEFAULT_JOB_START)


def reconcile_range(spark: SparkSession, folder: str) -> DataFrame:
    lower, upper = DEFAULT_RANGE
    return reconciler(spark, folder).reconcile_range(DEFAULT_TASK, lower, upper, DEFAULT_JOB_START).select(
        "task_name", "table_name", "cutoff", "source_count", "target_count", "diff_count", "recon_status",
        "run_status")


def reconcile_mixed_targets(spark: SparkSession, folder: str) -> DataFrame:
    return reconciler(spark, folder).reconcile_mixed_targets(DEFAULT_STEP_MINUTES, DEFAULT_JOB_START)


def reconcile_all_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return reconciler(spark, folder).reconcile_all_tasks(DEFAULT_STEP_MINUTES, DEFAULT_JOB_START).select(
        "task_name", "table_name", "cutoff", "source_count", "target_count", "diff_count", "recon_status",
        "run_status")


def reconcile_requests(spark: SparkSession, folder: str) -> DataFrame:
    return reconciler(spark, folder).reconcile_requests(read_table(spark, folder, "run_requests"))


def reconcile_series(spark: SparkSession, folder: str) -> DataFrame:
    return reconciler(spark, folder).reconcile_series(DEFAULT_TASK, 12, DEFAULT_STEP_MINUTES)


def cutoff_catchup(spark: SparkSession, folder: str) -> DataFrame:
    return reconciler(spark, folder).cutoff_catchup(DEFAULT_TASK, DEFAULT_STEP_MINUTES, DEFAULT_NOW)


def first_divergent_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return reconciler(spark, folder).first_divergent_cutoff(DEFAULT_STEP_MINUTES)


def audit_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the default run's audit rows (twice, to show a retry adds nothing) and return the table."""
    rec = reconciler(spark, folder)
    t = load_tables(spark, folder)
    scopes = count_ops.cutoff_scopes(rec.manifest(), rec.store.control())
    verdicts = count_ops.with_verdict(count_ops.count_pairing(t.source_rows, t.replica_rows, scopes))
    rows = rec.store.snapshot_counts(audit_ops.audit_record(verdicts, rec.cfg.profiles, ntz(DEFAULT_JOB_START)),
                                     "audit-append")
    rec.store.append_audit(rows)
    rec.store.append_audit(rows)
    return rec.store.audit().select("recon_id", "source_table", "job_start", "source_count", "target_count",
                                    "diff_count", "run_status", "recon_status")


def control_update(spark: SparkSession, folder: str) -> DataFrame:
    """Append each configured task's next cut-off for the default run time (twice: the second adds nothing)."""
    rec = reconciler(spark, folder)
    for _ in range(2):
        control = rec.store.control()
        rec.store.append_control(control_ops.next_control_rows(control, rec.cfg.profiles, DEFAULT_STEP_MINUTES,
                                                               DEFAULT_JOB_START))
    return rec.store.control().select("task_name", "version", "last_upd_value", "recon_datetime",
                                      "source_db_type", "audit_col_type").distinct()


def count_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the source counts under the default run id (twice: the second replaces) and read them back."""
    from rowtally.functions.timestamps import as_datetime
    t, _, _, scopes = _cutoff_scopes(spark, folder)
    run_id = as_datetime(DEFAULT_JOB_START).strftime("%Y%m%d%H%M%S")
    store = ReconStore(spark, new_work_dir(spark, "snapshot"))
    counts = count_ops.source_counts_union(t.source_rows, scopes, _names(spark, folder)).select(
        "task_name", "table_name", "source_count")
    store.snapshot_counts(counts, run_id)
    return store.snapshot_counts(counts, run_id).select(F.col("snapshot_id").alias("run_id"), "task_name",
                                                        "table_name", "source_count")


def reconcile_restart(spark: SparkSession, folder: str) -> DataFrame:
    return reconciler(spark, folder).reconcile_restart(DEFAULT_TASK, DEFAULT_STEP_MINUTES, DEFAULT_JOB_START)


# -- filters -----------------------------------------------------------------
def cutoff_filter(spark: SparkSession, folder: str) -> DataFrame:
    return filter_ops.cutoff_filter(read_table(spark, folder, "source_rows"), DEFAULT_CUTOFF)


def cutoff_filter_seconds(spark: SparkSession, folder: str) -> DataFrame:
    return filter_ops.cutoff_filter_seconds(read_table(spark, folder, "source_rows"), DEFAULT_CUTOFF)


def cutoff_filter_date(spark: SparkSession, folder: str) -> DataFrame:
    return filter_ops.cutoff_filter_date(read_table(spark, folder, "source_rows"), DEFAULT_CUTOFF)


def cutoff_filter_key(spark: SparkSession, folder: str) -> DataFrame:
    return filter_ops.cutoff_filter_key(read_table(spark, folder, "source_rows"), DEFAULT_CUTOFF)


def range_filter(spark: SparkSession, folder: str) -> DataFrame:
    lower, upper = DEFAULT_RANGE
    return filter_ops.range_filter(read_table(spark, folder, "source_rows"), lower, upper)


def dsn_filter(spark: SparkSession, folder: str) -> DataFrame:
    return filter_ops.dsn_filter(read_table(spark, folder, "replica_rows"), DEFAULT_DSN)


def soft_delete_filter(spark: SparkSession, folder: str) -> DataFrame:
    return filter_ops.soft_delete_filter(read_table(spark, folder, "replica_rows"))


def target_scope_filter(spark: SparkSession, folder: str) -> DataFrame:
    t, _, _, scopes = _cutoff_scopes(spark, folder)
    return count_ops.target_scope_filter(t.replica_rows, scopes, _names(spark, folder))


def filtered_count(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return count_ops.filtered_count(t.catalog, t.source_rows, DEFAULT_CUTOFF)


def unfiltered_count(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return count_ops.unfiltered_count(t.catalog, t.source_rows, t.replica_rows)


def stored_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows each input table holds, from file footers alone: a cheap look at what has arrived before a run."""
    session = footer_session(spark)
    return reduce(DataFrame.unionByName, [
        stored_rows(session, f"{folder}/{name}.parquet").select(F.lit(name).alias("table_name"), "row_count")
        for name in TABLE_NAMES])


def lake_table_count(spark: SparkSession, folder: str) -> DataFrame:
    t, _, _, scopes = _cutoff_scopes(spark, folder)
    return count_ops.lake_table_count(t.replica_rows, scopes, _names(spark, folder))


def count_label(spark: SparkSession, folder: str) -> DataFrame:
    from rowtally.functions.ids import count_label as label, label_count, label_table
    counts = source_counts_union(spark, folder)
    lab = label(F.col("table_name"), F.col("source_count"))
    return counts.select("task_name", "table_name", lab.alias("label")).select(
        "task_name", "table_name", "label", label_table(F.col("label")).alias("decoded_table"),
        label_count(F.col("label")).alias("decoded_count"))


def grain_comparison(spark: SparkSession, folder: str) -> DataFrame:
    t, _, _, scopes = _cutoff_scopes(spark, folder)
    return count_ops.grain_comparison(t.source_rows, scopes)


def null_audit_rows(spark: SparkSession, folder: str) -> DataFrame:
    t, _, m = _manifest(spark, folder)
    return count_ops.null_audit_rows(t.source_rows, t.replica_rows, m)


# -- diagnostics -------------------------------------------------------------
def missing_in_replica(spark: SparkSession, folder: str) -> DataFrame:
    t, _, _, scopes = _cutoff_scopes(spark, folder)
    return diag_ops.missing_in_replica(t.source_rows, t.replica_rows, scopes, _names(spark, folder))


def extra_in_replica(spark: SparkSession, folder: str) -> DataFrame:
    t, _, _, scopes = _cutoff_scopes(spark, folder)
    return diag_ops.extra_in_replica(t.source_rows, t.replica_rows, scopes, _names(spark, folder))


def replica_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return diag_ops.replica_duplicate_keys(read_table(spark, folder, "replica_rows"))


def soft_delete_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return diag_ops.soft_delete_breakdown(read_table(spark, folder, "replica_rows"))


def dsn_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return diag_ops.dsn_breakdown(read_table(spark, folder, "replica_rows"))


def daily_count_diff(spark: SparkSession, folder: str) -> DataFrame:
    t, _, _, scopes = _cutoff_scopes(spark, folder)
    return diag_ops.daily_count_diff(t.source_rows, t.replica_rows, scopes, _names(spark, folder))


def replica_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    return diag_ops.replica_lag_profile(read_table(spark, folder, "replica_rows"))


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return diag_ops.approx_distinct_keys(t.source_rows, t.replica_rows)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    t, _, m = _manifest(spark, folder)
    return diag_ops.late_arrivals(t.replica_rows, t.control, m)


def row_value_diff(spark: SparkSession, folder: str) -> DataFrame:
    t, _, m = _manifest(spark, folder)
    return diag_ops.row_value_diff(t.source_rows, t.replica_rows, m)


def difference_causes(spark: SparkSession, folder: str) -> DataFrame:
    t, _, _, scopes = _cutoff_scopes(spark, folder)
    return state_ops.difference_causes(t.source_rows, t.replica_rows, scopes, _names(spark, folder))


def row_checksum_diff(spark: SparkSession, folder: str) -> DataFrame:
    t, _, m = _manifest(spark, folder)
    return state_ops.row_checksum_diff(t.source_rows, t.replica_rows, m)


def replica_settle_times(spark: SparkSession, folder: str) -> DataFrame:
    t, _, m = _manifest(spark, folder)
    return state_ops.replica_settle_times(t.source_rows, t.replica_rows, m)


def replica_repair_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write the changes that repair every replica as rows of its change feed, and return them.

    Replica relations that several sources feed are left out; the store's report
    ``unrepaired-replicas`` lists them.
    """
    t, _, m = _manifest(spark, folder)
    store = ReconStore(spark, new_work_dir(spark, "repair"))
    store.write_report("unrepaired-replicas", state_ops.replica_pairs(m).where("pairs > 1").select("target_db", "target_table", "pairs"))
    changes = state_ops.repair_changes(t.source_rows, t.replica_rows, m)
    feed = persist_table(state_ops.repair_feed(changes, t.replica_rows, ntz(DEFAULT_NOW)), f"{store.root}/feed")
    return feed.select("target_db", "target_table", "row_id", "op", "dsn", *state_ops.COMPARED)


def replica_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the compacted change feed, reconcile every task on it and compare with the feed as it was."""
    t, _, _, scopes = _cutoff_scopes(spark, folder)
    names = _names(spark, folder)
    compacted = persist_table(state_ops.compact_feed(t.replica_rows), f"{new_work_dir(spark, 'compacted')}/replica_rows")
    keys = list(count_ops.KEYS)
    before = count_ops.with_verdict(count_ops.count_pairing(t.source_rows, t.replica_rows, scopes, names=names))
    after = count_ops.target_counts_union(compacted, scopes, names).select(*keys, F.col("target_count").alias("count_after"))
    both = before.select(*keys, "source_count", F.col("target_count").alias("count_before"),
                         F.col("recon_status").alias("status_before")).join(after, keys)
    status = recon_status(diff_count(F.col("source_count"), F.col("count_after")))
    return both.select(*keys, "source_count", "count_before", "count_after", "status_before", status.alias("status_after"))


# -- requests and control history ----------------------------------------------
def run_request_parse(spark: SparkSession, folder: str) -> DataFrame:
    return request_ops.run_request_parse(read_table(spark, folder, "run_requests"),
                                         read_table(spark, folder, "recon_config_lines"))


def run_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    requests = read_table(spark, folder, "run_requests")
    lines = read_table(spark, folder, "recon_config_lines")
    parsed = request_ops.run_request_parse(requests, lines)
    return request_ops.run_identifiers(parsed, requests, config_src.manifest_scan(lines))


def task_inventory(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return control_ops.task_inventory(t.config_lines, t.control, t.requests, config_src.manifest_scan(t.config_lines))


def control_history_check(spark: SparkSession, folder: str) -> DataFrame:
    return control_ops.control_history_check(read_table(spark, folder, "recon_control"))


def stale_tasks(spark: SparkSession, folder: str) -> DataFrame:
    cfg = _cfg(spark, folder)
    return control_ops.stale_tasks(read_table(spark, folder, "recon_control"), cfg.profiles, DEFAULT_NOW, 6)


# -- audit history -----------------------------------------------------------
def audit_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return audit_ops.audit_dedup(read_table(spark, folder, "recon_audit"))


def audit_verdict_recheck(spark: SparkSession, folder: str) -> DataFrame:
    return audit_ops.audit_verdict_recheck(read_table(spark, folder, "recon_audit"))


def latest_verdict_per_table(spark: SparkSession, folder: str) -> DataFrame:
    return audit_ops.latest_verdict_per_table(read_table(spark, folder, "recon_audit"))


def failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return audit_ops.failure_streaks(read_table(spark, folder, "recon_audit"), 2)


def audit_count_trend(spark: SparkSession, folder: str) -> DataFrame:
    return audit_ops.audit_count_trend(read_table(spark, folder, "recon_audit"))


def task_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    return audit_ops.task_health_daily(read_table(spark, folder, "recon_audit"))


def audit_gap_check(spark: SparkSession, folder: str) -> DataFrame:
    cfg = _cfg(spark, folder)
    control = read_table(spark, folder, "recon_control")
    return audit_ops.audit_gap_check(read_table(spark, folder, "recon_audit"),
                                     control_ops.schema_steps(control, cfg.profiles))


def audit_id_check(spark: SparkSession, folder: str) -> DataFrame:
    return audit_ops.audit_id_check(read_table(spark, folder, "recon_audit"))


def audit_history_migrate(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corrected audit history as a table and return it.

    Rows that cannot be repaired go, with the reason, to the store's report ``quarantined-audit``.
    """
    store = ReconStore(spark, new_work_dir(spark, "migrated-audit"))
    rows = persist_table(migrate_history(read_table(spark, folder, "recon_audit")), f"{store.root}/judged")
    store.write_report("quarantined-audit", rows.where(F.col("reason").isNotNull()))
    return persist_table(rows.where(F.col("reason").isNull()).drop("reason"), store.audit_path)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audit_ops.run_summary(read_table(spark, folder, "recon_audit"))


def error_tables(spark: SparkSession, folder: str) -> DataFrame:
    t, _, m = _manifest(spark, folder)
    return audit_ops.error_tables(t.audit, m)


def audit_vs_current(spark: SparkSession, folder: str) -> DataFrame:
    t, _, m = _manifest(spark, folder)
    return count_ops.audit_vs_current(t.source_rows, t.replica_rows, m, t.audit)


# -- streams -----------------------------------------------------------------
def _stream_schema(spark, folder, name):
    return read_table(spark, folder, name).schema


def reconcile_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both row tables from the folder into grid counts and return the published verdicts."""
    from rowtally.plans.series import grid_scopes
    from rowtally.streaming.counts import start_reconcile_stream, table_stream
    rec = reconciler(spark, folder)
    scopes = grid_scopes(rec.manifest().where(F.col("task_name") == DEFAULT_TASK), rec.store.control(),
                         DEFAULT_STEP_MINUTES)
    src = table_stream(spark, folder, "source_rows", _stream_schema(spark, folder, "source_rows"))
    rep = table_stream(spark, folder, "replica_rows", _stream_schema(spark, folder, "replica_rows"))
    out = f"{rec.work_dir}/stream-verdicts"
    q = start_reconcile_stream(src, rep, scopes, 12, f"{rec.work_dir}/stream-checkpoint", out)
    q.awaitTermination()
    return spark.read.parquet(out).select("task_name", "table_name", "cutoff", "source_count", "target_count",
                                          "diff_count", "recon_status")


def replica_freshness_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream replica_rows from the folder and return each relation's freshness after the last batch."""
    from rowtally.streaming.counts import start_freshness_stream, table_stream
    work = new_work_dir(spark, "freshness")
    rep = table_stream(spark, folder, "replica_rows", _stream_schema(spark, folder, "replica_rows"))
    q = start_freshness_stream(rep, f"{work}/checkpoint", f"{work}/out")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/out")


def orphan_relations(spark: SparkSession, folder: str) -> DataFrame:
    t, _, m = _manifest(spark, folder)
    return diag_ops.orphan_relations(t.catalog, m)


def key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t, _, _, scopes = _cutoff_scopes(spark, folder)
    return diag_ops.key_coverage(t.source_rows, t.replica_rows, scopes, _names(spark, folder))
