"""Reconciliation runs.

A run reconciles every listed table of a task in one job: the manifest is
built and written once, both sides are counted with one scan each (the
per-table scope joined in), the verdicts are snapshotted under the run id,
the audit rows are appended in one write and then the advanced cut-off is
appended to the control table.  Several runs (all tasks, or every submitted
request) share the same two scans: a run is just another key of the scope.

Restarts are safe: audit rows are skipped when their ``recon_id`` exists,
the control row when the task already holds one written at the run's start
time, and a run whose control row exists counts against the cut-off it
started from.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtally.functions.ids import job_id
from rowtally.functions.timestamps import DEFAULT_STEP_MINUTES, add_minutes, as_datetime, ntz, stamp, step_minutes
from rowtally.operators.audit import audit_record
from rowtally.operators.control import control_read
from rowtally.operators.counts import count_pairing, with_verdict
from rowtally.operators.manifest import ConfigViews, cache_config, manifest_build, parse_config
from rowtally.sources.config import TABLE_LIST_FILE
from rowtally.sources.store import ReconStore, written_by_runs
from rowtally.session import persist_table

RUN_KEYS = ("run_id", "task_name", "table_name")
RESULT_COLUMNS = ("task_name", "table_name", "target_system", "target_table", "cutoff", "source_count",
                  "target_count", "diff_count", "recon_status", "run_status")
RUN_COLUMNS = ("run_id", "task_name", "mode", "step_minutes", "lower", "upper", "job_start")


def _stamp(value) -> str:
    return as_datetime(value).strftime("%Y%m%d%H%M%S")


class ReconError(RuntimeError):
    """A run that cannot start (unknown task, no control row, no table list)."""


@dataclass
class ReconInputs:
    """The tables a reconciliation reads."""

    config_lines: DataFrame
    catalog: DataFrame
    source_rows: DataFrame
    replica_rows: DataFrame


class Reconciler:
    """Runs reconciliations of the configured tasks against one store."""

    def __init__(self, spark: SparkSession, inputs: ReconInputs, store: ReconStore, work_dir: str,
                 config: ConfigViews | None = None, manifest: DataFrame | None = None, names: dict | None = None):
        """``config``, ``manifest`` and its relation ``names`` may be passed when already built from the same inputs."""
        self.spark = spark
        self.inputs = inputs
        self.store = store
        self.work_dir = work_dir.rstrip("/")
        self.cfg: ConfigViews = config if config is not None else cache_config(parse_config(inputs.config_lines))
        self._manifest: DataFrame | None = manifest
        self._names = names
        self._runnable: DataFrame | None = None

    # -- manifest ---------------------------------------------------------
    def manifest(self) -> DataFrame:
        """The validated manifest, written once as a table under the work folder."""
        if self._manifest is None:
            self._manifest = persist_table(manifest_build(self.cfg, self.inputs.catalog),
                                           f"{self.work_dir}/manifest")
        return self._manifest

    def manifest_names(self) -> dict | None:
        """Relation and column names of the whole manifest, listed once (see ``relation_names``)."""
        if self._names is None:
            from rowtally.operators.counts import relation_names
            self._names = relation_names(self.manifest()) or {}
        return self._names or None

    def problems(self) -> DataFrame:
        """Manifest rows that cannot be counted, with the reason."""
        return self.manifest().where(F.col("problem").isNotNull()).select(
            "task_name", "table_name", "source_system", "target_system", "target_table", "problem")

    # -- run descriptions -------------------------------------------------
    def runnable_tasks(self) -> DataFrame:
        """Tasks with both a table list and a control row."""
        listed = (self.inputs.config_lines.where(F.col("file_name") == TABLE_LIST_FILE)
                  .select("task_name").distinct())
        self._runnable = listed.join(self.store.control().select("task_name").distinct(), "task_name")
        return self._runnable

    def unrunnable_tasks(self) -> DataFrame:
        """Tasks known to config or control that lack a table list or a control row."""
        listed = (self.inputs.config_lines.where(F.col("file_name") == TABLE_LIST_FILE)
                  .select("task_name").distinct().withColumn("has_list", F.lit(True)))
        ctl = self.store.control().select("task_name").distinct().withColumn("has_control", F.lit(True))
        known = self.inputs.config_lines.select("task_name").union(ctl.select("task_name")).distinct()
        out = known.join(listed, "task_name", "left").join(ctl, "task_name", "left").select(
            "task_name", F.coalesce("has_list", F.lit(False)).alias("has_list"),
            F.coalesce("has_control", F.lit(False)).alias("has_control"))
        return out.where(~(F.col("has_list") & F.col("has_control")))

    def _check_task(self, task: str) -> dict:
        """Refuse a task without a table list or a control row; return its relation names.

        One small job reads the names and whether the task has a control row.
        """
        from rowtally.operators.counts import listed_names, names_from_row
        listed = listed_names(self.manifest().where(F.col("task_name") == task))
        stored = (self.store.control().where(F.col("task_name") == task)
                  .agg(*[F.lit(None).cast(f.dataType).alias(f.name) for f in listed.schema.fields],
                       F.count(F.lit(1)).alias("versions")))
        rows = listed.withColumn("versions", F.lit(None).cast("bigint")).unionByName(stored).collect()
        names = next(r for r in rows if r["versions"] is None)
        if not names["scope_rows"]:
            raise ReconError(f"task {task!r} has no {TABLE_LIST_FILE} (or lists no table)")
        if not next(r["versions"] for r in rows if r["versions"] is not None):
            raise ReconError(f"task {task!r} has no control row; refusing to guess a cut-off")
        return names_from_row(names)

    def single_run(self, task: str, job_start, minutes: int = DEFAULT_STEP_MINUTES, mode: str = "cutoff",
                   lower=None, upper=None) -> DataFrame:
        """A one-row run description."""
        j = ntz(as_datetime(job_start))
        lo = ntz(as_datetime(lower).date()) if lower is not None else F.lit(None).cast("timestamp_ntz")
        hi = ntz(as_datetime(upper).date()) if upper is not None else F.lit(None).cast("timestamp_ntz")
        return self.spark.range(1).select(
            job_id(F.lit(task), j).alias("run_id"), F.lit(task).alias("task_name"), F.lit(mode).alias("mode"),
            F.lit(int(minutes)).alias("step_minutes"), lo.alias("lower"), hi.alias("upper"),
            j.alias("job_start"))

    # -- execution --------------------------------------------------------
    def _start_points(self, runs: DataFrame, control: DataFrame) -> DataFrame:
        """Each run with the cut-off and version it starts from.

        Normally that is the task's current row.  When the task already holds
        the control row this run writes (same start time), the run is being
        repeated: it starts from the version below that row.  Several new runs
        of one task follow each other by start time, so each begins where the
        steps of those before it lead.
        """
        own = (written_by_runs(control).groupBy("task_name", F.col("recon_datetime").alias("job_start"))
               .agg(F.min("version").alias("own_version")))
        versions = control.select("task_name", "version", "last_upd_value").distinct()
        profiles = self.cfg.profiles.select("task_name", "source_engine", "audit_col_type")
        stored = control_read(control).select("task_name", F.upper("source_db_type").alias("stored_engine"))
        r = (runs.join(own, ["task_name", "job_start"], "left").join(profiles, "task_name", "left")
             .join(stored, "task_name", "left").withColumn("engine", F.coalesce("source_engine", "stored_engine"))
             .withColumn("step", step_minutes(F.col("engine"), F.col("step_minutes"))))
        new = F.col("own_version").isNull()
        before = (Window.partitionBy("task_name").orderBy("job_start", "run_id")
                  .rowsBetween(Window.unboundedPreceding, -1))
        r = r.withColumns({name: F.when(new, F.coalesce(F.sum(F.when(new, amount)).over(before), F.lit(0))).otherwise(0)
                           for name, amount in (("runs_before", F.lit(1)), ("minutes_before", F.col("step")))})
        prior = (r.join(versions, "task_name")
                 .where(F.col("own_version").isNull() | (F.col("version") < F.col("own_version")))
                 .groupBy("run_id").agg(F.max(F.struct("version", "last_upd_value")).alias("p")))
        return r.join(prior, "run_id").select(
            *RUN_COLUMNS, (F.col("p.version") + F.col("runs_before")).alias("base_version"),
            add_minutes(F.col("p.last_upd_value"), F.col("minutes_before")).alias("stored_cutoff"),
            "engine", "audit_col_type", "step")

    def count_pairs(self, scopes: DataFrame, names) -> DataFrame:
        """Scopes with the counts of both sides."""
        return count_pairing(self.inputs.source_rows, self.inputs.replica_rows, scopes, RUN_KEYS, names)

    def _scopes(self, runs: DataFrame) -> DataFrame:
        is_range = F.col("mode") == "range"
        return (self.manifest().join(runs.select(*RUN_COLUMNS, "stored_cutoff"), "task_name")
                .withColumns({
                    "lower": F.when(is_range, F.col("lower")),
                    "upper": F.when(is_range, F.col("upper")).otherwise(F.col("stored_cutoff")),
                    "cutoff": F.when(is_range, F.col("lower")).otherwise(F.col("stored_cutoff")),
                }))

    def admitted(self, starts: DataFrame) -> DataFrame:
        """The runs, with their start points, that may go on; here all of them."""
        return starts

    def execute(self, runs: DataFrame, advance: bool = True, label: str = "runs", names=True) -> DataFrame:
        """Run every described run in one job and return its per-table verdicts.

        ``runs`` has columns run_id, task_name, mode ('cutoff' or 'range'),
        step_minutes, lower, upper and job_start.  The returned rows are the
        persisted snapshot, so repeated actions see the same counts.
        ``names`` are the relation names to prune the scans to (see
        :func:`rowtally.operators.counts.relation_names`).
        """
        control = self.store.control()
        starts = self.admitted(persist_table(self._start_points(runs, control),
                                             f"{self.work_dir}/starts-{uuid.uuid4().hex}"))
        scopes = self._scopes(starts)
        pairs = with_verdict(self.count_pairs(scopes, names))
        keep = ("run_id", "task_name", "table_name", "mode", "job_start", "replica_kind", "target_system",
                "target_table", "audit_col", "cutoff", "source_count", "target_count", "diff_count",
                "recon_status", "run_status")
        snap = self.store.snapshot_counts(pairs.select(*keep), label)
        bound = names.get("scope_rows") if isinstance(names, dict) else None
        self.store.append_audit(audit_record(snap, self.cfg.profiles, F.col("job_start")), bound)
        if advance:
            self.store.append_control(self._control_rows(starts))
        return snap

    def _control_rows(self, starts: DataFrame) -> DataFrame:
        """The control row that each run stores: one version and one step on from where it started."""
        return starts.select(
            "task_name",
            (F.col("base_version") + 1).cast("bigint").alias("version"),
            add_minutes(F.col("stored_cutoff"), F.col("step")).alias("last_upd_value"),
            F.col("job_start").alias("recon_datetime"),
            F.col("engine").alias("source_db_type"),
            "audit_col_type",
            F.col("step_minutes").cast("int").alias("recon_frequency_in_mins"))

    # -- the jobs ---------------------------------------------------------
    def reconcile_cutoff(self, task: str, minutes: int = DEFAULT_STEP_MINUTES, job_start=None) -> DataFrame:
        """Reconcile one task up to its stored cut-off, audit, and advance the cut-off by ``minutes``."""
        names = self._check_task(task)
        snap = self.execute(self.single_run(task, job_start, minutes), label=f"cutoff-{task}-{_stamp(job_start)}",
                            names=names)
        return snap.select(*RESULT_COLUMNS)

    def reconcile_range(self, task: str, lower, upper, job_start=None, minutes: int = DEFAULT_STEP_MINUTES,
                        advance: bool = True) -> DataFrame:
        """Reconcile one task over lower..upper (midnights, inclusive); the audit records ``lower``."""
        names = self._check_task(task)
        runs = self.single_run(task, job_start, minutes, "range", lower, upper)
        snap = self.execute(runs, advance=advance, label=f"range-{task}-{_stamp(job_start)}", names=names)
        return snap.select(*RESULT_COLUMNS)

    def reconcile_tasks(self, tasks: DataFrame, minutes: int = DEFAULT_STEP_MINUTES, job_start=None,
                        label: str = "tasks") -> DataFrame:
        """Reconcile every task in ``tasks`` (a task_name column) at its own cut-off, in one job."""
        j = ntz(as_datetime(job_start))
        runnable = tasks if tasks is self._runnable else tasks.select("task_name").distinct().join(
            self.runnable_tasks(), "task_name")
        runs = (runnable.select("task_name").distinct()
                .select(job_id(F.col("task_name"), j).alias("run_id"), "task_name",
                        F.lit("cutoff").alias("mode"), F.lit(int(minutes)).alias("step_minutes"),
                        F.lit(None).cast("timestamp_ntz").alias("lower"),
                        F.lit(None).cast("timestamp_ntz").alias("upper"), j.alias("job_start")))
        # One run per task: the manifest's row count bounds the scope rows.
        return self.execute(runs, label=f"{label}-{_stamp(job_start)}", names=self.manifest_names())

    def reconcile_all_tasks(self, minutes: int = DEFAULT_STEP_MINUTES, job_start=None) -> DataFrame:
        """Every task with a table list and a control row, each at its own cut-off.

        The other tasks, and what each lacks, go to the store's report ``unrunnable-tasks``.
        """
        self.store.write_report("unrunnable-tasks", self.unrunnable_tasks())
        snap = self.reconcile_tasks(self.runnable_tasks(), minutes, job_start, label="all")
        return snap.select(*RESULT_COLUMNS)

    def reconcile_mixed_targets(self, minutes: int = DEFAULT_STEP_MINUTES, job_start=None) -> DataFrame:
        """Tasks whose target kind is compound: each table is counted through its own route."""
        from rowtally.operators.manifest import SINGLE_TARGET_KINDS
        compound = self.cfg.profiles.where(~F.coalesce(F.col("target_kind").isin(*SINGLE_TARGET_KINDS),
                                                       F.lit(False))).select("task_name")
        snap = self.reconcile_tasks(compound, minutes, job_start, label="mixed")
        return snap.select("task_name", "table_name", "replica_kind", "source_count", "target_count",
                           "diff_count", "recon_status", "run_status")

    def reconcile_restart(self, task: str, minutes: int = DEFAULT_STEP_MINUTES, job_start=None) -> DataFrame:
        """Finish a stopped run: write only its missing audit rows and advance at most once.

        Returns each listed table's recon_id and whether its audit row was
        written now or found already.
        """
        names = self._check_task(task)
        runs = self.single_run(task, job_start, minutes)
        manifest_ids = (self.manifest().where(F.col("task_name") == task)
                        .select("task_name", "table_name")
                        .withColumn("recon_id", F.concat_ws("_", F.lit("RECON"), F.lit(task), F.col("table_name"),
                                                            stamp(ntz(as_datetime(job_start))))))
        before = persist_table(self.store.present_audit_ids(manifest_ids), f"{self.work_dir}/restart-present")
        self.execute(runs, label=f"restart-{task}-{_stamp(job_start)}", names=names)
        return (manifest_ids.join(before.withColumn("_found", F.lit(True)), "recon_id", "left")
                .select("task_name", "table_name", "recon_id",
                        F.col("_found").isNull().alias("written_now")))

    # -- grids of cut-offs ------------------------------------------------
    def reconcile_series(self, task: str, n: int = 12, minutes: int = DEFAULT_STEP_MINUTES) -> DataFrame:
        """Verdicts of n successive cut-off runs of ``task`` on today's data; writes nothing."""
        from rowtally.plans.series import reconcile_series
        self._check_task(task)
        return reconcile_series(self.inputs.source_rows, self.inputs.replica_rows, self.manifest(),
                                self.store.control(), task, n, minutes)

    def first_divergent_cutoff(self, minutes: int = DEFAULT_STEP_MINUTES) -> DataFrame:
        """Per failing table, where on the step grid its counts started to differ."""
        from rowtally.plans.series import first_divergent_cutoff
        return first_divergent_cutoff(self.inputs.source_rows, self.inputs.replica_rows, self.manifest(),
                                      self.store.control(), minutes, names=self.manifest_names())

    def cutoff_catchup(self, task: str, minutes: int = DEFAULT_STEP_MINUTES, until=None) -> DataFrame:
        """Run successive cut-off reconciliations of ``task`` while the cut-off is at or before ``until``.

        The runs are computed together from one scan per side (the grid of
        cut-offs), then each run's audit rows and control row are appended as
        the individual runs would have written them: run k starts at its
        cut-off plus the step and stores the cut-off one step on.
        """
        from rowtally.plans.series import grid_scopes, series_counts
        self._check_task(task)
        control = self.store.control()
        scopes = grid_scopes(self.manifest().where(F.col("task_name") == task), control, minutes)
        head = (control_read(control).where(F.col("task_name") == task)
                .join(self.cfg.profiles.select("task_name", "source_engine", "audit_col_type"), "task_name", "left")
                .select("version", "cutoff", F.coalesce("source_engine", F.upper("source_db_type")).alias("engine"),
                        "audit_col_type", step_minutes(F.coalesce("source_engine", F.upper("source_db_type")),
                                                       minutes).alias("step"))
                .first())
        limit = as_datetime(until)
        runs = 0
        if head.cutoff <= limit:
            span = (limit - head.cutoff).total_seconds() / 60.0
            runs = int(span // head.step) + 1
        if runs == 0:
            return (self.spark.createDataFrame([], "task_name string, table_name string, cutoff timestamp_ntz, "
                                               "source_count bigint, target_count bigint, diff_count bigint, "
                                               "recon_status string"))
        counts = series_counts(self.inputs.source_rows, self.inputs.replica_rows, scopes, runs)
        detail = scopes.select("task_name", "table_name", "replica_kind", "target_system", "target_table",
                               "audit_col")
        rows = (counts.join(detail, ["task_name", "table_name"])
                .withColumn("job_start", add_minutes(F.col("cutoff"), F.col("step")))
                .withColumn("run_status", F.when(F.col("source_count").isNull() | F.col("target_count").isNull(),
                                                 F.lit("ERROR")).otherwise(F.lit("SUCCESS"))))
        snap = self.store.snapshot_counts(rows, f"catchup-{task}-{head.version}-{runs}")
        self.store.append_audit(audit_record(snap, self.cfg.profiles, F.col("job_start")))
        ctl = (snap.select("k", "cutoff", "job_start").distinct()
               .select(F.lit(task).alias("task_name"),
                       (F.lit(head.version) + F.col("k") + 1).cast("bigint").alias("version"),
                       add_minutes(F.col("cutoff"), F.lit(head.step)).alias("last_upd_value"),
                       F.col("job_start").alias("recon_datetime"),
                       F.lit(head.engine).alias("source_db_type"),
                       F.lit(head.audit_col_type).alias("audit_col_type"),
                       F.lit(int(minutes)).alias("recon_frequency_in_mins")))
        self.store.append_control(ctl)
        return snap.select("task_name", "table_name", "cutoff", "source_count", "target_count", "diff_count",
                           "recon_status")

    # -- requests ---------------------------------------------------------
    def judged_requests(self, requests: DataFrame) -> DataFrame:
        """All requests with their run; ``reason`` says why some run nothing.

        Resubmissions (same task, arguments and start) share one run.  Besides
        requests that fail validation, those of tasks without a control row are
        rejected ('no_control'), and of different runs of a task that start within
        one second all but the one requested first ('same_second'), as their audit
        ids would coincide.
        """
        from rowtally.operators.requests import run_request_parse
        parsed = (run_request_parse(requests, self.inputs.config_lines)
                  .join(requests.select("request_id", "args", "job_start"), "request_id")
                  .withColumn("run_id", F.concat_ws("#", job_id(F.col("task_name"), F.col("job_start")),
                                                    F.col("job_start").cast("string"), F.col("args"))))
        known = self.store.control().select("task_name", F.lit(True).alias("known")).distinct()
        second = ["task_name", "second"]
        parsed = parsed.withColumn("second", stamp(F.col("job_start"))).join(known, "task_name", "left")
        first = (parsed.where("valid AND known").groupBy(*second)
                 .agg(F.min_by("run_id", "request_id").alias("first_run")))
        reason = (F.when(~F.col("valid"), F.col("reason")).when(F.col("known").isNull(), "no_control")
                  .when(F.col("run_id") != F.col("first_run"), "same_second"))
        return parsed.join(first, second, "left").withColumn("reason", reason).drop("valid", "known", "second", "first_run")

    def request_runs(self, requests: DataFrame) -> DataFrame:
        """The requests that run, with their run."""
        return self.judged_requests(requests).where(F.col("reason").isNull()).drop("reason")

    def rejected_requests(self, requests: DataFrame) -> DataFrame:
        """Requests that run nothing, with the reason."""
        return self.judged_requests(requests).where(F.col("reason").isNotNull()).select("request_id", "task_name", "reason")

    def reconcile_requests(self, requests: DataFrame) -> DataFrame:
        """Execute every valid request as its own run; a task's runs follow each other by start time.

        Each run counts at the cut-off that the run before it stores, range runs
        included.  A resubmission repeats its run's rows and writes nothing more.
        Rejected requests and their reasons go to the store's report
        ``rejected-requests``.  Returns one row per request of a run and table of its task.
        """
        judged = persist_table(self.judged_requests(requests), f"{self.work_dir}/requests")
        self.store.write_report("rejected-requests", judged.where(F.col("reason").isNotNull()).select(
            "request_id", "task_name", "reason"))
        req = judged.where(F.col("reason").isNull())
        runs = req.select(*RUN_COLUMNS).distinct()
        names = self.manifest_names()
        if names is not None:
            # Several runs may share a task, so the manifest's row count does not bound the scopes.
            names = {k: v for k, v in names.items() if k != "scope_rows"}
        snap = self.execute(runs, label=f"requests-{uuid.uuid4().hex[:12]}", names=names)
        return (req.select("request_id", "run_id").join(snap, "run_id")
                .select("request_id", "task_name", "table_name", "mode", "cutoff", "source_count",
                        "target_count", "diff_count", "recon_status"))
