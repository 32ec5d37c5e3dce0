"""Scoped row counts on both sides, their pairing and the verdict.

Source and replica rows of many relations live in two stacked tables, so a
count is one scan per side: the per-table scope (relation, audit column,
grain, bounds and replica filters) is joined in from the manifest, which is
small and broadcast after a size check, each row is tested with one
JVM-side expression, and the surviving rows are counted per table with a
partial aggregate before the only shuffle.  A relation that one table
dominates adds no skew: nothing is shuffled per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtally.functions.predicates import not_deleted, resolve_columns, resolve_string_column, scope_predicate
from rowtally.functions.verdicts import diff_count, recon_status, run_status
from rowtally.operators.control import control_read
from rowtally.session import BROADCAST_ROW_LIMIT, join_small

KEYS = ("task_name", "table_name")


@dataclass(frozen=True)
class Side:
    """How one side's stacked rows map onto manifest columns."""

    name: str
    system_col: str          # column of the stacked rows naming the relation's system
    table_col: str           # column of the stacked rows naming the relation
    scope_system: str        # manifest column holding the system
    scope_table: str         # manifest column holding the relation name
    null_problems: tuple     # manifest problems for which this side has no count


SOURCE = Side("source", "source_schema", "table_name", "source_system", "table_name",
              ("no_source", "no_audit_column", "no_route"))
REPLICA = Side("replica", "target_db", "target_table", "target_system", "target_table",
               ("no_replica", "no_audit_column", "no_route"))


def counted(scopes: DataFrame, side: Side) -> Column:
    """Whether a scope row gets a count on ``side`` (its problem does not rule it out)."""
    return F.col("problem").isNull() | ~F.col("problem").isin(*side.null_problems)


def cutoff_scopes(manifest: DataFrame, control: DataFrame) -> DataFrame:
    """Manifest rows of tasks with a control row, scoped up to the task's current cut-off."""
    cur = control_read(control).select("task_name", "cutoff")
    return manifest.join(cur, "task_name").withColumns({
        "lower": F.lit(None).cast("timestamp_ntz"),
        "upper": F.col("cutoff"),
    })


def range_scopes(manifest: DataFrame, control: DataFrame, lower, upper) -> DataFrame:
    """Manifest rows of tasks with a control row, scoped to lower..upper midnight; cutoff = lower."""
    from rowtally.functions.timestamps import as_datetime, ntz
    lo = ntz(as_datetime(lower).date())
    hi = ntz(as_datetime(upper).date())
    tasks = control.select("task_name").distinct()
    return (manifest.join(tasks, "task_name", "left_semi")
            .withColumns({"lower": lo, "upper": hi, "cutoff": lo}))


def listed_names(scopes: DataFrame) -> DataFrame:
    """One row of what the scans of ``scopes`` need: column names, systems per side, and the number of scopes."""
    return scopes.agg(F.collect_set(F.lower("audit_col")).alias("audit_cols"),
                      F.collect_set(F.lower("delete_col")).alias("delete_cols"),
                      F.collect_set(SOURCE.scope_system).alias(SOURCE.name),
                      F.collect_set(REPLICA.scope_system).alias(REPLICA.name),
                      F.count(F.lit(1)).alias("scope_rows"),
                      (F.min("task_name") == F.max("task_name")).alias("one_task"))


def names_from_row(row) -> dict:
    """:func:`relation_names`' result from the row of :func:`listed_names`."""
    names = {k: sorted(row[k]) for k in ("audit_cols", "delete_cols")} | {"scope_rows": row["scope_rows"]}
    if row["one_task"]:
        names |= {side.name: sorted(row[side.name]) for side in (SOURCE, REPLICA)}
    return names


def relation_names(scopes: DataFrame) -> dict:
    """What the scans of ``scopes`` need to read, listed by one small job.

    ``audit_cols`` and ``delete_cols`` are the column names that the scopes
    refer to; a scan reads no others, however many tables there are.  Scopes of
    a single task also name its one to three systems per side, which reach the
    scan as pushed filters.  ``scope_rows`` is the number of scopes, so they
    can be broadcast without a second count.
    """
    return names_from_row(listed_names(scopes).first())


def audit_candidates(names):
    return names["audit_cols"] if names else None


def delete_candidates(names):
    return names["delete_cols"] if names else None


def _prune(rows: DataFrame, side: Side, names: dict | None) -> DataFrame:
    """Restrict the scan to a single task's systems, as a filter that reaches the Parquet reader."""
    if not names or side.name not in names:
        return rows
    return rows.where(F.col(side.system_col).isin(names[side.name]))


def _key_alias(k: str) -> str:
    return f"_k_{k}"


def _restore_keys(df: DataFrame, rows: DataFrame, keys) -> DataFrame:
    """Drop row columns that share a key's name, then give the keys their names back."""
    out = df.drop(*[k for k in keys if k in rows.columns])
    for k in keys:
        out = out.withColumnRenamed(_key_alias(k), k)
    return out


def scope_join(rows: DataFrame, scopes: DataFrame, side: Side, keys=KEYS, prune=True,
               extra=()) -> DataFrame:
    """Each row of a relation in scope joined to the scope columns (``_audit``, ``_grain``, ``_lo``, ...).

    Key columns are carried as ``_k_<key>`` so they cannot collide with the
    rows' own columns; :func:`_restore_keys` names them back.
    """
    sc = scopes.select(
        *[F.col(k).alias(_key_alias(k)) for k in keys],
        F.col(side.scope_system).alias("_sys"), F.col(side.scope_table).alias("_tbl"),
        F.col("audit_col").alias("_audit"), F.col("grain").alias("_grain"),
        F.col("lower").alias("_lo"), F.col("upper").alias("_hi"),
        F.col("replica_kind").alias("_kind"), F.col("dsn_value").alias("_dsn"),
        F.col("delete_col").alias("_del"), *extra)
    if prune is True:
        prune = relation_names(scopes)
    if prune:
        rows = _prune(rows, side, prune)
    cond = (F.col(side.system_col) == F.col("_sys")) & (F.col(side.table_col) == F.col("_tbl"))
    known = prune.get("scope_rows") if isinstance(prune, dict) else None
    if known is not None and known <= BROADCAST_ROW_LIMIT:
        # The scopes were counted when their names were listed: broadcast without a second count.
        return rows.join(F.broadcast(sc), cond)
    return join_small(rows, sc, cond)


def scoped_rows(rows: DataFrame, scopes: DataFrame, side: Side, keys=KEYS, prune=True,
                with_values: bool = False) -> DataFrame:
    """The rows of each scope's relation that its count includes, tagged with the scope keys.

    ``scopes`` carries, per key, the manifest columns plus ``lower`` and
    ``upper``.  Replica rows of database replicas must also come from the
    configured system (dsn) and not be flagged deleted.  A row of a relation
    that several scopes name is kept once per scope.  ``with_values`` adds
    the resolved audit value as ``audit_time`` / ``audit_key``.
    """
    if prune is True:
        prune = relation_names(scopes)
    joined = with_audit_values(scope_join(rows, scopes.where(counted(scopes, side)), side, keys, prune), rows,
                               audit_candidates(prune))
    time_v, key_v = F.col("_tv"), F.col("_kv")
    pred = _joined_scope_predicate(rows.sparkSession)
    if side.name == REPLICA.name:
        pred = pred & replica_filters(rows, F.col("_kind"), F.col("_dsn"), F.col("_del"), delete_candidates(prune))
    kept = joined.where(pred)
    if with_values:
        kept = kept.withColumns({"audit_time": time_v, "audit_key": key_v})
    return _restore_keys(kept.drop("_tv", "_kv"), rows, keys)


def scope_flags(rows: DataFrame, scopes: DataFrame, side: Side, names=None) -> DataFrame:
    """Every row of the scopes' relations with ``in_time`` (its audit value is in scope) and ``in_scope`` (it counts)."""
    joined = with_audit_values(scope_join(rows, scopes, side, KEYS, names), rows, audit_candidates(names))
    counts = F.lit(True)
    if side is REPLICA:
        counts = replica_filters(rows, F.col("_kind"), F.col("_dsn"), F.col("_del"), delete_candidates(names))
    flagged = (joined.withColumn("in_time", _joined_scope_predicate(rows.sparkSession))
               .withColumn("in_scope", F.col("in_time") & F.coalesce(counts, F.lit(False))))
    return _restore_keys(flagged.drop("_tv", "_kv"), rows, KEYS)


_PREDICATES: dict = {}


def _joined_scope_predicate(spark) -> Column:
    """The scope test over the joined scope columns; its shape never changes, so it is built once per context."""
    key = spark.sparkContext.applicationId
    if key not in _PREDICATES:
        _PREDICATES[key] = scope_predicate(F.col("_tv"), F.col("_kv"), F.col("_audit"), F.col("_grain"),
                                           F.col("_lo"), F.col("_hi"))
    return _PREDICATES[key]


def with_audit_values(joined: DataFrame, rows: DataFrame, only=None) -> DataFrame:
    """Add ``_tv`` / ``_kv``: each row's audit value, resolved once by the scope's column name."""
    time_v, key_v = resolve_columns(rows, F.col("_audit"), only)
    return joined.withColumns({"_tv": time_v, "_kv": key_v})


def replica_filters(rows: DataFrame, kind: Column, dsn_value: Column, delete_col: Column, only=None) -> Column:
    """Source-system and delete filters, applied to database replicas only."""
    flag = resolve_string_column(rows, delete_col, only)
    db_ok = ((dsn_value.isNull() | (F.col("dsn") == dsn_value))
             & (delete_col.isNull() | not_deleted(flag)))
    return F.coalesce(kind != F.lit("database"), F.lit(False)) | db_ok


def side_counts(rows: DataFrame, scopes: DataFrame, side: Side, name: str, keys=KEYS, prune=True) -> DataFrame:
    """``scopes`` with one count column ``name``: rows in scope, 0 for an empty relation, NULL when ruled out."""
    per_key = (scoped_rows(rows, scopes, side, keys, prune)
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")))
    return (scopes.join(per_key, list(keys), "left")
            .withColumn(name, F.when(counted(scopes, side), F.coalesce(F.col("_n"), F.lit(0)))
                        .cast("bigint"))
            .drop("_n"))


def source_counts_union(source_rows: DataFrame, scopes: DataFrame, names=True) -> DataFrame:
    """One labelled source count per table at its scope.  Columns: task_name, table_name, cutoff, source_count."""
    return side_counts(source_rows, scopes, SOURCE, "source_count", KEYS, names).select(
        "task_name", "table_name", "cutoff", "source_count")


def target_counts_union(replica_rows: DataFrame, scopes: DataFrame, names=True) -> DataFrame:
    """One replica count per table at its scope, with database-replica filters."""
    return side_counts(replica_rows, scopes, REPLICA, "target_count", KEYS, names).select(
        "task_name", "table_name", "target_system", "target_table", "cutoff", "target_count")


def count_pairing(source_rows: DataFrame, replica_rows: DataFrame, scopes: DataFrame, keys=KEYS,
                  names=True) -> DataFrame:
    """Scopes with both counts; a count missing on one side stays NULL and no table is dropped.

    ``names`` may carry the relation names already known (or None to skip
    pruning); by default they are listed from ``scopes``.
    """
    if names is True:
        names = relation_names(scopes)
    src = side_counts(source_rows, scopes, SOURCE, "source_count", keys, names).select(*keys, "source_count")
    tgt = side_counts(replica_rows, scopes, REPLICA, "target_count", keys, names).select(*keys, "target_count")
    return scopes.join(src, list(keys), "left").join(tgt, list(keys), "left")


def with_verdict(pairs: DataFrame) -> DataFrame:
    """Add diff_count, recon_status and run_status to counted pairs."""
    s, t = F.col("source_count"), F.col("target_count")
    return (pairs.withColumn("diff_count", diff_count(s, t))
            .withColumn("recon_status", recon_status(F.col("diff_count")))
            .withColumn("run_status", run_status(s, t)))


def filtered_count(catalog: DataFrame, source_rows: DataFrame, w) -> DataFrame:
    """Rows at or before ``w`` (on updated_at) per source relation of the catalog, 0 when none."""
    from rowtally.functions.predicates import at_or_before
    rels = (catalog.where(F.col("side") == "source")
            .select("system_name", "table_name").distinct())
    counts = (source_rows.where(at_or_before(F.col("updated_at"), w))
              .groupBy(F.col("source_schema").alias("system_name"), "table_name")
              .agg(F.count(F.lit(1)).alias("n")))
    return (rels.join(counts, ["system_name", "table_name"], "left")
            .select("system_name", "table_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count")))


def unfiltered_count(catalog: DataFrame, source_rows: DataFrame, replica_rows: DataFrame) -> DataFrame:
    """Every catalog relation counted whole, repeats and NULL audit values included."""
    rels = catalog.select("side", "system_name", "table_name").distinct()
    src = (source_rows.groupBy(F.col("source_schema").alias("system_name"), "table_name")
           .agg(F.count(F.lit(1)).alias("n")).withColumn("side", F.lit("source")))
    rep = (replica_rows.groupBy(F.col("target_db").alias("system_name"), F.col("target_table").alias("table_name"))
           .agg(F.count(F.lit(1)).alias("n")).withColumn("side", F.lit("replica")))
    counts = src.unionByName(rep)
    return (rels.join(counts, ["side", "system_name", "table_name"], "left")
            .select("side", "system_name", "table_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count")))


def lake_table_count(replica_rows: DataFrame, scopes: DataFrame, names=True) -> DataFrame:
    """Lake replicas counted in their namespace under the time scope only.

    NULL when the lake relation is missing or lacks the audit column.
    """
    lake = scopes.where(F.col("replica_kind") == "lake")
    ok = F.col("has_replica_relation") & F.col("replica_has_audit")
    # Counting ignores the manifest's problem here: only the lake relation itself matters.
    prepared = lake.withColumn("problem", F.when(~ok, F.lit("no_replica")))
    counts = side_counts(replica_rows, prepared, REPLICA, "target_count", KEYS, names)
    return counts.select("task_name", "table_name", F.col("target_system").alias("namespace"),
                         "target_table", "target_count")


def target_scope_filter(replica_rows: DataFrame, scopes: DataFrame, names=True) -> DataFrame:
    """The database-replica rows a count includes, one output row per kept row."""
    db = scopes.where((F.col("replica_kind") == "database") & F.col("problem").isNull())
    return scoped_rows(replica_rows, db, REPLICA, KEYS, names).select("task_name", "table_name", "change_seq", "row_id")


def null_audit_rows(source_rows: DataFrame, replica_rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per table and side, rows that a cut-off count leaves out because the audit value is NULL."""
    m = (manifest.where(F.col("problem").isNull() & F.col("audit_col").isNotNull())
         .withColumns({"lower": F.lit(None).cast("timestamp_ntz"), "upper": F.lit(None).cast("timestamp_ntz")}))

    def nulls(rows, side, name):
        time_v, key_v = resolve_columns(rows, F.col("_audit"))
        joined = scope_join(rows, m, side).where(time_v.isNull() & key_v.isNull())
        return (_restore_keys(joined, rows, KEYS)
                .groupBy(*KEYS).agg(F.count(F.lit(1)).alias(name)))

    out = (m.select(*KEYS)
           .join(nulls(source_rows, SOURCE, "null_source"), list(KEYS), "left")
           .join(nulls(replica_rows, REPLICA, "null_replica"), list(KEYS), "left"))
    return out.select(*KEYS, F.coalesce("null_source", F.lit(0)).cast("bigint").alias("null_source"),
                      F.coalesce("null_replica", F.lit(0)).cast("bigint").alias("null_replica"))


def grain_comparison(source_rows: DataFrame, scopes: DataFrame) -> DataFrame:
    """Per source table, the count at the current cut-off under the exact, whole-second and whole-day grains."""
    eligible = scopes.where(F.col("problem").isNull()
                            & F.lower(F.col("audit_col")).isin("updated_at", "created_at"))
    time_v, _ = resolve_columns(source_rows, F.col("_audit"))
    joined = _restore_keys(scope_join(source_rows, eligible, SOURCE).withColumn("_v", time_v),
                           source_rows, KEYS)
    no_key = F.lit(None).cast("bigint")
    null_lo = F.lit(None).cast("timestamp_ntz")

    def grain_count(g):
        return F.count_if(scope_predicate(F.col("_v"), no_key, F.col("_audit"), F.lit(g), null_lo, F.col("_hi")))

    counts = (joined.where(F.col("_v").isNotNull()).groupBy(*KEYS)
              .agg(grain_count("exact").alias("exact_count"), grain_count("second").alias("second_count"),
                   grain_count("date").alias("date_count")))
    return (eligible.select(*KEYS).join(counts, list(KEYS), "left")
            .select(*KEYS, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                             for c in ("exact_count", "second_count", "date_count")]))



def audit_vs_current(source_rows: DataFrame, replica_rows: DataFrame, manifest: DataFrame,
                     audit: DataFrame) -> DataFrame:
    """Recount each table at its latest audited cut-off and show how far both sides moved since."""
    from rowtally.operators.audit import latest_verdict_per_table
    latest = latest_verdict_per_table(audit).select(
        F.col("source_schema").alias("source_system"), F.col("source_table").alias("table_name"),
        F.col("last_upd_value").alias("cutoff"), F.col("source_count").alias("audited_source"),
        F.col("target_count").alias("audited_target"))
    scopes = (manifest.join(latest, ["source_system", "table_name"])
              .withColumns({"lower": F.lit(None).cast("timestamp_ntz"), "upper": F.col("cutoff")}))
    pairs = count_pairing(source_rows, replica_rows, scopes)
    return pairs.select(
        "task_name", "table_name", "cutoff",
        F.col("source_count").alias("now_source"), F.col("target_count").alias("now_target"),
        (F.col("source_count") - F.col("audited_source")).alias("source_moved"),
        (F.col("target_count") - F.col("audited_target")).alias("target_moved"))
