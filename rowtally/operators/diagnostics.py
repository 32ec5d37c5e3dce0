"""Row-level diagnostics that explain a failed count.

Key comparisons shuffle on (table, row_id), so a relation holding a large
share of all rows still spreads over every partition; per-relation
breakdowns aggregate partially before the shuffle.  Nothing collects a
relation's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtally.operators.counts import KEYS, REPLICA, SOURCE, relation_names, scoped_rows
from rowtally.session import join_small

REPLICA_REL = ("target_db", "target_table")


def missing_in_replica(source_rows: DataFrame, replica_rows: DataFrame, scopes: DataFrame, names=True) -> DataFrame:
    """Source keys in scope with no in-scope replica row of the same table pair."""
    sc = scopes.where(F.col("problem").isNull())
    names = relation_names(sc) if names is True else names
    src = scoped_rows(source_rows, sc, SOURCE, KEYS, names).select(*KEYS, "row_id", "updated_at")
    rep = scoped_rows(replica_rows, sc, REPLICA, KEYS, names).select(*KEYS, "row_id").distinct()
    return src.join(rep, [*KEYS, "row_id"], "left_anti").dropDuplicates([*KEYS, "row_id"])


def extra_in_replica(source_rows: DataFrame, replica_rows: DataFrame, scopes: DataFrame, names=True) -> DataFrame:
    """Replica keys in scope with no in-scope source row, with deliveries and the operations seen."""
    sc = scopes.where(F.col("problem").isNull())
    names = relation_names(sc) if names is True else names
    src = scoped_rows(source_rows, sc, SOURCE, KEYS, names).select(*KEYS, "row_id").distinct()
    rep = (scoped_rows(replica_rows, sc, REPLICA, KEYS, names)
           .groupBy(*KEYS, "row_id")
           .agg(F.count(F.lit(1)).alias("deliveries"), F.collect_set("op").alias("_ops")))
    return (rep.join(src, [*KEYS, "row_id"], "left_anti")
            .select(*KEYS, "row_id", F.col("deliveries").cast("bigint").alias("deliveries"),
                    F.array_join(F.array_sort("_ops"), ",").alias("ops")))


def replica_duplicate_keys(replica_rows: DataFrame) -> DataFrame:
    """Replica keys delivered more than once: exact replays versus re-deliveries.

    Keys are counted first on narrow columns; only rows of repeated keys are
    then grouped on all columns to count distinct rows.
    """
    key = [*REPLICA_REL, "row_id"]
    per_key = (replica_rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("landed_at").alias("distinct_landings"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"))
        .where(F.col("rows") > 1))
    repeated = replica_rows.join(per_key.select(*key), key, "left_semi")
    distinct_rows = (repeated.groupBy(*replica_rows.columns).agg(F.count(F.lit(1)).alias("_c"))
                     .groupBy(*key).agg(F.count(F.lit(1)).alias("distinct_rows")))
    return (per_key.join(distinct_rows, key)
            .select(*key, F.col("rows").cast("bigint").alias("rows"),
                    (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
                    F.col("distinct_landings").cast("bigint").alias("distinct_landings"),
                    "first_landed", "last_landed"))


def soft_delete_breakdown(replica_rows: DataFrame) -> DataFrame:
    """Rows and distinct keys per replica relation and change operation as stored."""
    return (replica_rows.groupBy(*REPLICA_REL, "op")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.countDistinct("row_id").cast("bigint").alias("keys")))


def dsn_breakdown(replica_rows: DataFrame) -> DataFrame:
    """Rows per replica relation and source system as stored, with each system's share."""
    counts = replica_rows.groupBy(*REPLICA_REL, "dsn").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(*REPLICA_REL))
    return counts.select(*REPLICA_REL, "dsn", F.col("rows").cast("bigint").alias("rows"),
                         (F.col("rows") / total).cast("double").alias("share"))


def daily_count_diff(source_rows: DataFrame, replica_rows: DataFrame, scopes: DataFrame, names=True) -> DataFrame:
    """Per table and day of audit value, source and replica rows in scope and their difference."""
    sc = scopes.where(F.col("problem").isNull() & F.col("audit_col").isNotNull())
    names = relation_names(sc) if names is True else names

    def per_day(rows, side, name):
        from rowtally.functions.timestamps import key_floor_timestamp
        r = scoped_rows(rows, sc, side, KEYS, names, with_values=True)
        day = F.coalesce(F.to_date("audit_time"), F.to_date(key_floor_timestamp(F.col("audit_key"))))
        return r.groupBy(*KEYS, day.alias("day")).agg(F.count(F.lit(1)).alias(name))

    j = per_day(source_rows, SOURCE, "s").join(per_day(replica_rows, REPLICA, "r"), [*KEYS, "day"], "full")
    s = F.coalesce("s", F.lit(0)).cast("bigint")
    r = F.coalesce("r", F.lit(0)).cast("bigint")
    return j.select(*KEYS, "day", s.alias("source_rows_n"), r.alias("replica_rows_n"), (s - r).alias("diff"))


def replica_lag_profile(replica_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Landing-delay percentiles (seconds) per replica relation, deletes left out.

    ``percentile_approx`` returns values that occur in the data, each within
    1/accuracy of the exact rank; the maximum is exact.
    """
    us = F.timestamp_diff("MICROSECOND", F.col("updated_at"), F.col("landed_at"))
    d = (replica_rows.where(F.col("updated_at").isNotNull() & F.coalesce(F.col("op") != "D", F.lit(True)))
         .select(*REPLICA_REL, (us / F.lit(1_000_000.0)).alias("delay")))
    q = d.groupBy(*REPLICA_REL).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.max("delay").alias("max_delay"))
    return q.select(*REPLICA_REL, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
                    "max_delay")


def approx_distinct_keys(source_rows: DataFrame, replica_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row counts and HyperLogLog distinct-key estimates per relation on both sides."""
    src = source_rows.groupBy(F.col("source_schema").alias("system"), F.col("table_name").alias("name")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("row_id", rsd).alias("distinct_keys"))
    rep = replica_rows.groupBy(F.col("target_db").alias("system"), F.col("target_table").alias("name")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("row_id", rsd).alias("distinct_keys"))
    out = src.withColumn("side", F.lit("source")).unionByName(rep.withColumn("side", F.lit("replica")))
    return out.select("side", "system", "name", F.col("rows").cast("bigint").alias("rows"),
                      F.col("distinct_keys").cast("bigint").alias("distinct_keys"))


def late_arrivals(replica_rows: DataFrame, control: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per control version and replica relation: rows at or before its cut-off that landed after its run.

    Rows are first joined to their relation with the task's bounds (the
    earliest run time and the latest cut-off), which drops every row that
    cannot be late for any version.  The remaining rows meet the task's
    versions through an equi-join on the task with the time test as a
    residual condition.  Both small sides are control- or config-sized and
    broadcast after a size check, so no row is shuffled before the final
    partial aggregate.
    """
    versions = control.select("task_name", "version", "last_upd_value", "recon_datetime").distinct()
    bounds = versions.groupBy("task_name").agg(F.min("recon_datetime").alias("_t_min"),
                                               F.max("last_upd_value").alias("_w_max"))
    rels = (manifest.select("task_name", F.col("target_system").alias("_db"), F.col("target_table").alias("_tbl"))
            .where(F.col("_db").isNotNull()).distinct().join(bounds, "task_name"))
    rows = replica_rows.where(F.col("updated_at").isNotNull()).select(*REPLICA_REL, "updated_at", "landed_at")
    on_rel = ((F.col("target_db") == F.col("_db")) & (F.col("target_table") == F.col("_tbl"))
              & (F.col("updated_at") <= F.col("_w_max")) & (F.col("landed_at") > F.col("_t_min")))
    candidates = join_small(rows, rels, on_rel).select("task_name", "_db", "_tbl", "updated_at", "landed_at")
    on_version = ((F.col("task_name") == F.col("_vt")) & (F.col("updated_at") <= F.col("last_upd_value"))
                  & (F.col("landed_at") > F.col("recon_datetime")))
    late = (join_small(candidates, versions.withColumnRenamed("task_name", "_vt"), on_version)
            .groupBy("task_name", "version", "_db", "_tbl").agg(F.count(F.lit(1)).cast("bigint").alias("late")))
    return late.select("task_name", "version", F.col("_db").alias("target_db"), F.col("_tbl").alias("target_table"),
                       "late")


def row_value_diff(source_rows: DataFrame, replica_rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Source rows whose status, amount or payload differ from the replica's latest delivery of the key.

    Both sides are reduced to a 64-bit hash per compared column first, so only
    numbers are shuffled; a changed value is missed with probability 1 in 10^19.
    Replica relations outside the manifest are dropped before that.
    """
    m = manifest.where(F.col("problem").isNull()).select(
        "task_name", F.col("table_name").alias("_tbl_name"), F.col("source_system").alias("_sys"),
        F.col("target_system").alias("_tdb"), F.col("target_table").alias("_ttbl"))
    compared = ("status", "amount", "payload")

    def hashes(prefix: str) -> list:
        # Adding zero makes both signs of zero equal.
        return [F.xxhash64(F.col(c) + F.lit(0) if c == "amount" else F.col(c)).alias(prefix + c) for c in compared]

    deliveries = join_small(
        replica_rows.select(F.col("target_db").alias("_tdb"), F.col("target_table").alias("_ttbl"), "row_id", "change_seq",
                            (~F.col("op").eqNullSafe(F.lit("D"))).alias("live"), *hashes("r_")),
        m.select("_tdb", "_ttbl").distinct(), ["_tdb", "_ttbl"], "left_semi")
    latest = (deliveries.groupBy("_tdb", "_ttbl", "row_id")
              .agg(*[F.max_by(c, "change_seq").alias(c) for c in ("live", *("r_" + c for c in compared))]).where("live"))
    cond = (F.col("source_schema") == F.col("_sys")) & (F.col("table_name") == F.col("_tbl_name"))
    src = join_small(source_rows.select("source_schema", "table_name", "row_id", *hashes("s_")), m, cond)
    changed = F.concat_ws(",", *[F.when(F.col("s_" + c) != F.col("r_" + c), F.lit(c)) for c in compared])
    return (src.join(latest, ["_tdb", "_ttbl", "row_id"]).withColumn("changed", changed).where(F.col("changed") != "")
            .select("task_name", F.col("_tbl_name").alias("table_name"), "row_id", "changed"))


def orphan_relations(catalog: DataFrame, manifest: DataFrame) -> DataFrame:
    """Catalog relations that no task's manifest counts, so no reconciliation covers them.

    Columns: side, system_name, table_name, engine.
    """
    used = (manifest.select(F.lit("source").alias("side"), F.col("source_system").alias("system_name"),
                            "table_name")
            .unionByName(manifest.select(F.lit("replica").alias("side"), F.col("target_system").alias("system_name"),
                                         F.col("target_table").alias("table_name")))
            .where(F.col("system_name").isNotNull()).distinct())
    rels = catalog.select("side", "system_name", "table_name", "engine").dropDuplicates(
        ["side", "system_name", "table_name"])
    return rels.join(used, ["side", "system_name", "table_name"], "left_anti")


def key_coverage(source_rows: DataFrame, replica_rows: DataFrame, scopes: DataFrame, names=True) -> DataFrame:
    """Per table at its cut-off: distinct source keys in scope, how many have an in-scope replica row, and the share.

    Counts can agree while different rows are present; key coverage shows
    how complete the replica is row by row.  Keys are compared after a
    shuffle on (table, row_id), so no relation lands in one task.
    """
    sc = scopes.where(F.col("problem").isNull())
    names = relation_names(sc) if names is True else names
    src = scoped_rows(source_rows, sc, SOURCE, KEYS, names).select(*KEYS, "row_id").distinct()
    rep = (scoped_rows(replica_rows, sc, REPLICA, KEYS, names).select(*KEYS, "row_id").distinct()
           .withColumn("_hit", F.lit(1)))
    per = (src.join(rep, [*KEYS, "row_id"], "left").groupBy(*KEYS)
           .agg(F.count(F.lit(1)).alias("source_keys"), F.count("_hit").alias("covered_keys")))
    out = sc.select(*KEYS).join(per, list(KEYS), "left")
    s = F.coalesce("source_keys", F.lit(0)).cast("bigint")
    c = F.coalesce("covered_keys", F.lit(0)).cast("bigint")
    return out.select(*KEYS, s.alias("source_keys"), c.alias("covered_keys"),
                      F.when(s > 0, c / s).cast("double").alias("coverage"))
