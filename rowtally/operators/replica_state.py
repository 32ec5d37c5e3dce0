"""Comparing the state that a replica's change feed describes with its source, row by row.

A key's current delivery is the one with the greatest ``change_seq``.  It is found
on numbers alone; wide columns are fetched afterwards for the deliveries that count.
Every shuffle is on row keys, so a relation that holds a large share of all rows
spreads over all tasks.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtally.functions.predicates import resolve_columns
from rowtally.operators.counts import KEYS, REPLICA, SOURCE, relation_names, scope_flags
from rowtally.session import join_small

PAIR = ("target_db", "target_table")
COMPARED = ("created_at", "updated_at", "change_key", "status", "amount", "payload")


def not_deleted_now(op: Column) -> Column:
    """Whether a key whose current delivery has this operation still exists; an unknown operation keeps it."""
    return ~op.eqNullSafe(F.lit("D"))


def difference_causes(source_rows: DataFrame, replica_rows: DataFrame, scopes: DataFrame, names=True) -> DataFrame:
    """Each table's count difference, split into causes that add up to it.

    Both sides' rows are reduced to flags per key, so one shuffle of narrow
    rows settles every cause.
    """
    sc = scopes.where(F.col("problem").isNull())
    names = relation_names(sc) if names is True else names
    source = scope_flags(source_rows, sc, SOURCE, names).select(
        *KEYS, "row_id", F.lit(1).alias("s"), F.col("in_scope").cast("int").alias("s_in"), F.lit(0).alias("r"),
        F.lit(0).alias("r_time"), F.lit(0).alias("r_in"))
    replica = scope_flags(replica_rows, sc, REPLICA, names).select(
        *KEYS, "row_id", F.lit(0).alias("s"), F.lit(0).alias("s_in"), F.lit(1).alias("r"),
        F.col("in_time").cast("int").alias("r_time"), F.col("in_scope").cast("int").alias("r_in"))
    per_key = source.unionByName(replica).groupBy(*KEYS, "row_id").agg(
        *[F.max(c).alias(c) for c in ("s", "s_in", "r", "r_time")], F.sum("r_in").alias("r_in"))
    missing, extra = "s_in = 1 AND r_in = 0", "s_in = 0 AND r_in > 0"
    causes = {"never_delivered": f"{missing} AND r = 0", "filtered_out": f"{missing} AND r_time = 1",
              "replica_out_of_time": f"{missing} AND r = 1 AND r_time = 0", "not_in_source": f"{extra} AND s = 0",
              "source_out_of_time": f"{extra} AND s = 1"}
    found = per_key.groupBy(*KEYS).agg(*[F.count_if(F.expr(test)).alias(name) for name, test in causes.items()],
                                       F.sum(F.greatest(F.col("r_in") - 1, F.lit(0))).alias("repeats"))
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (*causes, "repeats")]
    out = sc.select(*KEYS).join(found, list(KEYS), "left").select(*KEYS, *counts)
    return out.select(*KEYS, F.expr("never_delivered + filtered_out + replica_out_of_time - not_in_source "
                                    "- source_out_of_time - repeats").alias("diff_count"), *causes, "repeats")


def replica_pairs(manifest: DataFrame) -> DataFrame:
    """Replica relations with the source relation and source system they are fed from.

    ``pairs`` tells how many of these a replica relation has; one that has several cannot be repaired.
    """
    rels = manifest.where(F.col("problem").isNull()).select(
        F.col("target_system").alias("target_db"), "target_table", F.col("source_system").alias("pair_schema"),
        F.col("table_name").alias("pair_table"), "dsn_value").distinct()
    return rels.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("pairs"), F.first(F.struct("pair_schema", "pair_table", "dsn_value"))
                                   .alias("p")).select(*PAIR, "pairs", "p.*")


def current_deliveries(replica_rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The current delivery of each key that its relation's source system sent, with all columns."""
    own = join_small(replica_rows, pairs.select(*PAIR, "dsn_value"), list(PAIR)).where(
        F.col("dsn_value").isNull() | (F.col("dsn") == F.col("dsn_value")))
    newest = own.groupBy(*PAIR, "row_id").agg(F.max("change_seq").alias("newest"))
    return (own.join(newest, [*PAIR, "row_id"]).where(F.col("change_seq") == F.col("newest"))
            .dropDuplicates([*PAIR, "row_id"]).drop("newest", "dsn_value"))


def repair_changes(source_rows: DataFrame, replica_rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """The changes that bring each replica's current state into line with its source.

    'I' and 'U' rows carry the source's values, 'D' rows the replica's.  Times are
    compared in milliseconds, as some replicas keep no more.  Replica relations
    with several sources get no rows.
    """
    pairs = replica_pairs(manifest).where(F.col("pairs") == 1)
    source = join_small(
        source_rows.select("source_schema", "table_name", "row_id", F.struct(*COMPARED).alias("s")), pairs,
        (F.col("source_schema") == F.col("pair_schema")) & (F.col("table_name") == F.col("pair_table"))
    ).select(*PAIR, "row_id", "s", "dsn_value")
    current = current_deliveries(replica_rows, pairs).select(*PAIR, "row_id", "op", "dsn", F.struct(*COMPARED).alias("r"))
    both = source.join(current, [*PAIR, "row_id"], "full")
    live = F.col("r").isNotNull() & not_deleted_now(F.col("op"))

    def value(side: str, name: str) -> Column:
        c = F.col(f"{side}.{name}")
        return F.unix_millis(c.cast("timestamp")) if name in ("created_at", "updated_at") else c

    changed = reduce(or_, [~value("s", c).eqNullSafe(value("r", c)) for c in COMPARED])
    needed = (F.when(F.col("s").isNull(), F.when(live, "D")).when(~live, "I").when(changed, "U"))
    kept = F.when(F.col("s").isNull(), F.col("r")).otherwise(F.col("s"))
    return (both.withColumn("change", needed).where(F.col("change").isNotNull()).withColumn("v", kept)
            .select(*PAIR, "row_id", F.col("change").alias("op"),
                    F.when(F.col("r").isNotNull(), F.col("dsn")).otherwise(F.col("dsn_value")).alias("dsn"),
                    *[F.col(f"v.{c}").alias(c) for c in COMPARED]))


def repair_feed(changes: DataFrame, replica_rows: DataFrame, landed_at: Column) -> DataFrame:
    """The changes as rows of the change feed, numbered above all rows that are there.

    Numbers rise within a task and differ between tasks, so no global sort is
    needed.  Write the result before it is read: numbers are given as rows are computed.
    """
    last = replica_rows.agg(F.coalesce(F.max("change_seq"), F.lit(0))).first()[0]
    numbered = changes.withColumns({"change_seq": F.monotonically_increasing_id() + last + 1, "landed_at": landed_at})
    return numbered.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in replica_rows.schema.fields])


def _row_hash() -> Column:
    """A hash of a row's key and business values that tells NULL from the empty text and ignores the sign of zero."""
    return F.xxhash64("row_id", F.col("status").isNull(), "status", F.col("amount").isNull(),
                      F.col("amount") + F.lit(0.0), F.col("payload").isNull(), "payload")


def row_checksum_diff(source_rows: DataFrame, replica_rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per table and day of creation, row counts and hash sums of both sides, and whether their rows differ.

    Sums do not depend on row order, and 64-bit hashes make equal sums of
    different rows a matter of 1 in 10^19.  Only daily totals of both sides meet;
    inside the replica, keys find their current delivery on numbers alone.
    """
    m = manifest.where(F.col("problem").isNull()).select(
        "task_name", F.col("table_name").alias("listed"), "source_system", "target_system",
        F.col("target_table").alias("replica"), "dsn_value")
    day, wide = F.to_date("created_at"), "decimal(38,0)"
    source = (join_small(source_rows.select("source_schema", "table_name", day.alias("day"), _row_hash().alias("h")), m,
                         (F.col("source_schema") == F.col("source_system")) & (F.col("table_name") == F.col("listed")))
              .groupBy("task_name", "listed", "day").agg(F.count(F.lit(1)).alias("source_n"), F.sum(F.col("h").cast("decimal(20,0)")).alias("source_hash")))
    deliveries = join_small(
        replica_rows.select(*PAIR, "row_id", "dsn", "change_seq", day.alias("day"), not_deleted_now(F.col("op")).alias("live"),
                            _row_hash().alias("h")), m,
        (F.col("target_db") == F.col("target_system")) & (F.col("target_table") == F.col("replica"))
        & (F.col("dsn_value").isNull() | (F.col("dsn") == F.col("dsn_value"))))
    current = deliveries.groupBy("task_name", "listed", "row_id").agg(
        *[F.max_by(c, "change_seq").alias(c) for c in ("day", "live", "h")]).where("live")
    replica = current.groupBy("task_name", "listed", "day").agg(
        F.count(F.lit(1)).alias("replica_n"), F.sum(F.col("h").cast("decimal(20,0)")).alias("replica_hash"))
    both = source.join(replica, ["task_name", "listed", "day"], "full").select(
        "task_name", F.col("listed").alias("table_name"), "day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("source_n", "replica_n")],
        *[F.coalesce(F.col(c), F.lit(0)).cast(wide).alias(c) for c in ("source_hash", "replica_hash")])
    return both.withColumn("differs", F.expr("source_n != replica_n OR source_hash != replica_hash"))


def compact_feed(replica_rows: DataFrame) -> DataFrame:
    """One current row per relation, source system and key; keys whose current row is a delete are gone.

    ``change_seq`` identifies a delivery, so the rows to keep are found on keys
    and numbers, and wide rows move once, by a column without common values.
    """
    newest = (replica_rows.groupBy(*PAIR, "dsn", "row_id").agg(F.max("change_seq").alias("change_seq")).select("change_seq"))
    return (replica_rows.where(not_deleted_now(F.col("op"))).join(newest, "change_seq", "left_semi")
            .dropDuplicates(["change_seq"]).select(*replica_rows.columns))


def replica_settle_times(source_rows: DataFrame, replica_rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per table and day of audit value, when the day's source rows had all landed in the replica.

    ``settled_at`` covers the day and all days before it.  Repeated and later
    deliveries of a row do not matter; rows without a usable audit value are left out.
    """
    m = manifest.where(F.col("problem").isNull() & F.col("audit_col").isNotNull()).select(
        "task_name", F.col("table_name").alias("listed"), "source_system", "target_system",
        F.col("target_table").alias("replica"), "dsn_value", "audit_col")
    used = [r[0] for r in m.select(F.lower("audit_col")).distinct().collect()]
    time_value, key_value = resolve_columns(source_rows, F.col("audit_col"), used)
    parts = [F.floor(key_value / 10000), F.pmod(F.floor(key_value / 100), F.lit(100)), F.pmod(key_value, F.lit(100))]
    key_day = F.to_date(F.try_make_timestamp_ntz(*[p.cast("int") for p in parts], *[F.lit(0)] * 3))
    source = (join_small(source_rows, m, (F.col("source_schema") == F.col("source_system")) & (F.col("table_name") == F.col("listed")))
              .select("task_name", "listed", "row_id", F.coalesce(F.to_date(time_value), key_day).alias("day"))
              .where(F.col("day").isNotNull()))
    landed = (join_small(replica_rows.select(*PAIR, "row_id", "dsn", "landed_at"), m,
                         (F.col("target_db") == F.col("target_system")) & (F.col("target_table") == F.col("replica"))
                         & (F.col("dsn_value").isNull() | (F.col("dsn") == F.col("dsn_value"))))
              .groupBy("task_name", "listed", "row_id").agg(F.min("landed_at").alias("landed_at")))
    days = (source.join(landed, ["task_name", "listed", "row_id"], "left").groupBy("task_name", "listed", "day")
            .agg(F.count(F.lit(1)).alias("source_n"), F.count_if(F.col("landed_at").isNull()).alias("missing_n"),
                 F.max("landed_at").alias("day_landed_at")))
    so_far = Window.partitionBy("task_name", "listed").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("task_name", F.col("listed").alias("table_name"), "day", "source_n", "missing_n", "day_landed_at",
                       F.max("day_landed_at").over(so_far).alias("settled_at"))
