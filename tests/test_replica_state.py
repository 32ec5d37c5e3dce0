"""Repairing, compacting and comparing replicas."""

from collections import defaultdict

from pyspark.sql import functions as F

from rowtally import commands
from rowtally.operators import replica_state as S
from rowtally.operators.audit_migration import migrate_history
from rowtally.session import new_work_dir, persist_table

from helpers import rows_of


def test_an_appended_feed_repairs_every_replica(spark, odd):
    t, _, m = commands._manifest(spark, odd)
    changes = S.repair_changes(t.source_rows, t.replica_rows, m)
    assert {r.op for r in changes.select("op").distinct().collect()} == {"I", "U", "D"}
    feed = S.repair_feed(changes, t.replica_rows, F.lit("2026-07-01 00:00:00").cast("timestamp_ntz"))
    assert feed.schema.names == t.replica_rows.schema.names
    feed = persist_table(feed, new_work_dir(spark, "feed"))
    last = t.replica_rows.agg(F.max("change_seq")).first()[0]
    numbers = feed.agg(F.min("change_seq"), F.countDistinct("change_seq"), F.count("*")).first()
    assert numbers[0] > last and numbers[1] == numbers[2]
    assert S.repair_changes(t.source_rows, t.replica_rows.unionByName(feed), m).isEmpty()


def test_compacting_twice_changes_nothing(spark, odd):
    rows = spark.read.parquet(f"{odd}/replica_rows.parquet")
    once = S.compact_feed(rows)
    assert 0 < once.count() < rows.count()
    assert rows_of(S.compact_feed(once)) == rows_of(once)


def test_checksums_find_days_whose_rows_differ(spark, odd):
    t, _, m = commands._manifest(spark, odd)
    source, current = defaultdict(set), {}
    listed = [r.asDict() for r in m.where("problem IS NULL").collect()]
    value = lambda r: (r.row_id, r.status, None if r.amount is None else r.amount + 0.0, r.payload)
    src, rep = t.source_rows.collect(), t.replica_rows.collect()
    for k in listed:
        name = k["task_name"], k["table_name"]
        for r in src:
            if (r.source_schema, r.table_name) == (k["source_system"], k["table_name"]):
                source[*name, r.created_at.date()].add(value(r))
        for r in rep:
            if ((r.target_db, r.target_table) == (k["target_system"], k["target_table"]) and k["dsn_value"] in (None, r.dsn)
                    and r.change_seq >= current.get((*name, r.row_id), r).change_seq):
                current[*name, r.row_id] = r
    replica = defaultdict(set)
    for (task, table, _), r in current.items():
        if r.op != "D":
            replica[task, table, r.created_at.date()].add(value(r))
    expected = {(*k, len(source[k]), len(replica[k]), source[k] != replica[k]) for k in {*source, *replica}}
    found = commands.row_checksum_diff(spark, odd).collect()
    assert {(r.task_name, r.table_name, r.day, r.source_n, r.replica_n, r.differs) for r in found} == expected
    assert any(r.differs and r.source_n == r.replica_n for r in found) and any(not r.differs for r in found)


def test_hashes_tell_null_from_empty_text(spark):
    rows = spark.sql("""SELECT * FROM VALUES (1L, NULL, 0.0D, ''), (1L, '', 0.0D, NULL), (1L, '', NULL, ''), (1L, '', 0.0D, ''),
                        (1L, '', -0.0D, '') t(row_id, status, amount, payload)""")
    assert rows.select(S._row_hash()).distinct().count() == 4


def test_causes_add_up(spark, odd):
    counted = {(r.task_name, r.table_name): r.diff_count for r in commands.count_verdict(spark, odd).collect() if r.diff_count is not None}
    assert {(r.task_name, r.table_name): r.diff_count for r in commands.difference_causes(spark, odd).collect()} == counted


def test_migrating_keeps_or_quarantines_every_row(spark, odd):
    audit = spark.read.parquet(f"{odd}/recon_audit.parquet")
    # Made up: damaged and ambiguous ids.
    more = audit.limit(3).withColumn("batch_id", F.lit("OTHER")).unionByName(audit.limit(5).withColumn("rows_read", F.lit(-7).cast("long")))
    judged = migrate_history(audit.unionByName(more))
    assert {r[0] for r in judged.select("reason").distinct().collect()} == {None, "damaged_id", "ambiguous_id"}
    kept = judged.where("reason IS NULL").drop("reason")
    again = migrate_history(kept)
    assert again.where("reason IS NOT NULL").isEmpty()
    assert rows_of(again.drop("reason")) == rows_of(kept)
