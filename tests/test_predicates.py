"""Scope predicates and scalar functions on small hand-made rows, boundaries included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowtally.functions import predicates as P
from rowtally.functions.ids import count_label, label_count, label_table, recon_id
from rowtally.functions.timestamps import add_minutes, key_floor_timestamp, parse_cutoff_text, step_minutes
from rowtally.functions.verdicts import diff_count, recon_status, run_status
from rowtally.operators.manifest import affixed_name

W = dt.datetime(2024, 1, 15, 12, 0, 0)
BOUNDARY = [
    (1, dt.datetime(2024, 1, 15, 0, 0, 0), "I", "EAST"),
    (2, dt.datetime(2024, 1, 15, 12, 0, 0), "D", "EAST"),
    (3, dt.datetime(2024, 1, 15, 12, 0, 0, 500000), "U", "WEST"),
    (4, dt.datetime(2024, 1, 15, 23, 59, 59), None, "EAST"),
    (5, dt.datetime(2024, 1, 16, 0, 0, 0), "d", None),
    (6, None, "I", "EAST"),
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(BOUNDARY, "id long, updated_at timestamp_ntz, op string, dsn string")


def kept(df, pred):
    return sorted(r.id for r in df.where(pred).collect())


def test_boundary_rows(rows):
    a = F.col("updated_at")
    assert kept(rows, P.at_or_before(a, W)) == [1, 2]
    assert kept(rows, P.second_at_or_before(a, W)) == [1, 2, 3]
    assert kept(rows, P.date_at_or_before(a, W)) == [1, 2, 3, 4]
    assert kept(rows, P.between_midnights(a, dt.date(2024, 1, 15), dt.date(2024, 1, 16))) == [1, 2, 3, 4, 5]
    assert kept(rows, P.no_time_scope()) == [1, 2, 3, 4, 5, 6]
    assert kept(rows, P.from_system(F.col("dsn"), "EAST")) == [1, 2, 4, 6]
    assert kept(rows, P.not_deleted(F.col("op"))) == [1, 3, 5, 6]
    both = P.all_of(P.at_or_before(a, W), P.from_system(F.col("dsn"), "EAST"), P.not_deleted(F.col("op")))
    assert kept(rows, both) == [1]


def test_column_bounds_agree_with_literal_bounds(rows):
    a, w = F.col("updated_at"), F.lit("2024-01-15 12:00:00").cast("timestamp_ntz")
    assert kept(rows, P.second_at_or_before(a, w)) == [1, 2, 3]
    assert kept(rows, P.date_at_or_before(a, w)) == [1, 2, 3, 4]


def test_scope_predicate_grains(rows):
    r = rows.withColumn("audit", F.lit("UPDATED_AT")).withColumn("hi", F.lit("2024-01-15 12:00:00").cast("timestamp_ntz"))
    tv, kv = P.resolve_columns(rows, F.col("audit"))
    lo = F.lit(None).cast("timestamp_ntz")
    for grain, ids in (("exact", [1, 2]), ("second", [1, 2, 3]), ("date", [1, 2, 3, 4]), ("key", [1, 2, 3, 4])):
        assert kept(r, P.scope_predicate(tv, kv, F.col("audit"), F.lit(grain), lo, F.col("hi"))) == ids
    no_audit = P.scope_predicate(tv, kv, F.lit(None).cast("string"), F.lit("exact"), lo, F.col("hi"))
    assert kept(r, no_audit) == [1, 2, 3, 4, 5, 6]


def test_bucket_index_is_first_cutoff_that_includes_the_row(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 4, 0),), (dt.datetime(2024, 1, 1, 4, 0, 0, 1),),
                                (dt.datetime(2023, 12, 31),), (None,)], "v timestamp_ntz")
    k = P.scope_bucket(F.col("v"), F.lit(None).cast("bigint"), F.lit("v"), F.lit("exact"),
                       F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"), F.lit(240))
    got = [r[0] for r in df.select(k).collect()]
    assert got == [1, 2, 0, None]


def test_key_cutoff_and_invalid_keys(spark):
    df = spark.createDataFrame([(20240115,), (20240116,), (20240230,), (20241301,), (None,)], "k long")
    assert sorted(r.k for r in df.where(P.key_at_or_before(F.col("k"), W)).collect()) == [20240115]
    floors = [r[0] for r in df.select(key_floor_timestamp(F.col("k"))).collect()]
    assert floors[:4] == [dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 16), dt.datetime(2024, 3, 1),
                          dt.datetime(2025, 1, 1)]
    assert floors[4] is None


def test_cutoff_steps(spark):
    df = spark.createDataFrame([("ORACLE", 240), ("MYSQL", 30), ("AS400DB2", 30), ("teradata", 30)],
                               "engine string, f int")
    start = F.lit("2024-01-15 22:00:00").cast("timestamp_ntz")
    got = [r[0] for r in df.select(add_minutes(start, step_minutes(F.col("engine"), F.col("f")))).collect()]
    assert got == [dt.datetime(2024, 1, 16, 2), dt.datetime(2024, 1, 15, 22, 30), dt.datetime(2024, 1, 16, 22),
                   dt.datetime(2024, 1, 15, 22, 30)]


def test_cutoff_text_forms(spark):
    texts = ["2024-01-15 22:00:00", "[2024-01-15 22:00:00.0]", " [2024-01-15 22:00:07.123456] ", "2024-01-15",
             "2024-02-30 00:00:00", "not a time", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_cutoff_text(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 1, 15, 22), dt.datetime(2024, 1, 15, 22), dt.datetime(2024, 1, 15, 22, 0, 7),
                   dt.datetime(2024, 1, 15), None, None, None]


def test_names_ids_labels_and_verdicts(spark):
    df = spark.createDataFrame([("orders", "stg_", "_v2"), ("orders", "", "_v2"), ("orders", None, None)],
                               "t string, p string, s string")
    assert [r[0] for r in df.select(affixed_name(F.col("t"), F.col("p"), F.col("s"))).collect()] == [
        "stg_orders", "orders_v2", "orders"]
    one = spark.range(1)
    rid = one.select(recon_id(F.lit("T"), F.lit("X"), F.lit("2021-12-27 00:00:00").cast("timestamp_ntz"))).first()[0]
    assert rid == "RECON_T_X_20211227000000"
    lab = one.select(count_label(F.lit("A=B"), F.lit(12).cast("bigint")).alias("l")).select(
        label_table(F.col("l")), label_count(F.col("l"))).first()
    assert tuple(lab) == ("A=B", 12)
    v = spark.createDataFrame([(0, 0), (5, None), (3, 2)], "s long, t long").select(
        diff_count(F.col("s"), F.col("t")).alias("d"), run_status(F.col("s"), F.col("t")).alias("r"))
    got = [tuple(r) for r in v.select("d", recon_status(F.col("d")), "r").collect()]
    assert got == [(0, "PASSED", "SUCCESS"), (None, "FAILED", "ERROR"), (1, "FAILED", "SUCCESS")]
