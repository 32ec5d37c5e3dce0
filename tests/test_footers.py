import duckdb

from rowtally import commands
from rowtally.sources.footers import footer_session, stored_rows


def plan(df):
    return df._jdf.queryExecution().toString()


def test_partitions_are_counted_without_reading_a_column(spark, tmp_path):
    rows = [("A", 1, None), ("A", 1, None), ("A", None, None), ("B", 2, "x"), (None, 3, "y")]
    path = str(tmp_path / "relations")
    spark.createDataFrame(rows, "relation string, id long, v string").write.partitionBy("relation").parquet(path)
    session = footer_session(spark)
    counts = stored_rows(session, path, ("relation",))
    assert {r.relation: r.row_count for r in counts.collect()} == {"A": 3, "B": 1, None: 1}
    assert "PushedAggregation: [COUNT(*)]" in plan(counts)
    assert stored_rows(session, path).first().row_count == 5
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_table_without_rows(spark, tmp_path):
    path = str(tmp_path / "empty")
    spark.createDataFrame([], "id long").write.parquet(path)
    assert stored_rows(footer_session(spark), path).first().row_count == 0


def test_input_tables(spark, sf0001):
    counts = commands.stored_row_counts(spark, sf0001)
    assert plan(counts).count("PushedAggregation: [COUNT(*)]") >= 7
    for row in counts.collect():
        expected = duckdb.sql(f"SELECT count(*) FROM '{sf0001}/{row.table_name}.parquet'").fetchall()[0][0]
        assert row.row_count == expected
