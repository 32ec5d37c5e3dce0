"""Reconciling relations that are catalog tables of their own.

Each relation is counted from the files of its own table.  Parquet tables with
the same columns are read by one scan, which knows by a row's file which table it
belongs to; so neither plans nor jobs grow in number with the relations.  Other
tables (views, partitioned tables, other formats) get a reader each, with the
scope as literal predicates, in batches whose counts are written before the next
begins.  A table that is missing, or lacks a column its count needs, gets a NULL
count and stops nothing else.
"""

from __future__ import annotations

import re
from dataclasses import replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtally.functions.predicates import all_of, from_system, not_deleted
from rowtally.operators.counts import REPLICA, SOURCE, Side, counted, side_counts
from rowtally.plans.reconcile import RUN_KEYS, Reconciler
from rowtally.session import new_work_dir
from rowtally.sources.jdbc import MissingColumnError, literal_scope

# Readers in one job.
BATCH = 100
# Columns that a scan over several tables can test.
_AUDIT_TYPES = (T.TimestampNTZType, T.TimestampType, T.DateType, T.LongType, T.IntegerType, T.ShortType)
# What a scope says about the rows that count.
_SCOPE = {"audit_col": "string", "grain": "string", "lower": "timestamp_ntz", "upper": "timestamp_ntz",
          "replica_kind": "string", "dsn_value": "string", "delete_col": "string"}


def _column(table: DataFrame, name: str) -> Column:
    found = next((c for c in table.columns if c.lower() == name.lower()), None)
    if found is None:
        raise MissingColumnError(f"no column {name!r}")
    return F.col(found)


def _scope(table: DataFrame, scope, side: Side) -> Column:
    """The rows of a relation's own table that a scope counts."""
    parts = [literal_scope(table, scope["audit_col"], scope["grain"], scope["lower"], scope["upper"])]
    if side is REPLICA and scope["replica_kind"] == "database":
        if scope["dsn_value"] is not None:
            parts.append(from_system(_column(table, "dsn"), scope["dsn_value"]))
        if scope["delete_col"] is not None:
            parts.append(not_deleted(_column(table, scope["delete_col"])))
    return all_of(*parts)


def _count(spark: SparkSession, scopes: list, side: Side) -> DataFrame | None:
    """One row per scope of a relation with its count, from one scan of its table; None if no scope can be counted."""
    try:
        table = spark.table(scopes[0]["identifier"])
    except AnalysisException:
        return None
    tests = []
    for scope in scopes:
        try:
            tests.append(([F.lit(scope[k]).alias(k) for k in RUN_KEYS], _scope(table, scope, side)))
        except MissingColumnError:
            continue
    if len(tests) == 1:  # a filter reaches the table's files
        keys, test = tests[0]
        return table.where(test).agg(F.count(F.lit(1)).alias("n")).select(*keys, "n")
    counts = [F.struct(*keys, F.count_if(test).alias("n")) for keys, test in tests]
    return table.agg(F.array(*counts).alias("c")).select(F.inline("c")) if counts else None


def _plain_tables(spark: SparkSession, identifiers) -> dict[tuple[str, int], dict[str, str]]:
    """The folders of those tables that are unpartitioned Parquet files, by the tables' columns and the folders' depth."""
    wanted, found = set(identifiers), {}
    for database in sorted({i.rpartition(".")[0] for i in wanted if re.fullmatch(r"\w+\.\w+", i)}):
        try:
            listed = spark.sql(f"SHOW TABLE EXTENDED IN {database} LIKE '*'")
        except AnalysisException:
            continue
        about = F.col("information")
        plain = listed.where(about.rlike(r"(?m)^Provider: parquet$") & ~about.rlike(r"(?m)^(Partition Columns: |Type: VIEW)")).select(
            F.concat(F.lit(f"{database}."), "tableName").alias("identifier"),
            F.regexp_extract(about, r"(?m)^Location: (.*)$", 1).alias("place"),
            F.regexp_extract(about, r"(?s)\nSchema: (.*)$", 1).alias("columns"))
        for table in plain.toLocalIterator():
            # File names come back encoded, so only folders whose names stay as they are can be told by them.
            if table.identifier in wanted and re.fullmatch(r"[\w./:=~-]+", table.place, re.ASCII):
                place = re.sub("^file:/+", "file:/", table.place.rstrip("/"))
                found.setdefault((table.columns, place.count("/")), {})[table.identifier] = place
    return found


def _testable(scope, types: dict[str, T.DataType], side: Side) -> bool:
    """Whether a table with columns of these types has all that a scope tests, in types that need no conversion."""
    if scope["audit_col"] is not None and not isinstance(types.get(scope["audit_col"].lower()), _AUDIT_TYPES):
        return False
    if side is SOURCE or scope["replica_kind"] != "database":
        return True
    columns = ["dsn"] * (scope["dsn_value"] is not None) + [scope["delete_col"]] * (scope["delete_col"] is not None)
    return all(isinstance(types.get(c.lower()), T.StringType) for c in columns)


def _count_together(spark: SparkSession, schema: T.StructType, asked: list, side: Side) -> DataFrame | None:
    """One row per scope with its count, from one scan; ``asked`` pairs each scope with its table's folder.

    All folders have the same depth.  None if one of them does not exist.
    """
    try:
        rows = spark.read.schema(schema).parquet(*sorted({place for place, _ in asked}))
    except AnalysisException:
        return None
    file = F.replace(F.col("_metadata.file_path"), F.lit("file:///"), F.lit("file:/"))
    rows = rows.select("*", F.substring_index(file, "/", asked[0][0].count("/") + 1).alias("_place"))
    if "dsn" not in {c.lower() for c in rows.columns}:
        rows = rows.withColumn("dsn", F.lit(None).cast("string"))
    scopes = spark.createDataFrame(
        [(*(s[k] for k in RUN_KEYS), place, *(s[k] for k in _SCOPE), None) for place, s in asked],
        ", ".join([*(f"{k} string" for k in RUN_KEYS), "place string", *(f"{k} {t}" for k, t in _SCOPE.items()), "problem string"]))
    by_place = replace(side, system_col="_place", table_col="_place", scope_system="place", scope_table="place")
    names = {"audit_cols": {s["audit_col"] for _, s in asked}, "delete_cols": {s["delete_col"] for _, s in asked},
             "scope_rows": len(asked)}
    return side_counts(rows, scopes, by_place, "n", RUN_KEYS, names).select(*RUN_KEYS, "n")


def table_counts(scopes: DataFrame, tables: DataFrame, side: Side, name: str) -> DataFrame:
    """``scopes`` with one count column ``name``, taken from each relation's own table.

    ``tables`` names the catalog table (``identifier``) of each relation by
    ``side``, ``system_name`` and ``table_name``; names are told apart by case.
    """
    spark = scopes.sparkSession
    known = tables.where(F.col("side") == side.name).select(
        F.col("system_name").alias(side.scope_system), F.col("table_name").alias(side.scope_table), "identifier")
    wanted = (scopes.where(counted(scopes, side)).join(known, [side.scope_system, side.scope_table])
              .select(*RUN_KEYS, "identifier", *_SCOPE))
    # One row per table of a run: config-sized, like the list of tables itself.
    relations: dict[str, list] = {}
    for scope in wanted.toLocalIterator():
        relations.setdefault(scope["identifier"], []).append(scope)
    path, written = new_work_dir(spark, "table-counts"), False
    for places in _plain_tables(spark, relations).values():
        schema = spark.table(next(iter(places))).schema
        types = {f.name.lower(): f.dataType for f in schema}
        places = {i: place for i, place in places.items() if all(_testable(s, types, side) for s in relations[i])}
        counts = _count_together(spark, schema, [(p, s) for i, p in places.items() for s in relations[i]], side) if places else None
        if counts is not None:
            counts.write.mode("append").parquet(path)
            written = True
            relations = {i: group for i, group in relations.items() if i not in places}
    listed = list(relations.values())
    for at in range(0, len(listed), BATCH):
        branches = [b for b in (_count(spark, group, side) for group in listed[at:at + BATCH]) if b is not None]
        if branches:
            reduce(DataFrame.unionByName, branches).coalesce(8).write.mode("append").parquet(path)
            written = True
    schema = ", ".join(f"{k} string" for k in RUN_KEYS) + ", n long"
    counts = spark.read.schema(schema).parquet(path) if written else spark.createDataFrame([], schema)
    return scopes.join(counts.withColumnRenamed("n", name), list(RUN_KEYS), "left")


class SeparateTablesReconciler(Reconciler):
    """Runs like those of :class:`Reconciler`, over relations that are catalog tables of their own.

    The row tables of its inputs are not read; ``tables`` names each relation's table.
    """

    tables: DataFrame

    def count_pairs(self, scopes: DataFrame, names) -> DataFrame:
        source = table_counts(scopes, self.tables, SOURCE, "source_count").select(*RUN_KEYS, "source_count")
        return table_counts(scopes, self.tables, REPLICA, "target_count").join(source, list(RUN_KEYS), "left")
