"""Lake replicas held as catalog tables, one table per relation.

When replicas live in the Spark catalog as ``<namespace>.<table>`` (for
instance ``SALES_RAW.ORDERS``), each is counted with its own time scope as a
literal predicate, so partition pruning and Parquet filter pushdown apply per
table.  Branches are unioned in batches; a relation that does not exist gets
a NULL count instead of failing the whole union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtally.sources.jdbc import CountSpec, literal_scope, pushdown_counts


def lake_counts(spark: SparkSession, scopes: list, batch_size: int = 200) -> DataFrame:
    """Count catalog lake tables under each scope row's time scope.

    ``scopes`` are rows (or dicts) with task_name, table_name, target_system,
    target_table, audit_col, grain, lower and upper.  Returns task_name,
    table_name, target_count; missing relations give NULL.
    """
    specs, missing = [], []
    for r in scopes:
        r = r.asDict() if hasattr(r, "asDict") else dict(r)
        name = f"{r['target_system']}.{r['target_table']}"
        keys = {"task_name": r["task_name"], "table_name": r["table_name"]}
        if not spark.catalog.tableExists(name):
            missing.append(keys)
            continue

        def pred(df, r=r):
            return literal_scope(df, r.get("audit_col"), r.get("grain") or "exact", r.get("lower"), r.get("upper"))

        specs.append(CountSpec(keys, name, pred))
    schema = "task_name string, table_name string, target_count bigint"
    out = spark.createDataFrame([(m["task_name"], m["table_name"], None) for m in missing], schema)
    if specs:
        counted = pushdown_counts(spark, specs, batch_size).withColumnRenamed("row_count", "target_count")
        out = out.unionByName(counted.select("task_name", "table_name", F.col("target_count").cast("bigint")))
    return out
