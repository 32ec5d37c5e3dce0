"""Counts of each replica's live rows, kept current from its change feed.

A change may correct or delete a row that an earlier batch counted.  Each batch
therefore writes the newest change of every row that it touched, with the cut-off
from which the row counts.  A later batch looks its rows up there, takes their
earlier contributions back and adds its own.

What a batch writes goes to folders of its own and is derived from those of earlier
batches, so a batch that is repeated after a failure writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtally.functions.predicates import resolve_columns, scope_bucket
from rowtally.functions.timestamps import add_minutes
from rowtally.operators.counts import KEYS, REPLICA, SOURCE, _restore_keys, audit_candidates, relation_names, scope_join
from rowtally.operators.replica_state import not_deleted_now
from rowtally.plans.series import bucket_counts
from rowtally.session import new_work_dir, persist_table
from rowtally.streaming.counts import grid_verdicts, on_grid

ROW = (*KEYS, "row_id")
NEWEST = "task_name string, table_name string, row_id long, change_seq long, due long, was long, batch long"
# Every so many batches all rows are written, so that later ones need not read further back.
WHOLE_EVERY = 50
TOTALS = "task_name string, table_name string, due timestamp_ntz, rows long"


def scoped_changes(changes: DataFrame, scopes: DataFrame) -> DataFrame:
    """Each change of the scopes' replicas with the cut-off (``due``, microseconds) from which its row counts.

    ``due`` is NULL for deletes and for rows without a usable audit value:
    they count nowhere, but take back what their row counted before.
    """
    names = relation_names(scopes)
    joined = scope_join(changes, scopes, REPLICA, KEYS, names,
                        extra=(F.col("w0").alias("_w0"), F.col("step").alias("_step")))
    time_v, key_v = resolve_columns(changes, F.col("_audit"), audit_candidates(names))
    k = scope_bucket(time_v, key_v, F.col("_audit"), F.col("_grain"), F.col("_w0"), F.col("_step"))
    own = joined.where(F.col("_dsn").isNull() | (F.col("dsn") == F.col("_dsn"))).withColumn("_k", k)
    due = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"),
                           add_minutes(F.col("_w0"), F.col("_k") * F.col("_step")))
    tagged = own.withColumn("due", F.when(not_deleted_now(F.col("op")) & F.col("_k").isNotNull(), due))
    return _restore_keys(tagged, changes, KEYS).select(*ROW, "change_seq", "due")


def newest_changes(changes: DataFrame, earlier: DataFrame) -> DataFrame:
    """Each row's newest change, with the cut-off (``was``) from which it counted by its earlier newest change.

    Of a row's changes the one with the greatest ``change_seq`` holds; a row
    whose earlier change holds still has ``was`` equal to ``due``.
    """
    change = F.struct("change_seq", "due")
    both = earlier.select(*ROW, "change_seq", "due", F.lit(True).alias("old")).unionByName(changes.withColumn("old", F.lit(False)))
    newest = both.groupBy(*ROW).agg(F.max(change).alias("now"), F.max(F.when(F.col("old"), change)).alias("before"))
    # A change that comes twice is no newer one.
    held = F.when(F.col("now.change_seq") == F.col("before.change_seq"), F.col("before")).otherwise(F.col("now"))
    return newest.select(*ROW, held["change_seq"].alias("change_seq"), held["due"].alias("due"), F.col("before.due").alias("was"))


def published_verdicts(spark: SparkSession, output: str) -> DataFrame:
    """The verdicts after the last finished batch."""
    verdicts = spark.read.parquet(f"{output}/verdicts")
    last = verdicts.agg(F.max("batch")).first()[0]
    return verdicts.where(F.col("batch") == last).drop("batch")


def start_change_stream(changes: DataFrame, source_rows: DataFrame, scopes: DataFrame, n: int, checkpoint: str,
                        output: str, trigger_once: bool = True):
    """Start keeping live counts at ``n`` cut-offs current; each batch publishes corrected verdicts.

    ``scopes`` comes from :func:`rowtally.plans.series.grid_scopes`; tables with a
    problem are left out.  Changes may arrive in any order: of a row's changes the
    one with the greatest ``change_seq`` holds, an unknown operation keeps the row,
    and no change is dropped for being late.  Source counts are taken once, when
    the query starts.  A query resumes from ``checkpoint`` with the same ``output``
    and neither loses nor repeats changes.  Read the results with
    :func:`published_verdicts`.  Returns the StreamingQuery.
    """
    spark = source_rows.sparkSession
    work = new_work_dir(spark, "change-stream")
    scopes = persist_table(scopes.where(F.col("problem").isNull()), f"{work}/scopes")
    source = persist_table(bucket_counts(source_rows, scopes, SOURCE, n).select(
        *KEYS, F.lit("source").alias("side"), "k", F.col("n").alias("rows")), f"{work}/source")

    def publish(arrived: DataFrame, batch: int) -> None:
        session = arrived.sparkSession
        arrived = arrived.groupBy(*ROW).agg(F.max(F.struct("change_seq", "due")).alias("c")).select(*ROW, "c.*").persist()
        earlier = session.createDataFrame([], NEWEST)
        if batch:
            whole = (batch - 1) // WHOLE_EVERY * WHOLE_EVERY
            earlier = session.read.schema(NEWEST).parquet(f"{output}/newest").where(F.col("batch").between(whole, batch - 1))
        if batch % WHOLE_EVERY:
            earlier = earlier.join(arrived.select(*ROW), list(ROW), "left_semi")
        newest = persist_table(newest_changes(arrived, earlier), f"{output}/newest/batch={batch}")
        arrived.unpersist()
        change = F.inline(F.array(F.struct(F.col("was").alias("due"), F.lit(-1).alias("rows")), F.struct("due", F.lit(1).alias("rows"))))
        new = (newest.where(~F.col("was").eqNullSafe(F.col("due"))).select(*KEYS, change).where("due IS NOT NULL")
               .select(*KEYS, F.timestamp_micros("due").cast("timestamp_ntz").alias("due"), F.col("rows").cast("long").alias("rows")))
        if batch:
            new = new.unionByName(session.read.schema(TOTALS).parquet(f"{output}/totals/batch={batch - 1}"))
        totals = new.groupBy(*KEYS, "due").agg(F.sum("rows").alias("rows")).where("rows != 0")
        totals = persist_table(totals, f"{output}/totals/batch={batch}").withColumn("side", F.lit("replica"))
        verdicts = grid_verdicts(on_grid(totals, scopes, n).unionByName(source), scopes, n)
        verdicts.withColumnRenamed("target_count", "live_count").write.mode("overwrite").parquet(f"{output}/verdicts/batch={batch}")

    writer = scoped_changes(changes, scopes).writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()
