"""The append-only audit and control tables, and the per-run count snapshot.

Neither Parquet nor a JDBC table can be updated in place from Spark, so both
tables only ever grow: a retry is made harmless by skipping audit rows whose
``recon_id`` is already present and control rows whose task already holds a
row for the run time.  Every append writes a folder of its own, so runs may
append at the same time.  A store can sit on top of read-only history tables
(for instance an earlier export); reads see the history plus everything
appended here.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtally.schemas import AUDIT_COLUMNS, AUDIT_SCHEMA, CONTROL_COLUMNS, CONTROL_SCHEMA
from rowtally.session import join_small


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file whole, or return False when it exists; of several callers at once exactly one writes it.

    This needs a file system whose rename never replaces a file, as on HDFS.
    Local disks replace files, so there the file is linked to its name instead.
    """
    jvm = spark.sparkContext._jvm
    target, draft = (jvm.org.apache.hadoop.fs.Path(p) for p in (path, f"{path}.{uuid.uuid4().hex}"))
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    try:
        if fs.getUri().getScheme() == "file":
            os.link(draft.toUri().getPath(), target.toUri().getPath())
            return True
        return not fs.exists(target) and bool(fs.rename(draft, target))
    except FileExistsError:
        return False
    finally:
        fs.delete(draft, False)


def read_small(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def written_by_runs(control: DataFrame) -> DataFrame:
    """The control rows that runs stored: all but each task's lowest version, which no run can start before."""
    first = control.groupBy("task_name").agg(F.min("version").alias("_first"))
    return control.join(first, "task_name").where(F.col("version") > F.col("_first")).drop("_first")


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class ReconStore:
    """Audit and control tables under ``root``, optionally seeded with history DataFrames."""

    def __init__(self, spark: SparkSession, root: str, audit_history: DataFrame | None = None,
                 control_history: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.audit_path = f"{self.root}/audit"
        self.control_path = f"{self.root}/control"
        self.snapshot_path = f"{self.root}/counts"
        self.reports: dict[str, str] = {}
        self._audit_history = audit_history
        self._control_history = control_history

    def _read(self, path, schema, history):
        parts = []
        if history is not None:
            parts.append(_conform(history, schema))
        if path_exists(self.spark, path):
            rows = self.spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)
            parts.append(_conform(rows, schema))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def audit(self) -> DataFrame:
        """The audit table as it stands: history plus appended rows, repeats included."""
        return self._read(self.audit_path, AUDIT_SCHEMA, self._audit_history)

    def control(self) -> DataFrame:
        """The control table as it stands."""
        return self._read(self.control_path, CONTROL_SCHEMA, self._control_history)

    def present_audit_ids(self, new_rows: DataFrame, known_rows: int | None = None) -> DataFrame:
        """The ``recon_id`` values of ``new_rows`` already in the audit table.

        The new ids are the small side: they are broadcast (after a size
        check, skipped when ``known_rows`` already bounds them) against the
        audit table's id column, so the history is filtered map-side and
        never shuffled.
        """
        from rowtally.session import BROADCAST_ROW_LIMIT
        ids = new_rows.select("recon_id").distinct()
        history = self.audit().select("recon_id")
        if known_rows is not None and known_rows <= BROADCAST_ROW_LIMIT:
            return history.join(F.broadcast(ids), "recon_id", "left_semi").distinct()
        return join_small(history, ids, "recon_id", "left_semi").distinct()

    def append_audit(self, new_rows: DataFrame, known_rows: int | None = None) -> None:
        """Append, in one write job, each new row whose recon_id is not yet present.

        Of new rows that share an id, the first in column order is appended.
        The files to read are listed when the write is planned, so the job
        never reads what it appends.  ``known_rows`` is an upper bound on the
        new rows when the caller has one.
        """
        others = [c for c in AUDIT_COLUMNS if c != "recon_id"]
        rows = _conform(new_rows, AUDIT_SCHEMA).groupBy("recon_id").agg(F.min(F.struct(*others)).alias("r")).select("recon_id", "r.*")
        missing = rows.join(self.present_audit_ids(rows, known_rows), "recon_id", "left_anti").select(*AUDIT_COLUMNS)
        missing.write.parquet(f"{self.audit_path}/{uuid.uuid4().hex}")

    def append_control(self, new_rows: DataFrame) -> None:
        """Append, in one write job, the control rows not already present for the same task and run time."""
        rows = _conform(new_rows, CONTROL_SCHEMA)
        done = written_by_runs(self.control()).select("task_name", "recon_datetime").distinct()
        missing = rows.join(done, ["task_name", "recon_datetime"], "left_anti").select(*CONTROL_COLUMNS)
        missing.write.parquet(f"{self.control_path}/{uuid.uuid4().hex}")

    def write_report(self, name: str, rows: DataFrame) -> None:
        """Write a report to a folder of its own beside the tables; ``reports`` holds the latest path by name."""
        path = f"{self.root}/reports/{name}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        self.reports[name] = path

    def snapshot_counts(self, counts: DataFrame, run_id: str) -> DataFrame:
        """Persist a run's counts under its id, replacing any earlier write, and read them back."""
        path = f"{self.snapshot_path}/{run_id}"
        counts.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path).withColumn("snapshot_id", F.lit(run_id))
