"""Loading the service's input tables from a folder of Parquet files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "recon_config_lines",
    "relation_catalog",
    "source_rows",
    "replica_rows",
    "recon_control",
    "recon_audit",
    "run_requests",
)

# Schemas read from Parquet footers, by (path, length, modification time).
_SCHEMAS: dict = {}


def _file_version(spark: SparkSession, path: str) -> tuple:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    status = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p)
    return path, int(status.getLen()), int(status.getModificationTime())


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; the scan is lazy, so unused columns are never read.

    The schema is taken from the footers once per file version and then
    given to the reader, which skips the schema-inference job on later reads.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    key = _file_version(spark, path)
    schema = _SCHEMAS.get(key)
    if schema is None:
        df = spark.read.parquet(path)
        _SCHEMAS[key] = df.schema
        return df
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy handles on the tables a reconciliation reads; each is opened on first use.

    ``source_rows`` and ``replica_rows`` hold many relations stacked: a source
    relation is one (source_schema, table_name), a replica relation one
    (target_db, target_table).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _t(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def config_lines(self) -> DataFrame:
        return self._t("recon_config_lines")

    @cached_property
    def catalog(self) -> DataFrame:
        return self._t("relation_catalog")

    @cached_property
    def source_rows(self) -> DataFrame:
        return self._t("source_rows")

    @cached_property
    def replica_rows(self) -> DataFrame:
        return self._t("replica_rows")

    @cached_property
    def control(self) -> DataFrame:
        return self._t("recon_control")

    @cached_property
    def audit(self) -> DataFrame:
        return self._t("recon_audit")

    @cached_property
    def requests(self) -> DataFrame:
        return self._t("run_requests")


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the input tables under ``folder`` (lazily, on first use)."""
    return Tables(spark, folder)
