"""Task config: the table list, the key=value lookups and the connection profiles.

Config arrives as raw lines, one row per line (``task_name, file_name,
line_no, line``), either from a table or read from a folder of text files
with :func:`read_config_folder`.  Parsing rules are the same everywhere:
lines are stripped of surrounding white space (carriage returns included),
empty lines and '#' comments are skipped, a lookup line splits at its first
'=' and the last line setting a key wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtally.functions.text import empty_to_null, strip_edges

TABLE_LIST_FILE = "tables.txt"
AUDIT_COLS_FILE = "audit_cols.properties"
TARGET_TABLES_FILE = "target_tables.properties"
TARGET_ENGINES_FILE = "target_engines.properties"
SOURCE_PROFILE_FILE = "source.conn"
TARGET_PROFILE_FILE = "target.conn"
LOOKUP_SUFFIXES = (".properties", ".conn")

# Profile keys whose values never leave the profile reader.
CREDENTIAL_KEYS = ("PASSWORD", "USERNAME")


def read_config_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read ``<root>/<task>/<file>`` text files into raw config lines.

    Each file is read whole (config files are small) and split into numbered
    lines, so line numbers follow the file and not the read partitioning.
    """
    files = (spark.read.text(f"{root.rstrip('/')}/*/*", wholetext=True)
             .select(F.col("_metadata.file_path").alias("path"), F.col("value")))
    parts = F.split(F.col("path"), "/")
    lines = (files
             .select(F.element_at(parts, -2).alias("task_name"),
                     F.element_at(parts, -1).alias("file_name"),
                     F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"))
             .select("task_name", "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))
    # A final newline leaves one empty trailing element; it is not a line.
    lines = lines.withColumn("_last", F.max("line_no").over(_by_file()))
    return lines.where(~((F.col("line_no") == F.col("_last")) & (F.col("line") == ""))).select(
        "task_name", "file_name", "line_no", "line")


def _by_file():
    from pyspark.sql import Window
    return Window.partitionBy("task_name", "file_name")


def clean_lines(config_lines: DataFrame) -> DataFrame:
    """Config lines with ``text`` stripped, empty lines and comments removed."""
    return (config_lines
            .withColumn("text", strip_edges(F.col("line")))
            .where((F.col("text") != "") & ~F.col("text").startswith("#")))


def manifest_scan(config_lines: DataFrame) -> DataFrame:
    """Each task's listed tables: one row per task and distinct name, at its first line.

    Columns: task_name, table_name, list_position.
    """
    return (clean_lines(config_lines.where(F.col("file_name") == TABLE_LIST_FILE))
            .groupBy("task_name", F.col("text").alias("table_name"))
            .agg(F.min("line_no").cast("int").alias("list_position")))


def split_lookup_lines(config_lines: DataFrame) -> DataFrame:
    """Every key=value line of the lookup and profile files, before repeats are resolved.

    Columns: task_name, file_name, line_no, key, value.  A line without '='
    is a key with an empty value.
    """
    lookups = config_lines.where(
        F.col("file_name").endswith(LOOKUP_SUFFIXES[0]) | F.col("file_name").endswith(LOOKUP_SUFFIXES[1]))
    text = F.col("text")
    has_sep = F.instr(text, "=") > 0
    key = F.when(has_sep, F.substring_index(text, "=", 1)).otherwise(text)
    value = F.when(has_sep, F.expr("substr(text, instr(text, '=') + 1)")).otherwise(F.lit(""))
    return (clean_lines(lookups)
            .select("task_name", "file_name", "line_no",
                    strip_edges(key).alias("key"), strip_edges(value).alias("value")))


def lookup_scan(config_lines: DataFrame) -> DataFrame:
    """One current value per task, file and key; the highest line setting a key wins.

    Columns: task_name, file_name, key, value, line_no.
    """
    latest = (split_lookup_lines(config_lines)
              .groupBy("task_name", "file_name", "key")
              .agg(F.max(F.struct("line_no", "value")).alias("last")))
    return latest.select("task_name", "file_name", "key",
                         F.col("last.value").alias("value"), F.col("last.line_no").alias("line_no"))


def lookup_values(lookups: DataFrame, file_name: str, value_name: str) -> DataFrame:
    """``(task_name, table_name, <value_name>)`` for one lookup file, keys taken as table names."""
    return (lookups.where(F.col("file_name") == file_name)
            .select("task_name", F.col("key").alias("table_name"), F.col("value").alias(value_name)))


def profile_scan(config_lines: DataFrame, lookups: DataFrame | None = None) -> DataFrame:
    """One typed profile row per task that has a source.conn, without credentials.

    Columns: task_name, source_engine, target_kind, source_schema, lake_db,
    att, audit_col_type, target_schema, prefix, suffix, delete_col, dsn_value.
    Target fields are NULL when the task has no target.conn.
    """
    if lookups is None:
        lookups = lookup_scan(config_lines)
    wanted = lookups.where(F.col("file_name").isin(SOURCE_PROFILE_FILE, TARGET_PROFILE_FILE)
                           & ~F.col("key").isin(*CREDENTIAL_KEYS))

    def val(file_name, key):
        return F.max(F.when((F.col("file_name") == file_name) & (F.col("key") == key), F.col("value")))

    values = wanted.groupBy("task_name").agg(
        val(SOURCE_PROFILE_FILE, "DB_TYPE").alias("db_type"),
        val(SOURCE_PROFILE_FILE, "TARGET").alias("target"),
        val(SOURCE_PROFILE_FILE, "SCHEMA_NAME").alias("source_schema"),
        val(SOURCE_PROFILE_FILE, "DB_NAME").alias("lake_db"),
        val(SOURCE_PROFILE_FILE, "DB_NAME_ATT").alias("db_name_att"),
        val(SOURCE_PROFILE_FILE, "AUDIT_COL_TYPE").alias("audit_col_type"),
        val(TARGET_PROFILE_FILE, "SCHEMA_NAME").alias("target_schema"),
        val(TARGET_PROFILE_FILE, "TBL_NM_PREFIX").alias("prefix"),
        val(TARGET_PROFILE_FILE, "TBL_NM_SUFFIX").alias("suffix"),
        val(TARGET_PROFILE_FILE, "DELETE_COLUMN_NAME").alias("delete_col"),
        val(TARGET_PROFILE_FILE, "ENABLE_DSN").alias("enable_dsn"),
        val(TARGET_PROFILE_FILE, "DSN_CONDITION").alias("dsn_condition"),
    )
    has_source = (config_lines.where(F.col("file_name") == SOURCE_PROFILE_FILE)
                  .select("task_name").distinct())
    return (has_source.join(values, "task_name", "left")
            .select(
                "task_name",
                F.upper("db_type").alias("source_engine"),
                F.upper("target").alias("target_kind"),
                "source_schema",
                "lake_db",
                F.coalesce(F.col("db_name_att") != "", F.lit(False)).alias("att"),
                "audit_col_type",
                "target_schema",
                empty_to_null(F.col("prefix")).alias("prefix"),
                empty_to_null(F.col("suffix")).alias("suffix"),
                empty_to_null(F.col("delete_col")).alias("delete_col"),
                F.when(F.col("enable_dsn") == "Y", F.col("dsn_condition")).alias("dsn_value"),
            ))
