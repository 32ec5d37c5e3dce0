"""The manifest: one validated row per task and listed table with everything a count needs.

All inputs are config-sized (a row per task, table or config line), so the
lookups below are equi-joins on task and case-sensitive table name that the
planner broadcasts; no business row is touched here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtally.sources.config import (AUDIT_COLS_FILE, CREDENTIAL_KEYS, TABLE_LIST_FILE, TARGET_ENGINES_FILE,
                                     TARGET_TABLES_FILE, lookup_scan, lookup_values,
                                     manifest_scan, profile_scan, split_lookup_lines)
from rowtally.functions.text import empty_to_null, strip_edges

# Target kinds that name one engine for every table; anything else is compound.
SINGLE_TARGET_KINDS = ("HIVE", "ORACLE", "SQLSERVER", "AZURE_SQLDB")
DATABASE_ROUTES = ("ORACLE", "SQLSERVER")
LAKE_ROUTES = ("HIVE",)
# Engine names that are another name for a routed engine.
ROUTE_ALIASES = {"AZURE_SQLDB": "SQLSERVER"}
RAW_SUFFIX = "_RAW"
ALT_SUFFIX = "_RAW_ATT"

MANIFEST_COLUMNS = ("task_name", "table_name", "source_system", "source_engine", "grain", "audit_col",
                    "replica_kind", "target_system", "target_table", "delete_col", "dsn_value", "problem")


@dataclass
class ConfigViews:
    """Parsed config shared by the manifest steps, so each is planned once."""

    tables: DataFrame
    lookups: DataFrame
    profiles: DataFrame


def parse_config(config_lines: DataFrame) -> ConfigViews:
    """Lazy parsed views of the raw config lines."""
    lookups = lookup_scan(config_lines)
    return ConfigViews(manifest_scan(config_lines), lookups, profile_scan(config_lines, lookups))


def cache_config(cfg: ConfigViews) -> ConfigViews:
    """Keep the parsed views in memory once computed.

    Every manifest step reads the lookups; caching them (they are
    config-sized) avoids re-parsing the raw lines in each branch.  A lost
    cached block is simply recomputed from the config lines.  Credentials are
    left out, as cached blocks may go to disk.
    """
    public = cfg.lookups.where(~F.col("key").isin(*CREDENTIAL_KEYS))
    return ConfigViews(cfg.tables.cache(), public.cache(), cfg.profiles.cache())


def audit_column_lookup(cfg: ConfigViews) -> DataFrame:
    """Each listed table's audit column; NULL (count whole) when absent or empty."""
    audit = lookup_values(cfg.lookups, AUDIT_COLS_FILE, "value")
    return (cfg.tables.join(audit, ["task_name", "table_name"], "left")
            .select("task_name", "table_name", empty_to_null(F.col("value")).alias("audit_col")))


def _route(kind, engine):
    routed = F.when(kind.isin(*SINGLE_TARGET_KINDS), kind).otherwise(F.upper(empty_to_null(engine)))
    for alias, name in ROUTE_ALIASES.items():
        routed = F.when(routed == alias, F.lit(name)).otherwise(routed)
    return routed


def replica_kind(route):
    """'database' for Oracle and SQL Server routes, 'lake' for HIVE, NULL otherwise."""
    return (F.when(route.isin(*DATABASE_ROUTES), F.lit("database"))
            .when(route.isin(*LAKE_ROUTES), F.lit("lake")))


def target_routing(cfg: ConfigViews) -> DataFrame:
    """Each listed table's route and replica kind.

    A single-engine target kind routes every table; a compound kind takes each
    table's engine from target_engines.properties.  A table left without a
    known route gets a NULL replica kind and is never sent to the lake.
    """
    engines = lookup_values(cfg.lookups, TARGET_ENGINES_FILE, "engine")
    kinds = cfg.profiles.select("task_name", "target_kind")
    routed = (cfg.tables.join(kinds, "task_name", "left")
              .join(engines, ["task_name", "table_name"], "left")
              .withColumn("route", _route(F.col("target_kind"), F.col("engine"))))
    return routed.select("task_name", "table_name", "route", replica_kind(F.col("route")).alias("replica_kind"))


def affixed_name(table, prefix, suffix):
    """prefix + name when a prefix is set, else name + suffix, else the name; never both."""
    return (F.when(F.coalesce(prefix != "", F.lit(False)), F.concat(prefix, table))
            .when(F.coalesce(suffix != "", F.lit(False)), F.concat(table, suffix))
            .otherwise(table))


def target_name_affix(cfg: ConfigViews, routing: DataFrame | None = None) -> DataFrame:
    """Affixed replica names for the tables whose replica is a database table."""
    routing = routing if routing is not None else target_routing(cfg)
    affixes = cfg.profiles.select("task_name", "prefix", "suffix")
    return (routing.where(F.col("replica_kind") == "database")
            .join(affixes, "task_name", "left")
            .select("task_name", "table_name",
                    affixed_name(F.col("table_name"), F.col("prefix"), F.col("suffix")).alias("affixed_name")))


def target_name_lookup(cfg: ConfigViews, routing: DataFrame | None = None) -> DataFrame:
    """Each listed table's replica name: explicit mapping, else affixed name, else the same name."""
    routing = routing if routing is not None else target_routing(cfg)
    explicit = lookup_values(cfg.lookups, TARGET_TABLES_FILE, "explicit")
    affixed = target_name_affix(cfg, routing)
    joined = (routing.join(explicit, ["task_name", "table_name"], "left")
              .join(affixed, ["task_name", "table_name"], "left")
              .withColumn("explicit", empty_to_null(F.col("explicit"))))
    return joined.select(
        "task_name", "table_name",
        F.coalesce(F.col("explicit"),
                   F.when(F.col("replica_kind") == "database", F.col("affixed_name")),
                   F.col("table_name")).alias("target_table"),
        F.col("explicit").isNotNull().alias("explicit_used"))


def grain_of(engine):
    """How a source engine compares audit values: AS400 by key, Teradata by day, others exactly."""
    return (F.when(engine == "AS400DB2", F.lit("key"))
            .when(engine == "TERADATA", F.lit("date"))
            .otherwise(F.lit("exact")))


def manifest_build(cfg: ConfigViews, catalog: DataFrame) -> DataFrame:
    """The validated manifest, with ``problem`` naming the first reason a table cannot be counted.

    Problems, in order: 'no_route', 'no_source', 'no_replica',
    'no_audit_column' (the audit column is missing from either relation,
    compared ignoring case).  Two flags used by the lake reader follow the
    published columns: ``has_replica_relation`` and ``replica_has_audit``.
    """
    p = cfg.profiles
    rel = catalog.select("side", "system_name", "table_name",
                         F.transform("column_names", lambda c: F.lower(c)).alias("cols")).dropDuplicates(
        ["side", "system_name", "table_name"])
    src = rel.where(F.col("side") == "source").select(
        F.col("system_name").alias("source_system"), "table_name", F.col("cols").alias("source_cols"))
    rep = rel.where(F.col("side") == "replica").select(
        F.col("system_name").alias("target_system"), F.col("table_name").alias("target_table"),
        F.col("cols").alias("replica_cols"))

    # The three per-table lookups in one aggregation, then every rule as a column expression:
    # the same rules as audit_column_lookup, target_routing and target_name_lookup, with fewer joins.
    per_table = (cfg.lookups.where(F.col("file_name").isin(AUDIT_COLS_FILE, TARGET_TABLES_FILE, TARGET_ENGINES_FILE))
                 .groupBy("task_name", F.col("key").alias("table_name"))
                 .agg(*[F.max(F.when(F.col("file_name") == f, F.col("value"))).alias(a) for f, a in (
                     (AUDIT_COLS_FILE, "_audit_value"), (TARGET_TABLES_FILE, "_explicit"),
                     (TARGET_ENGINES_FILE, "engine"))]))
    base = (cfg.tables.select("task_name", "table_name")
            .join(per_table, ["task_name", "table_name"], "left")
            .join(p, "task_name", "left")
            .withColumn("route", _route(F.col("target_kind"), F.col("engine")))
            .withColumn("replica_kind", replica_kind(F.col("route")))
            .withColumn("audit_col", empty_to_null(F.col("_audit_value")))
            .withColumn("target_table", F.coalesce(
                empty_to_null(F.col("_explicit")),
                F.when(F.col("replica_kind") == "database",
                       affixed_name(F.col("table_name"), F.col("prefix"), F.col("suffix"))),
                F.col("table_name"))))
    is_db = F.col("replica_kind") == "database"
    lake_ns = F.concat(F.col("lake_db"), F.when(F.col("att"), F.lit(ALT_SUFFIX)).otherwise(F.lit(RAW_SUFFIX)))
    shaped = base.select(
        "task_name", "table_name",
        F.col("source_schema").alias("source_system"),
        "source_engine",
        grain_of(F.col("source_engine")).alias("grain"),
        "audit_col",
        "replica_kind",
        F.when(is_db, F.col("target_schema")).otherwise(lake_ns).alias("target_system"),
        "target_table",
        F.when(is_db, F.col("delete_col")).alias("delete_col"),
        F.when(is_db, F.col("dsn_value")).alias("dsn_value"),
    )
    checked = (shaped.join(src, ["source_system", "table_name"], "left")
               .join(rep, ["target_system", "target_table"], "left"))
    lc = F.lower(F.col("audit_col"))
    problem = (F.when(F.col("replica_kind").isNull(), F.lit("no_route"))
               .when(F.col("source_cols").isNull(), F.lit("no_source"))
               .when(F.col("replica_cols").isNull(), F.lit("no_replica"))
               .when(F.col("audit_col").isNotNull()
                     & ~(F.array_contains("source_cols", lc) & F.array_contains("replica_cols", lc)),
                     F.lit("no_audit_column")))
    replica_has_audit = F.col("audit_col").isNull() | F.coalesce(F.array_contains("replica_cols", lc), F.lit(False))
    return checked.select(
        *[c for c in MANIFEST_COLUMNS if c != "problem"], problem.alias("problem"),
        F.col("replica_cols").isNotNull().alias("has_replica_relation"),
        replica_has_audit.alias("replica_has_audit"))


def manifest_view(manifest: DataFrame) -> DataFrame:
    """The manifest's published columns, without the internal validation flags."""
    return manifest.select(*MANIFEST_COLUMNS)


def config_lint(config_lines: DataFrame) -> DataFrame:
    """Suspicious config lines, one row per line with the first issue that applies.

    Issues in order: trailing_space, duplicate_table, overridden_key,
    unknown_table, empty_value, no_separator.
    """
    from pyspark.sql import Window

    stripped = strip_edges(F.col("line"))
    lines = config_lines.withColumn("text", stripped)
    is_content = (F.col("text") != "") & ~F.col("text").startswith("#")

    tables = manifest_scan(config_lines).select("task_name", F.col("table_name").alias("listed"))
    first_listing = F.min("line_no").over(Window.partitionBy("task_name", "file_name", "text"))
    lines = lines.withColumn(
        "dup_table",
        (F.col("file_name") == TABLE_LIST_FILE) & is_content & (F.col("line_no") > first_listing))

    kv = split_lookup_lines(config_lines)
    last_setting = F.max("line_no").over(Window.partitionBy("task_name", "file_name", "key"))
    kv = kv.withColumn("overridden", F.col("line_no") < last_setting)
    keyed_files = (AUDIT_COLS_FILE, TARGET_TABLES_FILE, TARGET_ENGINES_FILE)
    kv = (kv.join(tables, (kv.task_name == tables.task_name) & (kv.key == tables.listed), "left")
          .select(kv["*"], tables.listed))
    kv = kv.select("task_name", "file_name", "line_no", "overridden",
                   (F.col("file_name").isin(*keyed_files) & F.col("listed").isNull()).alias("unknown"),
                   ((F.col("file_name") == AUDIT_COLS_FILE) & (F.col("value") == "")).alias("empty_value"))
    lines = lines.join(kv, ["task_name", "file_name", "line_no"], "left")
    is_lookup = F.col("file_name").endswith(".properties") | F.col("file_name").endswith(".conn")
    issue = (F.when(F.col("line") != F.col("text"), F.lit("trailing_space"))
             .when(F.col("dup_table"), F.lit("duplicate_table"))
             .when(F.coalesce(F.col("overridden"), F.lit(False)), F.lit("overridden_key"))
             .when(F.coalesce(F.col("unknown"), F.lit(False)), F.lit("unknown_table"))
             .when(F.coalesce(F.col("empty_value"), F.lit(False)), F.lit("empty_value"))
             .when(is_lookup & is_content & (F.instr(F.col("text"), "=") == 0), F.lit("no_separator")))
    return (lines.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("task_name", "file_name", "line_no", "issue"))
