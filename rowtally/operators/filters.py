"""Row filters of the reconciliation scope, applied to the stacked rows as they are.

Each keeps the bare column on one side of the comparison with a literal of
the same type, so the Parquet scan receives it as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtally.functions import predicates as P

_SOURCE_COLS = ("row_id", "source_schema", "table_name")
_REPLICA_COLS = ("change_seq", "target_db", "target_table", "row_id")


def cutoff_filter(source_rows: DataFrame, w, audit_col: str = "updated_at") -> DataFrame:
    """Rows with audit value <= w, to the microsecond."""
    return source_rows.where(P.at_or_before(F.col(audit_col), w)).select(*_SOURCE_COLS, audit_col)


def cutoff_filter_seconds(source_rows: DataFrame, w, audit_col: str = "updated_at") -> DataFrame:
    """Rows whose audit value, in whole seconds, is at or before w's second."""
    return source_rows.where(P.second_at_or_before(F.col(audit_col), w)).select(*_SOURCE_COLS, audit_col)


def cutoff_filter_date(source_rows: DataFrame, w, audit_col: str = "updated_at") -> DataFrame:
    """Rows whose audit date is on or before w's date."""
    return source_rows.where(P.date_at_or_before(F.col(audit_col), w)).select(*_SOURCE_COLS, audit_col)


def cutoff_filter_key(source_rows: DataFrame, w, key_col: str = "change_key") -> DataFrame:
    """Rows whose yyyyMMdd key is at or before w's key."""
    return source_rows.where(P.key_at_or_before(F.col(key_col), w)).select(*_SOURCE_COLS, key_col)


def range_filter(source_rows: DataFrame, lower, upper, audit_col: str = "updated_at") -> DataFrame:
    """Rows between lower 00:00:00 and upper 00:00:00, both ends included."""
    return source_rows.where(P.between_midnights(F.col(audit_col), lower, upper)).select(*_SOURCE_COLS, audit_col)


def dsn_filter(replica_rows: DataFrame, value: str) -> DataFrame:
    """Replica rows from the configured source system, compared exactly."""
    return replica_rows.where(P.from_system(F.col("dsn"), value)).select(*_REPLICA_COLS, "dsn")


def soft_delete_filter(replica_rows: DataFrame, delete_col: str = "op") -> DataFrame:
    """Replica rows not flagged deleted ('D', case-sensitive); a NULL flag is dropped too."""
    return replica_rows.where(P.not_deleted(F.col(delete_col))).select(*_REPLICA_COLS, delete_col)
