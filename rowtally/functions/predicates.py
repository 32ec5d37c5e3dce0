"""Time, source-system and delete predicates.

Every predicate is a ``Column``: the reconciliation composes them instead of
pasting SQL text per engine.  Given plain values (datetimes, text) the bound
is folded into a literal next to the bare column, so Parquet and JDBC scans
receive it as a pushed filter.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtally.functions.timestamps import (as_datetime, date_key, day_start, key_floor_timestamp,
                                           next_day_start, ntz, trunc_to_second)

GRAINS = ("exact", "second", "date", "key")
DELETED_FLAG = "D"


def at_or_before(audit: Column, w) -> Column:
    """Exact cut-off: audit <= w, to the microsecond; NULL audit values never pass."""
    return audit <= ntz(w)


def second_at_or_before(audit: Column, w) -> Column:
    """Whole-second cut-off: any value within the cut-off's second passes."""
    if isinstance(w, Column):
        bound = F.timestamp_add("SECOND", F.lit(1), trunc_to_second(w))
    else:
        bound = ntz(as_datetime(w).replace(microsecond=0) + dt.timedelta(seconds=1))
    return audit < bound


def date_at_or_before(audit: Column, w) -> Column:
    """Whole-day cut-off: every value on the cut-off's calendar day passes."""
    if isinstance(w, Column):
        bound = next_day_start(w)
    else:
        d = as_datetime(w).date() + dt.timedelta(days=1)
        bound = ntz(d)
    return audit < bound


def key_at_or_before(key: Column, w) -> Column:
    """Key cut-off: an integer yyyyMMdd value compared with the key of w's date."""
    if isinstance(w, Column):
        return key <= date_key(w)
    d = as_datetime(w)
    return key <= F.lit(d.year * 10000 + d.month * 100 + d.day).cast("bigint")


def between_midnights(audit: Column, lower, upper) -> Column:
    """Range scope: lower 00:00:00 <= audit <= upper 00:00:00, both ends included."""
    lo = day_start(lower) if isinstance(lower, Column) else ntz(as_datetime(lower).date())
    hi = day_start(upper) if isinstance(upper, Column) else ntz(as_datetime(upper).date())
    return (audit >= lo) & (audit <= hi)


def no_time_scope() -> Column:
    """A table without an audit column is counted whole."""
    return F.lit(True)


def from_system(dsn: Column, value) -> Column:
    """Rows whose source-system column equals the configured value exactly (case and spaces count)."""
    v = value if isinstance(value, Column) else F.lit(value)
    return dsn == v


def not_deleted(flag: Column) -> Column:
    """``flag NOT IN ('D')``: case-sensitive, and a NULL flag is dropped as well."""
    return F.coalesce(flag != F.lit(DELETED_FLAG), F.lit(False))


def all_of(*predicates: Column) -> Column:
    """AND of the given predicates; no predicate means every row."""
    return functools.reduce(operator.and_, predicates, F.lit(True))


_TIME_TYPES = (T.TimestampNTZType, T.TimestampType, T.DateType)
_KEY_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def _candidates(df: DataFrame, only):
    fields = df.schema.fields
    if only is not None:
        wanted = {n.lower() for n in only if n is not None}
        fields = [f for f in fields if f.name.lower() in wanted]
    return list(reversed(fields))


def resolve_columns(df: DataFrame, name: Column, only=None):
    """Pick, per row, the column of ``df`` that ``name`` names, ignoring case.

    Returns ``(time_value, key_value)``: the chosen column as a wall-clock
    timestamp when it is a time column, or as a bigint when it is an integer
    key column.  The other one, and both when nothing matches, are NULL.
    ``only`` limits the candidates to the names that can occur, so the scan
    reads no other column.
    """
    lname = F.lower(name)
    time_v = F.lit(None).cast("timestamp_ntz")
    key_v = F.lit(None).cast("bigint")
    for field in _candidates(df, only):
        if isinstance(field.dataType, _TIME_TYPES):
            time_v = F.when(lname == F.lit(field.name.lower()), F.col(field.name).cast("timestamp_ntz")).otherwise(time_v)
        elif isinstance(field.dataType, _KEY_TYPES):
            key_v = F.when(lname == F.lit(field.name.lower()), F.col(field.name).cast("bigint")).otherwise(key_v)
    return time_v, key_v


def resolve_string_column(df: DataFrame, name: Column, only=None) -> Column:
    """Per row, the string column of ``df`` named by ``name`` (ignoring case), else NULL."""
    lname = F.lower(name)
    out = F.lit(None).cast("string")
    for field in _candidates(df, only):
        if isinstance(field.dataType, T.StringType):
            out = F.when(lname == F.lit(field.name.lower()), F.col(field.name)).otherwise(out)
    return out


def scope_predicate(time_v: Column, key_v: Column, audit_col: Column, grain: Column,
                    lower: Column, upper: Column) -> Column:
    """Whether a row is in a table's time scope.

    ``upper`` is the cut-off (or the upper range day) and ``lower`` the start
    of a range, NULL for a cut-off run.  The grain decides the comparison:
    'exact' to the microsecond, 'second' by whole seconds, 'date' by calendar
    day, 'key' by the integer yyyyMMdd.  Integer audit columns always compare
    as keys and time columns under 'key' compare by day.  Without an audit
    column every row is in scope; a NULL audit value never is.
    """
    no_lower = lower.isNull()
    exact = (no_lower | (time_v >= lower)) & (time_v <= upper)
    second = (no_lower | (time_v >= trunc_to_second(lower))) & (
        time_v < F.timestamp_add("SECOND", F.lit(1), trunc_to_second(upper)))
    by_day = (no_lower | (time_v >= day_start(lower))) & (time_v < next_day_start(upper))
    time_ok = (F.when(grain == "exact", exact)
               .when(grain == "second", second)
               .otherwise(by_day))
    key_ok = (no_lower | (key_v >= date_key(lower))) & (key_v <= date_key(upper))
    return F.coalesce(
        F.when(audit_col.isNull(), F.lit(True))
        .when(time_v.isNotNull(), time_ok)
        .when(key_v.isNotNull(), key_ok),
        F.lit(False))


def scope_bucket(time_v: Column, key_v: Column, audit_col: Column, grain: Column,
                 first: Column, step_minutes: Column) -> Column:
    """Index k of the first cut-off ``first + k * step`` whose scope includes the row.

    Cut-offs are closed on the right, so a value exactly on a cut-off belongs
    to it.  Rows already in scope at ``first`` get 0; rows never in scope
    (NULL audit value) get NULL.  Counting rows by this index and summing the
    counts cumulatively gives the count at every cut-off of the grid in one
    scan.
    """
    step_us = step_minutes.cast("bigint") * F.lit(60_000_000)
    # Earliest cut-off time from which the row is in scope, per grain.
    threshold_time = (F.when(grain == "exact", time_v)
                      .when(grain == "second", trunc_to_second(time_v))
                      .otherwise(day_start(time_v)))
    threshold = F.when(audit_col.isNull(), first).when(time_v.isNotNull(), threshold_time).when(
        key_v.isNotNull(), key_floor_timestamp(key_v))
    delta = F.timestamp_diff("MICROSECOND", first, threshold)
    # ceil(delta / step) without floating point; negative deltas clamp to 0.
    k = F.when(delta <= 0, F.lit(0)).otherwise(F.floor((delta - 1) / step_us) + 1)
    return k.cast("bigint")
