"""Cut-off arithmetic on wall-clock timestamps (``timestamp_ntz``, no zone).

Literals are always built as ``timestamp_ntz`` so comparisons keep the bare
column on one side and Spark can offer them to the Parquet or JDBC scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_STEP_MINUTES = 240
DAILY_STEP_MINUTES = 1440
# Engines whose cut-off always moves one day at a time.
DAILY_STEP_ENGINES = ("AS400DB2",)


def ntz(value) -> Column:
    """A ``timestamp_ntz`` column from a Column, a datetime, a date or 'yyyy-MM-dd[ HH:mm:ss]' text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    if isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


def as_datetime(value) -> dt.datetime:
    """A Python datetime from a datetime, a date or ISO text (used for parameters)."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def micros_since_epoch(c: Column) -> Column:
    """Microseconds between 1970-01-01 00:00:00 and a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"), c)


def trunc_to_second(c: Column) -> Column:
    """Drop the fraction of a second, staying in ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", -F.pmod(micros_since_epoch(c), F.lit(1_000_000)), c)


def day_start(c: Column) -> Column:
    """Midnight of the timestamp's calendar day."""
    return F.to_date(c).cast("timestamp_ntz")


def next_day_start(c: Column) -> Column:
    """Midnight of the following calendar day."""
    return F.date_add(F.to_date(c), 1).cast("timestamp_ntz")


def date_key(c: Column) -> Column:
    """The calendar date of a timestamp or date as the integer yyyyMMdd."""
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("bigint")


def key_floor_timestamp(k: Column) -> Column:
    """The earliest timestamp whose yyyyMMdd key is at least ``k``.

    For a real date that is its midnight; a value that names no date (month
    13, 30 February) moves to the first real date after it.
    """
    y = (k / 10000).cast("int")
    m = F.pmod((k / 100).cast("bigint"), F.lit(100)).cast("int")
    d = F.pmod(k, F.lit(100)).cast("int")
    first_of_month = F.try_make_timestamp_ntz(y, m, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    next_month = F.try_make_timestamp_ntz(
        F.when(m == 12, y + 1).otherwise(y), F.when(m == 12, 1).otherwise(m + 1),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    year_start = F.try_make_timestamp_ntz(y, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    next_year = F.try_make_timestamp_ntz(y + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    exact = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    return (F.when(m < 1, year_start)
            .when(m > 12, next_year)
            .when(d < 1, first_of_month)
            .when(exact.isNull(), next_month)
            .otherwise(exact))


def add_minutes(c: Column, minutes) -> Column:
    """``c`` plus a whole number of minutes, wall-clock."""
    m = minutes if isinstance(minutes, Column) else F.lit(int(minutes))
    return F.timestamp_add("MINUTE", m, c)


def step_minutes(engine: Column, minutes) -> Column:
    """The cut-off step of a source engine: one day for AS400 DB2, else ``minutes`` (default 240)."""
    m = minutes if isinstance(minutes, Column) else F.lit(int(minutes))
    return F.when(F.upper(engine).isin(*DAILY_STEP_ENGINES), F.lit(DAILY_STEP_MINUTES)).otherwise(m).cast("int")


def stamp(c: Column) -> Column:
    """yyyyMMddHHmmss with the calendar year; fractions of a second are dropped."""
    return F.date_format(c, "yyyyMMddHHmmss")


_CUTOFF_TEXT = (r"^[\s\[]*(\d{4})-(\d{1,2})-(\d{1,2})"
                r"(?:[ T](\d{1,2}):(\d{1,2}):(\d{1,2})(?:\.\d*)?)?[\s\]]*$")


def parse_cutoff_text(c: Column) -> Column:
    """Read a stored or passed cut-off text as ``timestamp_ntz``.

    Accepts 'yyyy-MM-dd HH:mm:ss', the same with a fraction, the bracketed
    form a printed row takes ('[2024-01-15 22:00:00.0]') and a date alone,
    which means midnight.  Fractions are dropped; text that is no real time
    gives NULL.
    """
    def part(i):
        return F.regexp_extract(c, _CUTOFF_TEXT, i)

    def num(i, default):
        p = part(i)
        return F.when(p == "", F.lit(default)).otherwise(p.try_cast("int"))

    matched = F.regexp_like(c, F.lit(_CUTOFF_TEXT))
    return F.when(matched, F.try_make_timestamp_ntz(
        num(1, 0), num(2, 0), num(3, 0), num(4, 0), num(5, 0), num(6, 0)))
