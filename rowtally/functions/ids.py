"""Run and audit identifiers, and the 'table=count' label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtally.functions.timestamps import stamp

ID_PREFIX = "RECON"


def job_id(task: Column, start: Column) -> Column:
    """'RECON_<task>_<yyyyMMddHHmmss>' of the job start."""
    return F.concat_ws("_", F.lit(ID_PREFIX), task, stamp(start))


def recon_id(task: Column, table: Column, start: Column) -> Column:
    """'RECON_<task>_<table>_<yyyyMMddHHmmss>': the same for every retry of a run."""
    return F.concat_ws("_", F.lit(ID_PREFIX), task, table, stamp(start))


def count_label(table: Column, count: Column) -> Column:
    """'table=count' in plain decimal digits; NULL when the count is NULL."""
    return F.when(count.isNotNull(), F.concat(table, F.lit("="), count.cast("string")))


def label_table(label: Column) -> Column:
    """The text before the last '=' of a label, so names containing '=' survive."""
    return F.regexp_extract(label, r"^(.*)=[^=]*$", 1)


def label_count(label: Column) -> Column:
    """The text after the last '=' of a label, read as bigint."""
    return F.regexp_extract(label, r"=([^=]*)$", 1).try_cast("bigint")
