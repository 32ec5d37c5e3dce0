"""The count comparison: difference, verdict and run status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PASSED = "PASSED"
FAILED = "FAILED"
SUCCESS = "SUCCESS"
ERROR = "ERROR"


def diff_count(source_count: Column, target_count: Column) -> Column:
    """source minus replica; NULL when either count is missing."""
    return (source_count - target_count).cast("bigint")


def recon_status(diff: Column) -> Column:
    """PASSED exactly when the difference is zero, with no tolerance; a missing count fails."""
    return F.when(F.coalesce(diff == 0, F.lit(False)), F.lit(PASSED)).otherwise(F.lit(FAILED))


def run_status(source_count: Column, target_count: Column) -> Column:
    """ERROR when a count could not be taken, else SUCCESS."""
    return F.when(source_count.isNull() | target_count.isNull(), F.lit(ERROR)).otherwise(F.lit(SUCCESS))
