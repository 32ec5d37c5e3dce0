"""Text cleanup shared by every config reader."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space in the Unicode sense plus the ASCII separator controls, which is
# what a line-oriented config reader strips from both ends of a line.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_edges(c: Column) -> Column:
    """Remove surrounding white space, carriage returns included; inner text is kept."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def empty_to_null(c: Column) -> Column:
    """Map the empty string to NULL."""
    return F.when(c != F.lit(""), c)
