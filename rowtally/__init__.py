"""rowtally: row-count reconciliation of replicated tables on Spark.

The library compares each listed source table with its replica (a lake
namespace or a replica database) up to a stored cut-off, records a PASSED or
FAILED verdict per table in an append-only audit table and advances the
cut-off in a versioned control table.  Every step is a DataFrame plan:
config text is parsed with Spark, counts are one scan per side with the
per-table scope joined in, and the history tables are analysed with
grouping and window functions.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
