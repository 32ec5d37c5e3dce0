import datetime as dt
import pathlib
import re

import duckdb

import rowtally

SQL_FILES = {p.stem: p for p in sorted(pathlib.Path(rowtally.__file__).parent.rglob("*.sql"))}


def sql_text(name: str) -> str:
    """A query's SQL; a name in braces stands for the SQL of that query."""
    return re.sub(r"\{([a-z_]+)\}", lambda m: sql_text(m[1]), SQL_FILES[name].read_text())

TABLES = ("recon_config_lines", "relation_catalog", "source_rows", "replica_rows", "recon_control", "recon_audit",
          "run_requests")


def duck(folder: str):
    """A DuckDB connection with the folder's tables registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=sort_key)


def sql_rows(con, sql):
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=sort_key)
