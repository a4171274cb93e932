"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

TABLES = ["report_rows", "organisations", "ics_locations", "boundaries", "lsoa_ethnicity", "lsoa_age",
          "lsoa_imd", "la_imd", "la_population", "la_ethnicity", "odata_responses", "report_files"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def mismatch(spark_df, con, sql, limit: int = 5) -> str | None:
    """None when both sides hold the same multiset of rows, else a short report."""
    a, b = rows_of_spark(spark_df), rows_of_sql(con, sql)
    if a == b:
        return None
    ca = {}
    for r in a:
        ca[r] = ca.get(r, 0) + 1
    for r in b:
        ca[r] = ca.get(r, 0) - 1
    extra = [r for r, n in ca.items() if n > 0][:limit]
    missing = [r for r, n in ca.items() if n < 0][:limit]
    short = lambda rows: [tuple(str(x)[:80] for x in r) for r in rows]
    return f"spark={len(a)} sql={len(b)} only_spark={short(extra)} only_sql={short(missing)}"
