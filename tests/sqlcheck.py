"""Compare a Spark DataFrame with the same result stated in SQL and run by DuckDB.

Rows are compared as multisets after normalising values: floats rounded,
timestamps in UTC, structs and maps as sorted key/value tuples, arrays as tuples.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import Row

TABLES = ["reviews", "businesses", "reviewers", "review_feed", "rating_requests", "events"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    if isinstance(v, Row):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):  # numpy scalars
        return norm(v.item(), digits)
    if isinstance(v, int):
        return v
    return str(v)


def normalised_rows(rows, digits: int = 6):
    return sorted((tuple(norm(x, digits) for x in r) for r in rows), key=repr)


def sql_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_same(df, data_dir: str, sql: str, digits: int = 6):
    names, expected = sql_rows(data_dir, sql)
    assert df.columns == names, (df.columns, names)
    got = normalised_rows(df.collect(), digits)
    want = normalised_rows(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        diff_got = [r for r in got if r not in want][:5]
        diff_want = [r for r in want if r not in got][:5]
        raise AssertionError(f"rows differ; spark-only {diff_got}; sql-only {diff_want}")
