"""Run a job's SQL statement in DuckDB over the raw tables and compare results with Spark's."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("feed_arrivals", "agency", "calendar", "calendar_dates", "routes", "trips",
          "stop_times", "stops", "shapes", "shape_stops")


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df):
    return list(df.columns), [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, tables_dir: str, digits: int = 6, columns=None):
    """The Spark DataFrame holds the same multiset of rows as the SQL, column names included."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, tables_dir)
    if columns is not None:
        assert s_cols == list(columns), s_cols
    assert s_cols == d_cols, (s_cols, d_cols)
    sc = Counter(tuple(_norm(v, digits) for v in r) for r in s_rows)
    dc = Counter(tuple(_norm(v, digits) for v in r) for r in d_rows)
    if sc != dc:
        only_s = list((sc - dc).items())[:5]
        only_d = list((dc - sc).items())[:5]
        raise AssertionError(f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows; "
                             f"only in spark: {only_s}; only in sql: {only_d}")
    return len(s_rows)
