"""Comparison helpers: Spark results against DuckDB statements of the same rule."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from dockwatch.schemas import SOURCES


def canon(value, digits: int = 4):
    """A hashable, engine-neutral form of one cell."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.10g}") + 0.0 if abs(f) >= 1 else round(f, digits) + 0.0
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canon(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, canon(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(canon(v, digits) for v in value)
    return value


def duckdb_rows(base_dir: str, sql: str, tables=None):
    con = duckdb.connect()
    for name in tables or SOURCES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def multiset(rows, digits: int = 4) -> Counter:
    return Counter(tuple(canon(v, digits) for v in row) for row in rows)


def assert_same_rows(df, base_dir: str, sql: str, digits: int = 4):
    """The Spark result equals the DuckDB result as a multiset, column names included."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(base_dir, sql)
    assert [n.lower() for n in s_names] == [n.lower() for n in d_names], (s_names, d_names)
    left, right = multiset(s_rows, digits), multiset(d_rows, digits)
    if left != right:
        only_spark = list((left - right).items())[:5]
        only_duck = list((right - left).items())[:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; "
            f"only in spark: {only_spark}; only in duckdb: {only_duck}"
        )
    return len(s_rows)
