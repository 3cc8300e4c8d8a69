"""Comparison helpers: Spark results against DuckDB SQL, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from cepflow.sources.tables import TABLE_NAMES


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duckdb_result(sql: str, folder: str) -> tuple[list[str], Counter]:
    """Column names and rows of a query over the tables in ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    found = con.execute(sql)
    return [c[0] for c in found.description], Counter(tuple(_norm(v) for v in row) for row in found.fetchall())


def duckdb_rows(sql: str, folder: str) -> Counter:
    return duckdb_result(sql, folder)[1]


def assert_same_rows(df, sql: str, folder: str):
    names, want = duckdb_result(sql, folder)
    assert df.columns == names
    got = spark_rows(df)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}")
