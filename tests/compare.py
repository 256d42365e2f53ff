"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ("click_events", "click_lines", "click_feed", "click_journeys")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _sortable(x):
    # Floats sort by a rounded value so that tiny summation-order differences
    # do not reorder rows; the comparison itself uses a tolerance.
    if isinstance(x, float):
        return float(f"{x:.6g}")
    return x


def _key(row):
    return tuple(
        (x is None, "" if x is None else type(x).__name__, _sortable(x) if x is not None else 0)
        for x in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_equal(spark_df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    rel = con.sql(sql)
    want = [tuple(_norm(x) for x in r) for r in rel.fetchall()]
    if list(spark_df.columns) != list(rel.columns):
        return False, f"columns differ: {spark_df.columns} vs {rel.columns}"
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} vs {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_close(a, b) for a, b in zip(g, w)):
            return False, f"first differing row: {g} vs {w}"
    return True, ""
