"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["ratings", "rating_lines", "pickups", "measurements", "posts", "documents",
          "embeddings", "lineitem", "orders"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    """Comparable plain values: datetimes in naive UTC, decimals as floats, rows as tuples."""
    if isinstance(v, bool) or v is None or isinstance(v, (int, str)):
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def coarse(v):
    """A sort key that is stable under last-digit float differences."""
    if isinstance(v, float):
        return ("f", "NaN" if math.isnan(v) else f"{v:.3e}")
    if isinstance(v, tuple):
        return ("t", tuple(coarse(x) for x in v))
    return ("v", repr(v)) if v is not None else ("n", "")


def close(a, b, tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[tuple]:
    return [norm(tuple(r)) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [norm(tuple(r)) for r in con.execute(sql).fetchall()]


def assert_same(actual: list[tuple], expected: list[tuple], tol: float = 1e-9):
    """Equal as multisets, floats within ``tol`` (relative or absolute)."""
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)} expected"
    a = sorted(actual, key=coarse)
    e = sorted(expected, key=coarse)
    bad = [(x, y) for x, y in zip(a, e) if not close(x, y, tol)]
    if bad:
        exact = Counter(map(coarse, a)) == Counter(map(coarse, e))
        raise AssertionError(f"{len(bad)} differing rows (same coarse keys: {exact}), e.g. {bad[:3]}")
