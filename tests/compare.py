"""Helpers to compare Spark results with DuckDB results or with expected rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from trendweave.sources.tables import TABLE_NAMES


def duck(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9) + 0.0
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def same(a, b):
    """Equal, or numbers that rounding half-way values has put one digit apart."""
    return a == b or isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=0, abs_tol=2e-9)


def canon(rows):
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(actual, expected, context=""):
    a, e = canon(actual), canon(expected)
    assert len(a) == len(e), f"{context}: {len(a)} rows vs {len(e)} expected"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y) and all(map(same, x, y)), f"{context}: row {i} differs: {x} != {y}"
