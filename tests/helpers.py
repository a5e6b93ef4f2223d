"""Comparison helpers: DuckDB over the same Parquet tables, and multiset equality."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and v != v:
        return "NaN"
    return v


def rows(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in out), key=repr)


def assert_same(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), (len(actual), len(expected))
    if actual != expected:
        a, e = set(actual), set(expected)
        raise AssertionError(f"only in result: {sorted(a - e, key=repr)[:5]}; only expected: {sorted(e - a, key=repr)[:5]}")
