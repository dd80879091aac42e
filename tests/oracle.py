"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each ``<table>.parquet`` of ``folder`` as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def rows(records) -> list[tuple]:
    """Rows as a sorted multiset of normalised tuples."""
    return sorted((tuple(_norm(x) for x in r) for r in records), key=_sort_key)


def assert_same(df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """The Spark frame and the statement give the same multiset of rows."""
    got = rows(df.collect())
    want = rows(con.execute(sql).fetchall())
    if got != want:
        sg, sw = set(got), set(want)
        extra = [r for r in got if r not in sw][:5]
        missing = [r for r in want if r not in sg][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; only in Spark: {extra}; only expected: {missing}"
        )
    return len(got)
