"""Comparing a Spark result with the same query written in SQL and run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 10 ** -digits:
            return 0.0
        return float(f"{v:.{digits + 1}g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, sql: str, con, digits: int = 9, ordered: bool = False, columns: bool = True):
    """Same columns and the same multiset of rows (same sequence when ``ordered``); floats agree to
    ``digits`` + 1 significant digits, and values below 10^-digits count as zero."""
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    want = [tuple(_norm(v, digits) for v in r) for r in expected.fetchall()]
    got = [tuple(_norm(v, digits) for v in r) for r in spark_df.collect()]
    if columns:
        assert spark_df.columns == names, (spark_df.columns, names)
    if not ordered:
        want, got = sorted(want, key=_key), sorted(got, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
