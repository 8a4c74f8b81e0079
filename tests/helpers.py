"""Comparison helpers for tests: result rows against DuckDB or hand-built rows."""

from __future__ import annotations

import decimal
import math
import os

import duckdb


def normalise(value, digits: int = 9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) if abs(value) < 1e6 else float(f"{value:.12g}")
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else float(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    return value


def row_set(rows, digits: int = 9) -> list:
    return sorted(repr(tuple(normalise(v, digits) for v in r)) for r in rows)


def duckdb_over(tables_dir: str):
    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    return con


def assert_same(df, con, sql: str, digits: int = 9):
    res = con.sql(sql)
    assert df.columns == res.columns
    ours = row_set(df.collect(), digits)
    theirs = row_set(res.fetchall(), digits)
    assert len(ours) == len(theirs)
    assert ours == theirs
