"""Compare a report DataFrame with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("shoppers", "products", "order_headers", "order_lines", "product_costs", "line_returns")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral_value() else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    """Assert equal column names and equal rows (as a multiset unless ``ordered``)."""
    got_cols = df.columns
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    assert got_cols == want_cols, (got_cols, want_cols)
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for g, w in zip(got, want):
        assert g == w, f"\n got  {g}\n want {w}"
