"""Result comparison between a Spark DataFrame and reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "customers",
    "credit_proposals",
    "credit_analysis",
    "shop_orders",
    "order_items",
    "inventory",
    "query_stats",
    "session_activity",
    "wait_stats",
    "perf_counters",
    "pg_tables",
    "metric_samples",
    "pg_snapshots",
    "mssql_snapshots",
    "query_samples",
    "spans",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(base)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if v is None:
        return ("0", None)
    return ("s", v)


def _key(row):
    return tuple((k, "" if x is None else (round(x, 6) if isinstance(x, float) else x)) for k, x in map(_norm, row))


def _close(a, b) -> bool:
    (ka, va), (kb, vb) = _norm(a), _norm(b)
    if va is None or vb is None:
        return va is None and vb is None
    if ka == "n" and kb == "n":
        if math.isnan(va) or math.isnan(vb):
            return math.isnan(va) and math.isnan(vb)
        return math.isclose(va, vb, rel_tol=1e-9, abs_tol=1e-9)
    return va == vb


def assert_same(df, base: str, sql: str, key: list[str] | None = None) -> None:
    """Assert the Spark result equals the SQL result as a multiset of rows."""
    got_cols = df.columns
    got = [tuple(r) for r in df.collect()]
    cols, want = run_sql(base, sql)
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    if key:
        idx = [cols.index(k) for k in key]
        got.sort(key=lambda r: _key([r[i] for i in idx]))
        want.sort(key=lambda r: _key([r[i] for i in idx]))
    else:
        got.sort(key=_key)
        want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"row differs:\n spark {g}\n sql   {w}"
