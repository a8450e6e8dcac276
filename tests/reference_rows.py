"""Helpers to compare a DataFrame with reference SQL run in DuckDB.

Rows are compared as multisets after normalising each value to a canonical
text form: decimals without trailing zeros, dates and timestamps in ISO form,
NULL as None.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

FEEDS = (
    "trade_log", "quotes", "trading_calendar", "event_types", "security_types", "etf_baskets", "fair_prices",
    "financing", "stmt_positions", "stmt_cash", "holdings", "derivative_positions",
)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        q = v.normalize()
        return "0" if q == 0 else format(q, "f")
    if isinstance(v, float):
        return format(Decimal(repr(v)).normalize(), "f")
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df, base_dir: str, sql: str) -> str | None:
    """None when ``df`` and the SQL give the same rows, else a short description of the difference."""
    cols, want = duckdb_rows(base_dir, sql)
    if list(df.columns) != cols:
        return f"columns differ: {df.columns} vs {cols}"
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    exp = Counter(tuple(_norm(v) for v in r) for r in want)
    if got == exp:
        return None
    only_got = list((got - exp).elements())[:3]
    only_exp = list((exp - got).elements())[:3]
    return (f"{sum(got.values())} vs {sum(exp.values())} rows; only in Spark: {only_got}; "
            f"only in SQL: {only_exp}")
