"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("plans", "accounts", "subscriptions", "subscription_changes")


def duck_connection(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(location, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    return ("s", str(v))


def _key(row):
    return tuple((x is None, x) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple(("" if x is None else repr(x)) for x in r))


def compare(spark_rows, duck_rows, columns) -> list[str]:
    """Differences between two row multisets (order ignored); empty when equal."""
    a = normalized(spark_rows)
    b = normalized(duck_rows)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} (spark) vs {len(b)} (sql)")
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:5]
    only_b = [r for r in b if r not in sa][:5]
    if only_a:
        problems.append(f"only in spark ({columns}): {only_a}")
    if only_b:
        problems.append(f"only in sql ({columns}): {only_b}")
    return problems
