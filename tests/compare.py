"""Compare Spark results with DuckDB reference SQL.

Rows are compared as multisets after normalising values: floats are
rounded (sums of the same numbers differ in their last bits between
engines), NaN equals NaN, timestamps are compared in UTC and lists as
tuples.  Ordered results are also compared in order.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("film_records", "film_feed", "film_requests")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        return round(value + 1e-9, 4) if abs(value) < 1e12 else float(f"{value:.9e}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def spark_rows(df) -> list[tuple]:
    return normalise(df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return normalise(con.execute(sql).fetchall())


def diff(got: list[tuple], want: list[tuple], ordered: bool = False) -> str | None:
    """None when equal, else a short description of the difference."""
    if ordered:
        if got == want:
            return None
    elif Counter(got) == Counter(want):
        return None
    extra = list((Counter(got) - Counter(want)).elements())[:3]
    missing = list((Counter(want) - Counter(got)).elements())[:3]
    return f"rows {len(got)} vs {len(want)}; unexpected {extra}; missing {missing}"
