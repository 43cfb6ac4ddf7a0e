"""Row comparison helpers for checking Spark results against DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "staff artists albums tracks store_customers invoices tax_returns_raw farmers_markets "
    "iot_devices action_events ad_impressions ad_clicks"
).split()


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, digits: int = 6):
    """A comparable form of one value: floats to ``digits`` significant
    digits, decimals to floats, timestamps to naive UTC, lists to tuples."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of(records, digits: int = 6) -> list[tuple]:
    return [tuple(norm(x, digits) for x in r) for r in records]


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()], digits)


def duck_rows(con, sql: str, digits: int = 6) -> list[tuple]:
    return rows_of(con.sql(sql).fetchall(), digits)


def bag_diff(a: list[tuple], b: list[tuple]) -> tuple[Counter, Counter]:
    ca, cb = Counter(a), Counter(b)
    return ca - cb, cb - ca


def assert_same_bag(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    extra, missing = bag_diff(actual, expected)
    assert not extra and not missing, (
        f"{label}: {len(actual)} rows vs {len(expected)} expected; "
        f"extra {list(extra.items())[:5]} missing {list(missing.items())[:5]}"
    )
