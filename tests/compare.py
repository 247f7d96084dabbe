"""Comparing a Spark result with rows from DuckDB, ignoring order."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["customer_details", "legacy_details", "landed_lines", "file_arrivals", "change_requests",
          "lookup_requests", "listing_requests", "seed_rows", "column_spec"]


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", v.astimezone(dt.timezone.utc).isoformat())
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, norm(x)) for k, x in v.items())))
    return ("s", v)


def keyed(rows) -> list:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(got, want, limit: int = 5):
    g, w = keyed(got), keyed(want)
    if g == w:
        return
    gs, ws = set(g), set(w)
    extra = [r for r in g if r not in ws][:limit]
    missing = [r for r in w if r not in gs][:limit]
    raise AssertionError(f"{len(g)} rows vs {len(w)} expected\nextra: {extra}\nmissing: {missing}")
