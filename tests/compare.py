"""Order-insensitive comparison of a Spark result with a DuckDB statement's rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("raw_listings", "raw_hosts", "raw_reviews", "shop_orders", "shop_customers",
          "category_orders", "full_moons", "country_codes", "places", "run_results_raw",
          "manifests_raw", "freshness_raw")


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (float, Decimal)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def rows_of_duckdb(sql: str, sf_dir: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall())


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    only_s = list((spark_rows - duck_rows).items())[:limit]
    only_d = list((duck_rows - spark_rows).items())[:limit]
    return f"only in Spark: {only_s}\nonly in DuckDB: {only_d}"
