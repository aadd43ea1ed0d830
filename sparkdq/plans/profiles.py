"""Profiling jobs over the shop tables: completeness, uniqueness, validity, column
statistics, table overview, value distribution and known data patterns.

History tables (``profile_column_stats``, ``profile_table_overview``,
``profile_value_distribution``) are appended to, and created on first use.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdq.functions.times import ntz_lit
from sparkdq.operators import profiling, sketches
from sparkdq.plans import DEFAULT_AS_OF
from sparkdq.session import new_run_folder
from sparkdq.sources.sinks import append_history
from sparkdq.sources.tables import Sources

PROFILED_TABLES = ("shop_orders", "shop_customers")

# Columns whose value distribution is profiled, per table.
DISTRIBUTION_COLUMNS = {"shop_orders": ("status", "currency"), "shop_customers": ("country",)}


def _tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    src = Sources(spark, base_dir)
    return {t: src[t] for t in PROFILED_TABLES}


def completeness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs, empty strings and placeholders in every column of orders and customers."""
    return profiling.profile_completeness(_tables(spark, base_dir))


def uniqueness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct and duplicated values in every column of orders and customers."""
    return profiling.profile_uniqueness(_tables(spark, base_dir))


def validity_profile(spark: SparkSession, base_dir: str,
                     as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Type- and name-driven validity metrics of every column of orders and customers."""
    return profiling.profile_validity(_tables(spark, base_dir), as_of)


def column_stats_history(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                         as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Profile every column in one pass per table and append to ``profile_column_stats``;
    returns the rows of this run."""
    folder = warehouse or new_run_folder(spark, "profile_column_stats")
    stats = profiling.profile_column_stats(_tables(spark, base_dir), as_of)
    return append_history(stats, f"{folder}/profile_column_stats", as_of)


def table_overview_history(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                           as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Append row count, column count and latest creation time per table to
    ``profile_table_overview``; returns the rows of this run."""
    folder = warehouse or new_run_folder(spark, "profile_table_overview")
    overview = profiling.profile_table_overview(_tables(spark, base_dir), as_of)
    return append_history(overview, f"{folder}/profile_table_overview", as_of)


def value_distribution(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                       as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Value counts and percentages of order status, currency and customer country,
    appended to ``profile_value_distribution``; returns the rows of this run."""
    folder = warehouse or new_run_folder(spark, "profile_value_distribution")
    dist = profiling.value_distribution(_tables(spark, base_dir), DISTRIBUTION_COLUMNS, as_of)
    return append_history(dist, f"{folder}/profile_value_distribution", as_of)


def pattern_analysis(spark: SparkSession, base_dir: str,
                     as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Six known data problems of orders and customers, counted."""
    t = _tables(spark, base_dir)
    return profiling.pattern_analysis(t["shop_orders"], t["shop_customers"], as_of)


def profile_executive_summary(overview_history: DataFrame) -> DataFrame:
    """Tables, rows and columns of the latest overview run in a history."""
    return profiling.profile_summary(overview_history)


def profiling_run(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                  as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Scheduled pass: run every profile of orders and customers and append each to its
    history table.  Returns one row per history table with the rows it received.

    The per-column profiles all come from one column-statistics pass per table, stored
    once (``profile_scan``) and reshaped; value distribution and pattern analysis add their
    own aggregates.
    """
    folder = warehouse or new_run_folder(spark, "profiling_run")
    tables = _tables(spark, base_dir)
    scan = profiling.profile_column_stats(tables, as_of, with_exact_placeholders=True)
    stored = append_history(scan, f"{folder}/profile_scan", as_of)
    runs = profiling.derive_profiles(stored)
    runs["profile_value_distribution"] = profiling.value_distribution(
        tables, DISTRIBUTION_COLUMNS, as_of)
    runs["profile_pattern_analysis"] = profiling.pattern_analysis(
        tables["shop_orders"], tables["shop_customers"], as_of)
    summary = None
    for name, df in runs.items():
        appended = append_history(df, f"{folder}/{name}", as_of)
        part = appended.agg(F.count(F.lit(1)).alias("rows_appended")).select(
            F.lit(name).alias("history_table"), "rows_appended",
            ntz_lit(as_of).alias("profiled_at"))
        summary = part if summary is None else summary.unionByName(part)
    return append_history(summary, f"{folder}/profiling_runs", as_of)


# ----------------------------------------------------------- approximate profiles

def approximate_uniqueness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values per column estimated with HLL sketches (no row expansion)."""
    return profiling.profile_uniqueness(_tables(spark, base_dir), approximate=True)


def approximate_amount_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-currency quartiles and fences of order amounts from quantile sketches."""
    orders = Sources(spark, base_dir).shop_orders
    return sketches.approximate_fences(orders, "amount", ["currency"])


def approximate_top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequent values of order status, currency and customer country with
    approximate counts from per-partition frequent-item summaries."""
    return sketches.frequent_values(_tables(spark, base_dir), DISTRIBUTION_COLUMNS)


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the same tables (views named after them) that state what the
# jobs above return; the tests compare each job with its statement.  They are spelled
# out per column from the declared schemas below.

_COLUMNS = {
    "shop_orders": (("order_id", "num"), ("customer_id", "num"), ("order_date", "date"),
                    ("status", "text"), ("amount", "num"), ("currency", "text"),
                    ("loaded_at", "ts"), ("created_at", "ts")),
    "shop_customers": (("customer_id", "num"), ("first_name", "text"), ("last_name", "text"),
                       ("email", "text"), ("phone_number", "text"), ("birthday", "text"),
                       ("address", "text"), ("country", "text"), ("created_at", "ts"),
                       ("loaded_at", "ts")),
}


def _union(parts) -> str:
    return "\nUNION ALL ".join(parts)


COMPLETENESS_PROFILE_SQL = _union(
    f"SELECT '{t}', '{c}', count(*) FILTER (WHERE {c} IS NULL), "
    + (f"count(*) FILTER (WHERE {c} = ''), "
       f"count(*) FILTER (WHERE {c} IN ('N/A', 'unknown', 'TBD', 'none', '-')) "
       if k == "text" else "0, 0 ")
    + f"FROM {t}"
    for t, cols in _COLUMNS.items() for c, k in cols)

UNIQUENESS_PROFILE_SQL = _union(
    f"SELECT '{t}', '{c}', count(*), count(DISTINCT {c}), count({c}) - count(DISTINCT {c}) "
    f"FROM {t}"
    for t, cols in _COLUMNS.items() for c, k in cols)

TABLE_OVERVIEW_HISTORY_SQL = _union(
    f"SELECT '{t}', count(*), {len(cols)}, max(created_at), TIMESTAMP '2026-12-01 00:00:00' "
    f"FROM {t}"
    for t, cols in _COLUMNS.items())

VALUE_DISTRIBUTION_SQL = _union(
    f"SELECT '{t}', '{c}', {c}, count(*), round(100.0 * count(*) / "
    f"(SELECT count(*) FROM {t}), 2), TIMESTAMP '2026-12-01 00:00:00' FROM {t} GROUP BY {c}"
    for t, cols in DISTRIBUTION_COLUMNS.items() for c in cols)

PATTERN_ANALYSIS_SQL = """
WITH counts AS (
  SELECT 'shop_orders' AS t, 'orphan_records' AS p, count(*) AS n FROM shop_orders o
   WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
  UNION ALL SELECT 'shop_orders', 'date_inconsistency',
   count(*) FILTER (WHERE order_date > CAST(created_at AS DATE)) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'amount_outliers', count(*) FILTER (WHERE amount <= 0)
   FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'potential_duplicates', count(*) - (SELECT count(*) FROM (
     SELECT DISTINCT customer_id, order_date, amount FROM shop_orders
     WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND amount IS NOT NULL))
   FROM shop_orders
  UNION ALL SELECT 'shop_customers', 'empty_strings',
   count(*) FILTER (WHERE trim(first_name) = '' OR trim(last_name) = '') FROM shop_customers
  UNION ALL SELECT 'shop_customers', 'invalid_email',
   count(*) FILTER (WHERE email IS NOT NULL AND email NOT LIKE '%@%.%') FROM shop_customers
), described AS (
  SELECT * FROM (VALUES
    ('orphan_records', 'Orders whose customer_id matches no customer, NULL included'),
    ('date_inconsistency', 'Orders dated after the day they were created'),
    ('amount_outliers', 'Orders with an amount of zero or less'),
    ('potential_duplicates', 'Orders repeating a customer, date and amount'),
    ('empty_strings', 'Customers with a blank first or last name'),
    ('invalid_email', 'Emails not shaped like name@domain.tld')) v(p, description)
)
SELECT t, counts.p, description, n, TIMESTAMP '2026-12-01 00:00:00'
FROM counts JOIN described USING (p)
"""


def _validity_exprs_sql(c: str, kind: str) -> list[str]:
    """The sixteen validity metrics of one column as SQL expressions (0 if not applicable)."""
    zero = "0"
    num = kind == "num"
    dated = kind in ("date", "ts")
    text = kind == "text"
    low = c.lower()
    is_id = len(low) >= 3 and low.endswith("id")
    fin = any(w in low for w in ("amount", "price", "cost", "total"))
    pct = any(w in low for w in ("percent", "rate", "pct"))
    qty = "quantity" in low
    day = f"CAST({c} AS DATE)"
    cols = [
        f"count(*) FILTER (WHERE {c} < 0)" if num else zero,
        f"count(*) FILTER (WHERE {c} = 0)" if num else zero,
        f"count(*) FILTER (WHERE {c} > 1000000)" if num else zero,
        (f"count(*) FILTER (WHERE {c} > TIMESTAMP '2026-12-01 00:00:00')" if kind == "ts" else
         f"count(*) FILTER (WHERE {c} > DATE '2026-12-01')") if dated else zero,
        f"count(*) FILTER (WHERE {day} < DATE '1900-01-01')" if dated else zero,
        f"count(*) FILTER (WHERE dayofweek({c}) IN (0, 6))" if dated else zero,
        f"count(*) FILTER (WHERE {c} <= 0)" if num and is_id else zero,
        f"count(*) FILTER (WHERE {c} < 0)" if num and fin else zero,
        f"count(*) FILTER (WHERE {c} < 0 OR {c} > 100)" if num and pct else zero,
        f"count(*) FILTER (WHERE {c} <= 0)" if num and qty else zero,
        f"min(length({c}))" if text else zero,
        f"max(length({c}))" if text else zero,
        f"CAST(round(avg(length({c}))) AS BIGINT)" if text else zero,
        f"CAST(round(stddev_samp(length({c}))) AS BIGINT)" if text else zero,
        f"count(*) FILTER (WHERE regexp_full_match({c}, '[0-9]+'))" if text else zero,
        (f"count(*) FILTER (WHERE regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
         f"AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL "
         f"OR regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
         f"AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL "
         f"OR regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
         f"AND try_strptime({c}, '%m/%d/%Y') IS NOT NULL "
         f"OR regexp_full_match({c}, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{4}}') "
         f"AND try_strptime({c}, '%d-%b-%Y') IS NOT NULL)") if text else zero,
    ]
    return cols


def _validity_sql(t: str, c: str, kind: str) -> str:
    return f"SELECT '{t}', '{c}', " + ", ".join(_validity_exprs_sql(c, kind)) + f" FROM {t}"


VALIDITY_PROFILE_SQL = _union(_validity_sql(t, c, k)
                              for t, cols in _COLUMNS.items() for c, k in cols)

_PLACEHOLDER_LIST_SQL = ("'n/a', 'unknown', 'tbd', 'none', 'null', 'na', 'not available', '-', "
                         "'–', '—', '.', '...', 'empty'")


def _column_stats_sql(t: str, c: str, kind: str) -> str:
    text = kind == "text"
    dtype = {"num": None, "date": "date", "ts": "timestamp_ntz", "text": "string"}[kind]
    if dtype is None:
        dtype = "decimal(18,2)" if c == "amount" else "bigint"
    base = (
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{dtype}' AS data_type, "
        f"count(*) AS total_rows, count({c}) AS non_null_count, "
        f"count(*) - count({c}) AS null_count, "
        f"round(100.0 * (count(*) - count({c})) / count(*), 2) AS null_percent, "
        + (f"count(*) FILTER (WHERE {c} = '') AS empty_values, "
           f"count(*) FILTER (WHERE lower({c}) IN ({_PLACEHOLDER_LIST_SQL})) AS invalid_placeholders, "
           if text else "0 AS empty_values, 0 AS invalid_placeholders, ")
        + f"count(DISTINCT {c}) AS distinct_count, "
        f"round(100.0 * count(DISTINCT {c}) / nullif(count({c}), 0), 2) AS cardinality_prcnt, "
        + ("NULL AS min_value, NULL AS max_value, " if text else
           f"CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value, ")
        + "TIMESTAMP '2026-12-01 00:00:00' AS profiled_at")
    return f"{base}, " + ", ".join(_validity_exprs_sql(c, kind)) + f" FROM {t}"


COLUMN_STATS_HISTORY_SQL = _union(_column_stats_sql(t, c, k)
                                  for t, cols in _COLUMNS.items() for c, k in cols)
