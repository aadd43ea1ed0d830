"""Profiles on hand-built tables, and the one-scan property of the column profile."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sparkdq.operators import profiling

from .plans import plan_tree

AS_OF = dt.datetime(2026, 12, 1)


def _by_col(df):
    return {r.column_name: r for r in df.collect()}


def test_completeness_placeholders_are_exact(spark):
    df = spark.createDataFrame([("N/A",), ("n/a",), (" n/a ",), ("",), (None,), ("TBD",)],
                               "v string")
    r = _by_col(profiling.profile_completeness({"t": df}))["v"]
    assert (r.nulls_count, r.empty_values, r.invalid_placeholders) == (1, 1, 2)


def test_uniqueness_worked_case(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "v string")
    r = _by_col(profiling.profile_uniqueness({"t": df}))["v"]
    assert (r.total_records, r.unique_records, r.duplicates) == (4, 2, 1)


def test_validity_lengths_weekends_and_names(spark):
    df = spark.createDataFrame(
        [("ab", dt.date(2024, 1, 5), Decimal("-1.00"), 0, 150.0),
         ("abc", dt.date(2024, 1, 6), Decimal("2.00"), 5, -1.0),
         (None, dt.date(2024, 1, 7), None, None, None)],
        "txt string, d date, total_amount decimal(10,2), paid long, tax_rate double")
    got = _by_col(profiling.profile_validity({"t": df}, AS_OF))
    assert (got["txt"].min_length, got["txt"].max_length, got["txt"].avg_length,
            got["txt"].length_stddev) == (2, 3, 3, 1)
    assert got["d"].weekend_dates == 2
    assert got["total_amount"].negative_financial_values == 1
    assert got["paid"].invalid_id_values == 1
    assert got["tax_rate"].invalid_percentage_values == 2
    assert got["d"].min_length == 0


def test_column_stats_scan_each_table_once(spark, sf_dir):
    orders = spark.read.parquet(f"{sf_dir}/shop_orders.parquet")
    stats = profiling.profile_column_stats({"shop_orders": orders}, AS_OF)
    assert plan_tree(stats).count("Scan parquet") == 1
    row = _by_col(stats)["amount"]
    assert row.total_rows == row.non_null_count + row.null_count
    assert row.min_value is not None and _by_col(stats)["status"].min_value is None


def test_pattern_analysis_duplicates_count_null_parts(spark):
    schema = ("order_id long, customer_id long, order_date date, amount decimal(18,2), "
              "created_at timestamp_ntz")
    d = dt.date(2024, 1, 1)
    orders = spark.createDataFrame(
        [(1, 1, d, Decimal("5"), None), (2, 1, d, Decimal("5"), None), (3, 1, d, None, None)],
        schema)
    customers = spark.createDataFrame([(1, "a", "b", "x@y.z")],
                                      "customer_id long, first_name string, last_name string, "
                                      "email string")
    got = {r.pattern_type: r.issue_count
           for r in profiling.pattern_analysis(orders, customers, AS_OF).collect()}
    assert got["potential_duplicates"] == 2 and got["orphan_records"] == 0
    assert len(got) == 6


def test_daily_revenue_against_brute_force(spark):
    rows = [(dt.date(2024, 1, 1 + i % 20), Decimal(str(10 + (i * 7) % 13)))
            for i in range(200)] + [(dt.date(2024, 1, 21), Decimal("5000")),
                                   (dt.date(2024, 1, 22), None)]
    df = spark.createDataFrame(rows, "order_date date, order_amount decimal(18,2)")
    out = {r.order_date: r for r in profiling.daily_revenue_anomalies(df).collect()}
    revenue = {}
    for d, a in rows:
        revenue.setdefault(d, []).append(a)
    totals = sorted(float(sum(x for x in v if x is not None)) for v in revenue.values()
                    if any(x is not None for x in v))

    def quantile(p):
        pos = p * (len(totals) - 1)
        lo = int(pos)
        return totals[lo] + (totals[min(lo + 1, len(totals) - 1)] - totals[lo]) * (pos - lo)

    q1, q3 = quantile(0.25), quantile(0.75)
    hi = round(q3 + 1.5 * (q3 - q1), 6)
    assert out[dt.date(2024, 1, 21)].status == "HIGH_ANOMALY"
    assert out[dt.date(2024, 1, 22)].daily_revenue is None
    assert out[dt.date(2024, 1, 22)].order_count == 1
    assert abs(out[dt.date(2024, 1, 1)].upper_fence - hi) < 1e-9


def test_value_distribution_counts_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("A",)], "status string")
    got = {r.value: (r.row_count, r.percent)
           for r in profiling.value_distribution({"t": df}, {"t": ["status"]}, AS_OF).collect()}
    assert got == {"a": (2, 50.0), None: (1, 25.0), "A": (1, 25.0)}


def test_table_overview_and_summary(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1)), (1, None)],
                               "id long, created_at timestamp_ntz")
    first = profiling.profile_table_overview({"a": df.limit(1)}, dt.datetime(2026, 11, 30))
    second = profiling.profile_table_overview({"a": df, "b": df.select("id")}, AS_OF)
    summary = profiling.profile_summary(first.unionByName(second)).collect()
    assert [tuple(r) for r in summary] == [(2, 4, 3)]
    assert second.filter(F.col("table_name") == "b").first().last_data_at is None


def test_derived_profiles_equal_direct_profiles(spark, sf_dir):
    tables = {t: spark.read.parquet(f"{sf_dir}/{t}.parquet")
              for t in ("shop_orders", "shop_customers")}
    stats = profiling.profile_column_stats(tables, AS_OF, with_exact_placeholders=True)
    derived = profiling.derive_profiles(stats)

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows(derived["profile_completeness"]) == rows(profiling.profile_completeness(tables))
    assert rows(derived["profile_uniqueness"]) == rows(profiling.profile_uniqueness(tables))
    assert rows(derived["profile_validity"]) == rows(profiling.profile_validity(tables, AS_OF))
    assert rows(derived["profile_table_overview"]) == rows(
        profiling.profile_table_overview(tables, AS_OF))


def test_column_stats_other_types_and_empty_table(spark):
    rows = [(1.5, True, Decimal("12345678901234567890.1234567890"), dt.datetime(2024, 1, 6, 10)),
            (-0.0, False, Decimal("-1.0000000000"), dt.datetime(2024, 1, 1)),
            (0.0, True, None, None),
            (None, None, Decimal("-1.0000000000"), dt.datetime(2024, 1, 6, 10))]
    df = spark.createDataFrame(rows, "x double, b boolean, big decimal(38,10), ts timestamp")
    got = _by_col(profiling.profile_column_stats({"t": df}, AS_OF))
    assert (got["x"].distinct_count, got["x"].min_value, got["x"].max_value) == (2, "0.0", "1.5")
    assert got["x"].negative_values == 0 and got["x"].zero_values == 2
    assert got["b"].distinct_count == 2 and got["b"].min_value is None
    assert got["big"].distinct_count == 2 and got["big"].min_value == "-1.0000000000"
    assert got["big"].max_value == "12345678901234567890.1234567890"
    assert got["ts"].distinct_count == 2 and got["ts"].weekend_dates == 2
    empty = profiling.profile_column_stats({"e": df.limit(0)}, AS_OF).collect()
    assert {r.column_name: (r.total_rows, r.distinct_count, r.cardinality_prcnt)
            for r in empty} == {c: (0, 0, None) for c in ("x", "b", "big", "ts")}
    uniq = _by_col(profiling.profile_uniqueness({"t": df}))
    assert (uniq["x"].unique_records, uniq["x"].duplicates) == (2, 1)
