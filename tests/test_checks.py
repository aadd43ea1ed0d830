"""Checks on small hand-built tables, including NULLs, repeats and boundary values."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkdq.operators import checks

from .plans import plan_tree


def test_iqr_outliers_worked_case(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)], "v double")
    out = checks.check_iqr_outliers(df, "v", min_n=5, with_bounds=True).collect()
    assert [(r.value, r.lower_fence, r.upper_fence) for r in out] == [(100.0, -1.0, 7.0)]
    df7 = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 7)], "v double")
    assert checks.check_iqr_outliers(df7, "v", min_n=5).count() == 0
    assert checks.check_iqr_outliers(df, "v", min_n=6).count() == 0


def test_iqr_outliers_by_group_skips_null_groups_and_small_groups(spark):
    rows = [("a", float(v)) for v in (1, 2, 3, 4, 100)] + [(None, float(v)) for v in (1, 2, 3, 4, 100)]
    rows += [("b", 5.0), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = checks.check_iqr_outliers(df, "v", ["g"], min_n=2).collect()
    assert [(r.g, r.value) for r in out] == [("a", 100.0)]


def test_currency_country_worked_case(spark):
    pairs = [("US", "USD"), ("US", "EUR"), ("SE", "SEK"), ("US", None), ("SE", None),
             (None, "USD"), (None, "SEK"), ("FR", "EUR"), (None, None)]
    orders = spark.createDataFrame([(i, i, cur) for i, (_, cur) in enumerate(pairs)],
                                   "order_id long, customer_id long, currency string")
    customers = spark.createDataFrame([(i, ctry) for i, (ctry, _) in enumerate(pairs)],
                                      "customer_id long, country string")
    got = {(r.country, r.currency) for r in checks.check_currency_country(orders, customers).collect()}
    assert got == {("US", "EUR"), ("SE", "SEK"), ("SE", None), (None, "SEK")}


def test_relationships_keep_repeats_and_ignore_null_keys(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,), (3,)], "k long")
    parent = spark.createDataFrame([(1,), (1,), (None,)], "id long")
    got = sorted(r.k for r in checks.check_relationships(child, "k", parent, "id").collect())
    assert got == [2, 2, 3]


def test_unique_and_accepted_values(spark):
    df = spark.createDataFrame([("a",), ("a",), ("A",), (None,), (None,), ("b ",)], "v string")
    assert {(r.v, r.n_records) for r in checks.check_unique(df, "v").collect()} == {("a", 2)}
    bad = checks.check_accepted_values(df, "v", ["a"]).collect()
    assert {(r.v, r.n_records) for r in bad} == {("A", 1), ("b ", 1)}


def test_row_count_checks(spark):
    empty = spark.createDataFrame([], "v long")
    assert [r.cnt for r in checks.check_min_row_count(empty, 1000).collect()] == [0]
    two = spark.createDataFrame([(1,), (2,)], "v long")
    assert checks.check_equal_row_count(two, two).count() == 0
    diff = checks.check_equal_row_count(two.union(two), two).collect()
    assert [(r.joined_count, r.listing_count) for r in diff] == [(4, 2)]


def test_column_type_and_quantile_checks(spark):
    df = spark.createDataFrame([("1",)], "price string")
    assert [tuple(r) for r in checks.check_column_type(df, "price").collect()] == [("price", "string")]
    nums = spark.createDataFrame([(float(v),) for v in range(1, 101)] + [(None,)], "price double")
    assert checks.check_column_type(nums, "price").count() == 0
    assert checks.check_quantile_between(nums, "price", 0.99, 50, 500).count() == 0
    q = checks.check_quantile_between(nums, "price", 0.99, 50, 90).collect()
    assert [round(r.price_quantile, 6) for r in q] == [99.01]
    assert checks.check_max_between(nums, "price", None, 5000).count() == 0


def test_regex_end_means_end_of_text(spark):
    df = spark.createDataFrame([("$5",), ("$1,200.00",), ("$1..2",), ("$10.00\n",), (None,)],
                               "price string")
    bad = [r.price for r in checks.check_regex(df, "price", r"^\$[0-9][0-9.]+$").collect()]
    assert bad == ["$5", "$1,200.00", "$10.00\n"]


def test_row_failures_share_one_scan(spark):
    df = spark.createDataFrame([(1, None), (None, "x"), (None, None)], "a long, b string")
    counts = checks.count_row_failures({"t": df}, [("t", "a", F.col("a").isNull()),
                                                   ("t", "b", F.col("b").isNull())])
    assert plan_tree(counts).count("Scan ExistingRDD") == 1
    assert [(r.column_name, r.failures, r.total_rows) for r in counts.collect()] == [
        ("a", 2, 3), ("b", 2, 3)]


def test_date_before_check(spark):
    df = spark.createDataFrame(
        [(1, "2000-01-02", "2000-01-01 00:00:00"), (2, "1999-12-31", "2000-01-01 00:00:00"),
         (3, "2000-01-01", "2000-01-01 00:00:00"), (4, "garbage", "2000-01-01 00:00:00"),
         (5, None, "2000-01-01 00:00:00")], "id long, b string, c string")
    df = df.withColumn("c", F.col("c").cast("timestamp_ntz"))
    assert sorted(r.id for r in checks.check_date_before(df, "b", "c").collect()) == [1, 3]


def test_approximate_iqr_outliers_agree_on_clear_outliers(spark):
    rows = [("g", float(i % 100)) for i in range(5000)] + [("g", 10_000.0), ("g", -9_000.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    exact = sorted(r.value for r in checks.check_iqr_outliers(df, "v", ["g"]).collect())
    approx = sorted(r.value for r in checks.check_iqr_outliers(df, "v", ["g"],
                                                               approximate=True).collect())
    assert exact == approx == [-9000.0, 10000.0]
