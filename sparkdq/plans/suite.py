"""The declared check suite of the rentals and shop sources and models.

``declared_checks()`` lists every check with its quality dimension, severity and
description.  Row-level checks carry a predicate, so ``check_results`` counts all of a
table's row-level checks in one scan; the others (grouped, joined, model-level) run
their own violation query.  ``data_quality_test_run`` is the nightly entry point.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdq.functions.text import (CURRENCY_EXTRA_PLACEHOLDERS, PLACEHOLDERS, digits_only,
                                    is_iso_date_text, is_one_repeated_digit, is_placeholder,
                                    parse_date_lenient)
from sparkdq.functions.times import ntz_lit
from sparkdq.operators import checks, geo, modeling, monitoring, profiling
from sparkdq.operators.checks import Check
from sparkdq.plans import DEFAULT_AS_OF, catalog
from sparkdq.plans import monitoring as monitoring_jobs
from sparkdq.session import new_run_folder
from sparkdq.sources.sinks import path_exists, replace_run
from sparkdq.sources.tables import Sources

# Failing checks whose rows are written concurrently.
STORE_PARALLELISM = 8

SOURCE_TABLES = ("raw_listings", "raw_hosts", "raw_reviews", "shop_orders", "shop_customers",
                 "category_orders", "country_codes", "places", "full_moons")


def suite_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Sources plus the lazily built models the checks look at."""
    src = Sources(spark, base_dir)
    t = {name: src[name] for name in SOURCE_TABLES}
    listings = modeling.cleanse_listings(modeling.stage_listings(t["raw_listings"]))
    t["dim_listings_cleansed"] = listings
    t["dim_listings_w_hosts"] = modeling.listings_with_hosts(
        listings, modeling.stage_hosts(t["raw_hosts"]))
    t["dim_hosts_cleansed"] = modeling.cleanse_hosts(modeling.stage_hosts(t["raw_hosts"]))
    t["fct_reviews"] = modeling.review_fact(modeling.stage_reviews(t["raw_reviews"]))
    return t


def model_checks() -> list[Check]:
    """Checks declared on the rentals models (dimensions and the review fact)."""
    out: list[Check] = []
    for table, col in (("dim_listings_cleansed", "listing_id"), ("dim_listings_cleansed", "host_id"),
                       ("dim_hosts_cleansed", "host_id"), ("dim_hosts_cleansed", "host_name"),
                       ("fct_reviews", "listing_id"), ("fct_reviews", "reviewer_name")):
        out.append(_row_check(f"not_null_{table}_{col}", table, col, "completeness",
                              lambda c=col: F.col(c).isNull(),
                              description=f"{col} of {table} is never NULL"))
    for table, col in (("dim_listings_cleansed", "listing_id"), ("dim_hosts_cleansed", "host_id")):
        out.append(Check(f"unique_{table}_{col}", table, col, "uniqueness",
                         lambda t, tb=table, c=col: checks.check_unique(t[tb], c),
                         value_rule=lambda value, n: n > 1,
                         description=f"{col} of {table} holds no value twice"))
    for table, col, values in (
            ("dim_listings_cleansed", "room_type", catalog.ACCEPTED_VALUES[0][2]),
            ("dim_hosts_cleansed", "is_superhost", catalog.ACCEPTED_VALUES[1][2]),
            ("fct_reviews", "review_sentiment", catalog.ACCEPTED_VALUES[2][2])):
        out.append(Check(f"accepted_values_{table}_{col}", table, col, "validity",
                         lambda t, tb=table, c=col, v=values: checks.check_accepted_values(t[tb], c, v),
                         value_rule=lambda value, n, v=values: ~value.isin(list(v)),
                         description=f"{col} of {table} is one of {', '.join(values)}"))
    for child, ccol, parent, pcol in (
            ("dim_listings_cleansed", "host_id", "dim_hosts_cleansed", "host_id"),
            ("fct_reviews", "listing_id", "dim_listings_cleansed", "listing_id")):
        out.append(Check(f"relationships_{child}_{ccol}", child, ccol, "consistency",
                         lambda t, a=child, b=ccol, c=parent, d=pcol:
                         checks.check_relationships(t[a], b, t[c], d),
                         description=f"{ccol} of {child} points at an existing {parent}.{pcol}"))
    out.append(_row_check("positive_dim_listings_cleansed_minimum_nights", "dim_listings_cleansed",
                          "minimum_nights", "validity", lambda: F.col("minimum_nights") <= 0,
                          description="minimum nights is a positive number"))
    return out


def _row_check(name, table, column, dimension, predicate, **kw) -> Check:
    return Check(name=name, table=table, column=column, dimension=dimension,
                 violations=lambda t, tb=table, p=predicate: t[tb].filter(p()),
                 predicate=predicate, **kw)


def declared_checks(as_of: _dt.datetime = DEFAULT_AS_OF) -> list[Check]:
    """Every declared check, with metadata."""
    out: list[Check] = []
    for table, col in catalog.NOT_NULL_USES:
        out.append(_row_check(f"not_null_{table}_{col}", table, col, "completeness",
                              lambda c=col: F.col(c).isNull(),
                              description=f"{col} of {table} is never NULL"))
    for table, col in catalog.UNIQUE_USES:
        out.append(Check(f"unique_{table}_{col}", table, col, "uniqueness",
                         lambda t, tb=table, c=col: checks.check_unique(t[tb], c),
                         value_rule=lambda value, n: n > 1,
                         description=f"{col} of {table} holds no value twice"))
    for table, col, values in catalog.ACCEPTED_VALUES:
        out.append(Check(f"accepted_values_{table}_{col}", table, col, "validity",
                         lambda t, tb=table, c=col, v=values: checks.check_accepted_values(t[tb], c, v),
                         value_rule=lambda value, n, v=values: ~value.isin(list(v)),
                         description=f"{col} of {table} is one of {', '.join(values)}"))
    for child, ccol, parent, pcol in catalog.RELATIONSHIPS:
        out.append(Check(f"relationships_{child}_{ccol}", child, ccol, "consistency",
                         lambda t, a=child, b=ccol, c=parent, d=pcol:
                         checks.check_relationships(t[a], b, t[c], d),
                         description=f"{ccol} of {child} points at an existing {parent}.{pcol}"))
    for table, col, rx in catalog.REGEX_FORMATS:
        out.append(_row_check(f"regex_{table}_{col}", table, col, "validity",
                              lambda c=col, r=rx: F.col(c).isNotNull() & ~checks.regex_full(c, r),
                              description=f"{col} of {table} matches {rx}"))
    out.append(_row_check(
        "phone_format_shop_customers", "shop_customers", "phone_number", "validity",
        lambda: F.col("phone_number").isNotNull()
        & ~checks.regex_full("phone_number", catalog.PHONE_FORMATS[0]),
        description="phone numbers are a plus and 5 to 15 digits"))
    as_of_date = as_of.date()

    def bday():
        return F.when(is_iso_date_text("birthday"), F.try_to_date("birthday", "yyyy-MM-dd"))

    out += [
        _row_check("range_shop_orders_order_date", "shop_orders", "order_date", "validity",
                   lambda: F.col("order_date") > F.lit(as_of_date),
                   description="orders are not dated in the future"),
        _row_check("range_shop_orders_amount", "shop_orders", "amount", "validity",
                   lambda: F.col("amount") < F.lit(catalog.MIN_ORDER_AMOUNT).cast("decimal(18,2)"),
                   description="order amounts are at least 0.01"),
        _row_check("range_shop_customers_created_at", "shop_customers", "created_at", "validity",
                   lambda: F.col("created_at") > ntz_lit(as_of),
                   description="customers are not created in the future"),
        _row_check("range_shop_customers_birthday", "shop_customers", "birthday", "validity",
                   lambda: (bday() < F.lit(catalog.OLDEST_BIRTHDAY))
                   | (bday() > F.add_months(F.lit(as_of_date), -12 * catalog.MINIMUM_AGE_YEARS)),
                   description="customers are adults born after 1910"),
        _row_check("timeliness_shop_orders_placed", "shop_orders", "status", "timeliness",
                   lambda: (F.col("status") == "PLACED")
                   & (F.col("order_date") < F.date_sub(F.lit(as_of_date), catalog.PLACED_MAX_DAYS)),
                   description="orders leave PLACED within seven days"),
        _row_check("placeholders_shop_orders_currency", "shop_orders", "currency", "validity",
                   lambda: is_placeholder("currency", PLACEHOLDERS, extra=CURRENCY_EXTRA_PLACEHOLDERS),
                   description="currencies hold no placeholder text"),
        _row_check("not_empty_shop_customers_email", "shop_customers", "email", "completeness",
                   lambda: F.trim(F.col("email")) == "",
                   description="emails are not blank"),
        _row_check("placeholders_shop_customers_birthday", "shop_customers", "birthday",
                   "completeness",
                   lambda: F.col("birthday").isin(list(catalog.BIRTHDAY_PLACEHOLDER_VALUES)),
                   warn_if=f"> {catalog.BIRTHDAY_PLACEHOLDER_WARN}",
                   error_if=f"> {catalog.BIRTHDAY_PLACEHOLDER_ERROR}", unit="fraction",
                   description="few birthdays hold placeholder text"),
        _row_check("birthday_before_creation_shop_customers", "shop_customers", "birthday",
                   "consistency",
                   lambda: parse_date_lenient("birthday").cast("timestamp_ntz") >= F.col("created_at"),
                   description="customers are born before their account is created"),
        _row_check("minimum_nights_dim_listings_cleansed", "dim_listings_cleansed",
                   "minimum_nights", "validity", lambda: F.col("minimum_nights") < 1,
                   description="listings ask for at least one night"),
        Check("repeated_digit_phone_shop_customers", "shop_customers", "phone_number", "validity",
              lambda t: checks.check_repeated_digit_phone(t["shop_customers"], "phone_number"),
              predicate=lambda: F.col("phone_number").isNotNull()
              & is_one_repeated_digit(digits_only("phone_number")),
              description="phone numbers are not one digit repeated"),
        Check("phone_country_shop_customers", "shop_customers", "phone_number", "consistency",
              lambda t: checks.check_phone_country(
                  t["shop_customers"], t["country_codes"].select(
                      F.col("alpha_2").alias("country_code"), "phone_prefix")),
              description="phone numbers carry their country's dialling prefix"),
        Check("duplicate_orders_shop_orders", "shop_orders", None, "uniqueness",
              lambda t: checks.check_duplicate_orders(t["shop_orders"]),
              description="no order basket is repeated"),
        Check("amount_outliers_by_currency_shop_orders", "shop_orders", "amount", "accuracy",
              lambda t: checks.check_iqr_outliers(t["shop_orders"], "amount", ["currency"], min_n=2),
              description="order amounts lie within 1.5 IQR of their currency"),
        Check("category_amount_outliers", "category_orders", "order_amount", "accuracy",
              lambda t: checks.check_iqr_outliers(
                  t["category_orders"], "order_amount", ["category"],
                  where=F.col("order_amount") > 0, multiplier=3.0, min_n=100),
              severity="warn", description="amounts lie within 3 IQR of their category"),
        Check("order_amount_outliers", "category_orders", "order_amount", "accuracy",
              lambda t: checks.check_iqr_outliers(t["category_orders"], "order_amount", min_n=None),
              severity="warn", description="amounts lie within the global 1.5 IQR fences"),
        Check("daily_revenue_anomalies", "category_orders", "order_amount", "consistency",
              lambda t: profiling.daily_revenue_anomalies(t["category_orders"]).filter(
                  F.col("status") != "-"),
              severity="warn", description="daily revenue lies within its IQR fences"),
        Check("reviews_before_listing", "fct_reviews", "review_date", "consistency",
              lambda t: checks.check_event_after_creation(
                  modeling.stage_listings(t["raw_listings"]), t["fct_reviews"]),
              description="reviews are written after their listing was created"),
        Check("customer_created_before_first_order", "shop_customers", "created_at",
              "consistency",
              lambda t: checks.check_created_before_first_order(t["shop_customers"],
                                                                t["shop_orders"]),
              description="customers exist before their first order"),
        Check("currency_country_shop_orders", "shop_orders", "currency", "consistency",
              lambda t: checks.check_currency_country(t["shop_orders"], t["shop_customers"]),
              description="order currencies fit the customer's country"),
        Check("address_country_shop_customers", "shop_customers", "address", "consistency",
              lambda t: geo.check_address_country(
                  geo.address_country_mismatches(t["shop_customers"], t["places"],
                                                 t["country_codes"]), t["shop_customers"]),
              description="address cities lie in the customer's country"),
        Check("minimum_row_count_dim_listings_cleansed", "dim_listings_cleansed", None,
              "completeness",
              lambda t: checks.check_min_row_count(t["dim_listings_cleansed"], 1000),
              description="at least 1000 listings are loaded"),
        Check("distinct_room_types_raw_listings", "raw_listings", "room_type", "validity",
              lambda t: checks.check_distinct_count(t["raw_listings"], "room_type", 4),
              description="listings use exactly four room types"),
        Check("equal_row_count_dim_listings_w_hosts", "dim_listings_w_hosts", None, "accuracy",
              lambda t: checks.check_equal_row_count(t["dim_listings_w_hosts"],
                                                     t["dim_listings_cleansed"]),
              description="joining hosts does not change the listing count"),
        Check("column_type_dim_listings_w_hosts_price", "dim_listings_w_hosts", "price",
              "validity",
              lambda t: checks.check_column_type(t["dim_listings_w_hosts"], "price", "numeric"),
              description="price is numeric"),
        Check("quantile_dim_listings_w_hosts_price", "dim_listings_w_hosts", "price", "accuracy",
              lambda t: checks.check_quantile_between(t["dim_listings_w_hosts"], "price", 0.99,
                                                      50, 500),
              description="the 99th percentile of price lies between 50 and 500"),
        Check("max_dim_listings_w_hosts_price", "dim_listings_w_hosts", "price", "accuracy",
              lambda t: checks.check_max_between(t["dim_listings_w_hosts"], "price", None, 5000),
              severity="warn", description="no price exceeds 5000"),
    ]
    return out + model_checks()


def default_invocation_id(as_of: _dt.datetime) -> str:
    return f"checks-{as_of:%Y%m%dT%H%M%S}"


def graded_checks(spark: SparkSession, base_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                  invocation_id: str | None = None) -> DataFrame:
    """Every declared check graded into one result row (lazy, not stored)."""
    return monitoring.check_results(declared_checks(as_of), suite_tables(spark, base_dir),
                                    invocation_id or default_invocation_id(as_of), as_of)


def check_suite_results(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                        as_of: _dt.datetime = DEFAULT_AS_OF,
                        invocation_id: str | None = None) -> DataFrame:
    """Run every declared check and record one graded result row per check in the
    ``check_results`` table, replacing those of an earlier attempt with the same run id;
    returns the rows of this run."""
    folder = warehouse or new_run_folder(spark, "check_suite_results")
    run_id = invocation_id or default_invocation_id(as_of)
    return replace_run(graded_checks(spark, base_dir, as_of, run_id),
                       f"{folder}/check_results", f"run-{run_id}")


def store_failures(spark: SparkSession, base_dir: str, folder: str,
                   results: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Write the violating rows of every failing or warning check to its own table
    (replacing the previous run's rows); returns ``check_name, failures, path``.

    A check that passes again leaves its table empty; one that could not run keeps the rows
    of its last run."""
    graded = {r["test_name"]: r for r in
              results.select("test_name", "test_result", "failure_count").collect()}
    tables = suite_tables(spark, base_dir)

    def path_of(check: Check) -> str:
        return f"{folder}/failures/{check.name}"

    def to_be_stored(check: Check) -> bool:
        result = graded[check.name]["test_result"]
        return result in ("fail", "warn") or (
            result == "pass" and path_exists(spark, path_of(check)))

    def store(check: Check) -> tuple[str, int, str] | None:
        rows, passed = check.violations(tables), graded[check.name]["test_result"] == "pass"
        (rows.limit(0) if passed else rows).write.mode("overwrite").parquet(path_of(check))
        return None if passed else (
            check.name, int(graded[check.name]["failure_count"]), path_of(check))

    to_store = [c for c in declared_checks(as_of) if to_be_stored(c)]

    # Each check's write is an independent Spark job; submitting them from a few threads
    # lets the scheduler run them side by side instead of one after another.
    with ThreadPoolExecutor(max_workers=STORE_PARALLELISM) as pool:
        rows = [row for row in pool.map(store, to_store) if row]
    summary = spark.createDataFrame(rows, "check_name string, failures bigint, path string")
    return replace_run(summary, f"{folder}/stored_failures", f"at-{as_of:%Y%m%dT%H%M%S%f}")


def store_check_failures(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                         as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run the suite and save the offending rows of each failing check."""
    folder = warehouse or new_run_folder(spark, "check_failures")
    results = check_suite_results(spark, base_dir, folder, as_of)
    return store_failures(spark, base_dir, folder, results, as_of)


def data_quality_test_run(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                          as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Nightly check run: grade every check, store failures, append the results to
    ``check_results``, merge the quality score and return the results report."""
    folder = warehouse or new_run_folder(spark, "data_quality_test_run")
    graded = check_suite_results(spark, base_dir, folder, as_of)
    store_failures(spark, base_dir, folder, graded, as_of)
    monitoring_jobs.merge_score(spark, monitoring.quality_score(graded),
                                f"{folder}/data_quality_score")
    return monitoring.results_report(graded)
