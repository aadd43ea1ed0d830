"""Column expressions: city extraction, price and date parsing, digits, placeholders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sparkdq.functions.text import (digits_only, extract_city, is_iso_date_text,
                                    is_one_repeated_digit, is_placeholder, name_like,
                                    parse_date_lenient, parse_price, stable_key)


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_extract_city(spark):
    got = _one_col(spark, ["1 A St, NYC, US", "2 B St,  Paris", "nowhere", None, "3 C, LA",
                           "4 D,  , X", "5 E, nyc"], extract_city)
    assert got == ["New York", "Paris", None, None, "Los Angeles", None, "nyc"]


def test_parse_price(spark):
    got = _one_col(spark, ["$90.00", "$1,200.00", " $5 ", "USD 80", "", None, "$1..2",
                           "-3.5", "12.345", "$ 7.1"], parse_price)
    assert got == [Decimal("90.00"), None, Decimal("5.00"), None, None, None, None,
                   Decimal("-3.50"), None, Decimal("7.10")]


def test_parse_date_lenient(spark):
    got = _one_col(spark, ["1990-01-31", "1990-02-30", "19900101", "01/31/1990",
                           "31-Jan-1990", "1990-01-31 10:11:12", "N/A", None, "1990-1-3"],
                   parse_date_lenient)
    d = dt.date(1990, 1, 31)
    assert got == [d, None, None, d, d, d, None, None, None]


def test_iso_date_text(spark):
    got = _one_col(spark, ["2000-02-29", "2001-02-29", "2000-02-29 ", "20000229"],
                   is_iso_date_text)
    assert got == [True, False, False, False]


def test_repeated_digits(spark):
    got = _one_col(spark, ["+11111", "(000) 00-00", "1111", "+12222", None],
                   lambda c: is_one_repeated_digit(digits_only(c)))
    assert got == [True, True, False, False, None]


def test_placeholders(spark):
    values = ["N/A", "n/a", " n/a ", "", None, "pending", "usd"]
    trimmed = _one_col(spark, values, lambda c: is_placeholder(c, extra=("pending",)))
    assert trimmed == [True, True, True, False, None, True, False]
    untrimmed = _one_col(spark, values, lambda c: is_placeholder(c, trim=False))
    assert untrimmed == [True, True, False, False, None, False, False]


def test_name_like_treats_underscore_as_any_character():
    assert name_like("customer_id", "%_id")
    assert name_like("paid", "%_id")
    assert not name_like("id", "%_id")
    assert name_like("ORDER_ID", "%_id")


def test_stable_key_separates_null_from_empty(spark):
    df = spark.createDataFrame([(1, None), (1, ""), (1, None)], "a long, b string")
    keys = [r[0] for r in df.select(stable_key("a", "b")).collect()]
    assert keys[0] == keys[2] and keys[0] != keys[1]


def test_percent_rounds_half_up_exactly(spark):
    from sparkdq.functions.stats import percent

    df = spark.createDataFrame([(2469, 20000), (1, 3), (0, 0), (1, 8)], "a long, b long")
    got = [r[0] for r in df.select(percent(F.col("a"), F.col("b"), 2)).collect()]
    assert got == [12.35, 33.33, None, 12.5]


def test_strict_price_parsing_fails_on_malformed_text(spark):
    import pytest

    ok = _one_col(spark, ["$90.00", None], lambda c: parse_price(c, strict=True))
    assert [None if v is None else float(v) for v in ok] == [90.0, None]
    with pytest.raises(Exception, match="malformed price"):
        _one_col(spark, ["$1,200.00"], lambda c: parse_price(c, strict=True))


def test_time_dependent_jobs_ignore_the_session_time_zone(spark, sf_dir):
    from sparkdq.functions.times import ntz_lit
    from sparkdq.plans import monitoring, shop

    def run():
        return (sorted(tuple(r) for r in shop.range_checks(spark, sf_dir).collect()),
                sorted(tuple(r) for r in monitoring.source_freshness_check(spark, sf_dir).collect()),
                spark.range(1).select(ntz_lit(dt.datetime(2026, 12, 1, 7, 30))).first()[0])

    before = run()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert after[2] == dt.datetime(2026, 12, 1, 7, 30)
