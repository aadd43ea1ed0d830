"""Rentals model operators and address reconciliation on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sparkdq.operators import modeling
from sparkdq.sources.sinks import ContractError, enforce_contract

import pytest


def test_full_moon_flag_is_the_day_after(spark):
    facts = spark.createDataFrame(
        [(dt.datetime(2025, 1, 13, 9), "a"), (dt.datetime(2025, 1, 14, 23), "b"),
         (dt.datetime(2025, 1, 15, 0, 1), "c")], "review_date timestamp_ntz, review_text string")
    calendar = spark.createDataFrame([(dt.date(2025, 1, 14),), (dt.date(2025, 1, 14),)],
                                     "full_moon_date date")
    got = sorted((r.review_text, r.is_full_moon)
                 for r in modeling.flag_calendar_event(facts, calendar).collect())
    assert got == [("a", "not full moon"), ("b", "not full moon"), ("c", "full moon")]


def test_cleanse_listings_nights_and_prices(spark):
    raw = spark.createDataFrame(
        [(1, 0, "$90.00"), (2, -1, "$1,200.00"), (3, 3, None), (4, None, "$5")],
        "id long, minimum_nights int, price string")
    raw = raw.select("id", F.lit(None).cast("string").alias("name"),
                     F.lit(None).cast("string").alias("listing_url"),
                     F.lit("Private room").alias("room_type"), "minimum_nights",
                     F.lit(7).cast("long").alias("host_id"), "price",
                     F.lit(None).cast("timestamp_ntz").alias("created_at"),
                     F.lit(None).cast("timestamp_ntz").alias("updated_at"))
    out = modeling.cleanse_listings(modeling.stage_listings(raw)).orderBy("listing_id").collect()
    assert [r.minimum_nights for r in out] == [1, -1, 3, None]
    assert [None if r.price is None else float(r.price) for r in out] == [90.0, None, None, 5.0]


def test_listings_with_hosts_updated_at_needs_both_sides(spark):
    t = dt.datetime
    listings = spark.createDataFrame(
        [(1, 10, t(2024, 1, 2)), (2, 99, t(2024, 1, 2)), (3, None, t(2024, 1, 2)), (4, 10, None)],
        "listing_id long, host_id long, updated_at timestamp_ntz")
    for c in ("listing_name", "room_type"):
        listings = listings.withColumn(c, F.lit(None).cast("string"))
    listings = (listings.withColumn("minimum_nights", F.lit(1))
                .withColumn("price", F.lit(None).cast("decimal(10,2)"))
                .withColumn("created_at", F.lit(None).cast("timestamp_ntz")))
    hosts = spark.createDataFrame([(10, "Ann", "t", t(2024, 1, 5))],
                                  "host_id long, host_name string, is_superhost string, "
                                  "updated_at timestamp_ntz")
    got = {r.listing_id: (r.host_name, r.updated_at)
           for r in modeling.listings_with_hosts(listings, hosts).collect()}
    assert got == {1: ("Ann", t(2024, 1, 5)), 2: (None, None), 3: (None, None), 4: ("Ann", None)}


def test_host_contract_is_enforced_by_name(spark):
    hosts = spark.createDataFrame([(1, "a", "t", None, None)],
                                  "host_id long, host_name string, is_superhost string, "
                                  "created_at timestamp_ntz, updated_at timestamp_ntz")
    reordered = hosts.select("is_superhost", "host_id", "host_name", "updated_at", "created_at")
    assert enforce_contract(reordered, modeling.HOST_CONTRACT).columns == [
        f.name for f in modeling.HOST_CONTRACT.fields]
    with pytest.raises(ContractError):
        enforce_contract(hosts.withColumn("host_id", F.col("host_id").cast("int")),
                         modeling.HOST_CONTRACT)


def _countries(spark):
    # Made-up lookup rows for the test; "NA" is Namibia's real code.
    return spark.createDataFrame(
        [("Sweden", "SE", "SWE", "752", None, None, "+46"),
         ("Namibia", "NA", "NAM", "516", None, None, "+264"),
         ("China", "CN", "CHN", "156", None, None, "+86"),
         ("United Kingdom", "GB", "GBR", "826", None, None, "+44"),
         ("Hong Kong", "HK", "HKG", "344", None, None, "+852")],
        "name string, alpha_2 string, alpha_3 string, numeric_code string, region string, "
        "sub_region string, phone_prefix string")


def test_nightly_build_skips_dependants_of_a_failed_model(spark, sf_dir, monkeypatch):
    import tempfile

    from sparkdq.plans import rentals

    def broken(*args, **kwargs):
        raise ContractError("host contract broken for the test")

    monkeypatch.setattr(rentals, "host_dimension_with_contract", broken)
    folder = tempfile.mkdtemp(prefix="nightly-", dir="/tmp")
    built = rentals.build_rentals_models(spark, sf_dir, folder)
    assert built == ["dim_listings_cleansed", "fct_reviews", "mart_fullmoon_reviews"]
