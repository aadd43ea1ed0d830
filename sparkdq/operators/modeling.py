"""Staging, cleansing, joins and marts of the short-stay rentals model.

Each function maps DataFrames to a DataFrame and stays lazy.  Column names follow the
dimensional model: staging renames raw columns, cleansing fixes known defects, the
wide listing table joins hosts, and the review fact carries a stable ``review_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkdq.functions.stats import percent
from sparkdq.functions.text import CITY_ALIASES, extract_city, parse_price, stable_key

# Declared column contract of the host dimension.
HOST_CONTRACT = T.StructType([
    T.StructField("host_id", T.LongType(), True),
    T.StructField("host_name", T.StringType(), True),
    T.StructField("is_superhost", T.StringType(), True),
    T.StructField("created_at", T.TimestampNTZType(), True),
    T.StructField("updated_at", T.TimestampNTZType(), True),
])

REVIEW_KEY_COLUMNS = ("listing_id", "review_date", "reviewer_name", "review_text")


def stage_listings(raw: DataFrame) -> DataFrame:
    """Rename ``id``, ``name`` and ``price`` to the staging names; keep the rest."""
    return raw.select(
        F.col("id").alias("listing_id"), F.col("name").alias("listing_name"),
        "listing_url", "room_type", "minimum_nights", "host_id",
        F.col("price").alias("price_str"), "created_at", "updated_at")


def stage_hosts(raw: DataFrame) -> DataFrame:
    """Rename ``id`` to ``host_id`` and ``name`` to ``host_name``."""
    return raw.select(F.col("id").alias("host_id"), F.col("name").alias("host_name"),
                      "is_superhost", "created_at", "updated_at")


def stage_reviews(raw: DataFrame) -> DataFrame:
    """Rename ``date``, ``comments`` and ``sentiment`` to the review fact's names."""
    return raw.select("listing_id", F.col("date").alias("review_date"), "reviewer_name",
                      F.col("comments").alias("review_text"),
                      F.col("sentiment").alias("review_sentiment"))


def cleanse_listings(staged: DataFrame, strict_prices: bool = False) -> DataFrame:
    """Cleansed listing dimension.

    ``minimum_nights`` 0 becomes 1 (negatives and NULL stay); ``price`` is the price text
    parsed to DECIMAL(10,2), NULL when malformed (or an error with ``strict_prices``);
    ``listing_url`` is dropped.
    """
    nights = F.col("minimum_nights")
    return staged.select(
        "listing_id", "listing_name", "room_type",
        F.when(nights == 0, F.lit(1)).otherwise(nights).cast("int").alias("minimum_nights"),
        "host_id", parse_price(F.col("price_str"), strict_prices).alias("price"),
        "created_at", "updated_at")


def cleanse_hosts(staged: DataFrame, default_name: str | None = None) -> DataFrame:
    """Host dimension: the five staged columns; NULL names stay NULL unless a default is
    given."""
    name = F.col("host_name")
    if default_name is not None:
        name = F.coalesce(name, F.lit(default_name))
    return staged.select("host_id", name.alias("host_name"), "is_superhost",
                         "created_at", "updated_at")


def listings_with_hosts(listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """Left join cleansed listings to hosts on ``host_id``.

    ``hosts`` carries ``host_id, host_name, is_superhost, updated_at``.  ``updated_at``
    is the later of the two sides only when both are present, else NULL.  The join is a
    plain equi-join; Spark broadcasts the host side when its measured size allows and
    otherwise shuffles both sides on ``host_id``.
    """
    h = hosts.select(F.col("host_id").alias("_hid"), "host_name",
                     F.col("is_superhost").alias("host_is_superhost"),
                     F.col("updated_at").alias("_h_updated"))
    joined = listings.join(h, listings["host_id"] == h["_hid"], "left")
    lu, hu = F.col("updated_at"), F.col("_h_updated")
    return joined.select(
        "listing_id", "listing_name", "room_type", "minimum_nights", "price", "host_id",
        "host_name", "host_is_superhost", "created_at",
        F.when(lu.isNotNull() & hu.isNotNull(), F.greatest(lu, hu)).alias("updated_at"))


def review_fact(staged: DataFrame, key_cols: Sequence[str] = REVIEW_KEY_COLUMNS) -> DataFrame:
    """Review fact: rows with review text (empty text kept), a stable ``review_id`` first.

    No de-duplication: the fact has no natural key and repeated reviews stay repeated.
    """
    return staged.filter(F.col("review_text").isNotNull()).select(
        stable_key(*key_cols).alias("review_id"), "listing_id", "review_date",
        "reviewer_name", "review_text", "review_sentiment")


def flag_calendar_event(facts: DataFrame, calendar: DataFrame, ts_col: str = "review_date",
                        date_col: str = "full_moon_date", offset_days: int = 1,
                        flag_col: str = "is_full_moon", yes: str = "full moon",
                        no: str = "not full moon") -> DataFrame:
    """Flag rows whose calendar date is ``offset_days`` after a calendar date.

    The calendar is reduced to distinct shifted dates, so it can never multiply rows.
    """
    shifted = (calendar.select(F.date_add(F.col(date_col), offset_days).alias("_event_day"))
               .filter(F.col("_event_day").isNotNull()).distinct())
    flagged = facts.join(shifted,
                         F.to_date(F.col(ts_col)) == F.col("_event_day"), "left")
    return flagged.select(
        *[F.col(c) for c in facts.columns],
        F.when(F.col("_event_day").isNotNull(), F.lit(yes)).otherwise(F.lit(no)).alias(flag_col))


def sentiment_by_event(flagged: DataFrame, flag_col: str = "is_full_moon",
                       sentiment_col: str = "review_sentiment") -> DataFrame:
    """Count reviews per (flag, sentiment), ordered by both."""
    return (flagged.groupBy(flag_col, sentiment_col).agg(F.count(F.lit(1)).alias("reviews"))
            .orderBy(flag_col, sentiment_col))


def drop_empty_strings(df: DataFrame) -> DataFrame:
    """Keep rows in which every text column is non-NULL and not ``''`` (no trimming)."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text_cols:
        return df
    cond = None
    for c in text_cols:
        term = F.col(c).isNotNull() & (F.col(c) != F.lit(""))
        cond = term if cond is None else cond & term
    return df.filter(cond)


def keep_positive(df: DataFrame, col: str) -> DataFrame:
    """Keep rows with ``col > 0``; NULL, zero and negative values are dropped."""
    return df.filter(F.col(col) > 0)


def rows_at_max(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """All rows whose ``key`` equals the table's greatest non-NULL ``key``.

    The maximum is a scalar subquery, so the filter runs distributed with no collect.
    Output columns are the requested names de-duplicated and sorted.
    """
    latest = df.select(F.max(key)).scalar()
    return df.filter(F.col(key) == latest).select(*sorted(set(columns)))


def with_city(df: DataFrame, address_col: str = "address",
              aliases: dict[str, str] = CITY_ALIASES,
              out_col: str = "extracted_city") -> DataFrame:
    """Add the city named in the address (second comma field, abbreviations expanded)."""
    return df.withColumn(out_col, extract_city(address_col, aliases))


def sentiment_by_listing_month(facts: DataFrame) -> DataFrame:
    """Reviews per listing and calendar month with the sentiment mix.

    ``positive``, ``neutral`` and ``negative`` count exact labels; anything else
    (NULL, other case, ``mixed``) is ``other_sentiment``.  Grouping combines on the map
    side, so a listing holding a large share of all reviews is reduced before the shuffle.
    """
    sentiment = F.col("review_sentiment")
    return (facts.groupBy("listing_id",
                          F.trunc(F.to_date("review_date"), "month").alias("review_month"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_if(sentiment == "positive").alias("positive"),
                 F.count_if(sentiment == "neutral").alias("neutral"),
                 F.count_if(sentiment == "negative").alias("negative"),
                 F.count_if(~F.coalesce(sentiment.isin("positive", "neutral", "negative"),
                                        F.lit(False))).alias("other_sentiment")))


def sentiment_by_superhost(facts: DataFrame, listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """Reviews per host superhost flag and sentiment, with each sentiment's share of
    the flag's reviews.

    Reviews are first reduced to counts per (listing, sentiment) (map-side combined, so
    a listing holding a large share of all reviews collapses before any shuffle); only
    those counts meet the listings and hosts.  Reviews of unknown listings or hosts fall
    under a NULL flag.
    """
    per_listing = (facts.groupBy("listing_id", "review_sentiment")
                   .agg(F.count(F.lit(1)).alias("_n")))
    lst = listings.select(F.col("listing_id").alias("_lid"), F.col("host_id").alias("_hid"))
    hst = hosts.select(F.col("host_id").alias("_hid2"),
                       F.col("is_superhost").alias("host_is_superhost"))
    joined = (per_listing.join(lst, per_listing["listing_id"] == lst["_lid"], "left")
              .join(hst, F.col("_hid") == F.col("_hid2"), "left"))
    counts = joined.groupBy("host_is_superhost", "review_sentiment").agg(
        F.sum("_n").alias("reviews"))
    # One row per (flag, sentiment) is left, so the per-flag total is a window over a
    # handful of rows rather than a second pass over the reviews.
    total = F.sum("reviews").over(Window.partitionBy("host_is_superhost"))
    return counts.select("host_is_superhost", "review_sentiment", "reviews",
                         percent(F.col("reviews"), total, 2).alias("share_percent"))


def host_scorecard(hosts: DataFrame, listings: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per host: listings, average price, reviews, positive share, latest review.

    Reviews are counted per listing and listings per host before each join, so a listing counts
    once however many reviews it has, and a popular listing is one row when it is joined.
    """
    by_listing = facts.groupBy(F.col("listing_id").alias("_reviewed")).agg(
        F.count(F.lit(1)).alias("reviews"), F.max("review_date").alias("last_review_date"),
        F.count_if(F.col("review_sentiment") == "positive").alias("positive"))
    by_host = (listings.join(by_listing, F.col("listing_id") == F.col("_reviewed"), "left")
               .groupBy(F.col("host_id").alias("_owner")).agg(
                   F.count(F.lit(1)).alias("listings"),
                   F.avg(F.col("price").cast("double")).alias("average_price"),
                   F.sum("reviews").alias("reviews"), F.sum("positive").alias("positive"),
                   F.max("last_review_date").alias("last_review_date")))
    return hosts.join(by_host, F.col("host_id") == F.col("_owner"), "left").select(
        "host_id", "host_name", "is_superhost",
        F.coalesce("listings", F.lit(0)).alias("listings"), "average_price",
        F.coalesce("reviews", F.lit(0)).alias("reviews"),
        (100 * F.col("positive") / F.col("reviews")).alias("positive_percent"), "last_review_date")
