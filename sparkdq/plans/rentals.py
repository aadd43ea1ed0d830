"""Jobs of the rentals model: dimensions, the review fact, the full-moon mart and the
model-level checks on them.

Build order (as a nightly run performs it): dim_listings_cleansed, dim_hosts_cleansed,
dim_listings_w_hosts, fct_reviews (incremental), mart_fullmoon_reviews.
"""

from __future__ import annotations

import datetime as _dt

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdq.operators import checks, incremental, modeling
from sparkdq.plans import DEFAULT_AS_OF
from sparkdq.session import ensure_utc, new_run_folder
from sparkdq.sources.sinks import (ContractError, append_table, audit_log, enforce_contract,
                                   publish, read_if_exists)
from sparkdq.sources.tables import read_table

# Accepted room types of a listing.
ROOM_TYPES = ("Entire home/apt", "Private room", "Shared room", "Hotel room")


def _folder(spark: SparkSession, warehouse: str | None, label: str) -> str:
    return warehouse or new_run_folder(spark, label)


# ------------------------------------------------------------------ dimensions

def cleansed_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged and cleansed listings (lazy, not stored)."""
    return modeling.cleanse_listings(modeling.stage_listings(
        read_table(spark, base_dir, "raw_listings")))


def host_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged hosts under the declared host contract (lazy, not stored)."""
    hosts = modeling.cleanse_hosts(modeling.stage_hosts(read_table(spark, base_dir, "raw_hosts")))
    return enforce_contract(hosts, modeling.HOST_CONTRACT)


def joined_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleansed listings left-joined to their hosts (lazy, not stored)."""
    hosts = modeling.stage_hosts(read_table(spark, base_dir, "raw_hosts"))
    return modeling.listings_with_hosts(cleansed_listings(spark, base_dir), hosts)


def stage_and_cleanse_listings(spark: SparkSession, base_dir: str,
                               warehouse: str | None = None) -> DataFrame:
    """Write the cleansed listing dimension (``dim_listings_cleansed``) and return it."""
    folder = _folder(spark, warehouse, "dim_listings_cleansed")
    return publish(cleansed_listings(spark, base_dir), f"{folder}/dim_listings_cleansed")


def host_dimension_with_contract(spark: SparkSession, base_dir: str,
                                 warehouse: str | None = None) -> DataFrame:
    """Write the host dimension after checking its column contract; fail without
    writing if the produced schema differs from the declaration."""
    folder = _folder(spark, warehouse, "dim_hosts_cleansed")
    return publish(host_dimension(spark, base_dir), f"{folder}/dim_hosts_cleansed")


def publish_listings_with_hosts(listings: DataFrame, hosts: DataFrame, path: str) -> DataFrame:
    """Join cleansed listings to hosts, write the result to ``path`` and check that the
    join did not fan out (the stored row count equals the listing count)."""
    stored = publish(modeling.listings_with_hosts(listings, hosts), path)
    fanout = checks.check_equal_row_count(stored, listings).take(1)
    if fanout:
        raise ValueError(f"listing-host join changed the row count: {fanout[0].asDict()}")
    return stored


def listings_with_hosts(spark: SparkSession, base_dir: str,
                        warehouse: str | None = None) -> DataFrame:
    """Write ``dim_listings_w_hosts`` after checking that the join did not fan out."""
    folder = _folder(spark, warehouse, "dim_listings_w_hosts")
    hosts = modeling.stage_hosts(read_table(spark, base_dir, "raw_hosts"))
    return publish_listings_with_hosts(cleansed_listings(spark, base_dir), hosts,
                                       f"{folder}/dim_listings_w_hosts")


# ----------------------------------------------------------------- review fact

def review_fact_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review fact rows built from the raw reviews (lazy)."""
    return modeling.review_fact(modeling.stage_reviews(read_table(spark, base_dir, "raw_reviews")))


def load_review_fact(spark: SparkSession, source: DataFrame, target_path: str) -> DataFrame:
    """One incremental run of the review fact into ``target_path``.

    A missing or empty target is a first run.  Later runs append only rows strictly
    newer than the target's latest ``review_date``; a rerun after a stop therefore adds
    nothing twice.  A source whose schema drifted from the target's fails the run.
    """
    target = read_if_exists(spark, target_path)
    if target is not None:
        incremental.align_schema(target, source, "fail")
    new_rows = incremental.incremental_append(target, source, "review_date")
    return append_table(new_rows, target_path)


def review_fact_incremental_load(spark: SparkSession, base_dir: str,
                                 warehouse: str | None = None) -> DataFrame:
    """Build ``fct_reviews`` with a first run over all reviews and a second incremental
    run over the same table (which adds nothing); return the fact."""
    folder = _folder(spark, warehouse, "fct_reviews")
    target = f"{folder}/fct_reviews"
    source = review_fact_source(spark, base_dir)
    load_review_fact(spark, source, target)
    return load_review_fact(spark, source, target)


def full_moon_mart(spark: SparkSession, base_dir: str, facts: DataFrame | None = None) -> DataFrame:
    """Reviews flagged as written the day after a full moon or not (lazy)."""
    facts = facts if facts is not None else review_fact_source(spark, base_dir)
    return modeling.flag_calendar_event(facts, read_table(spark, base_dir, "full_moons"))


def full_moon_review_mart(spark: SparkSession, base_dir: str,
                          warehouse: str | None = None) -> DataFrame:
    """Write ``mart_fullmoon_reviews`` and return it."""
    folder = _folder(spark, warehouse, "mart_fullmoon_reviews")
    return publish(full_moon_mart(spark, base_dir), f"{folder}/mart_fullmoon_reviews")


def full_moon_sentiment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews per (full-moon flag, sentiment): do guests write differently after a full
    moon?"""
    return modeling.sentiment_by_event(full_moon_mart(spark, base_dir))


def review_sentiment_by_listing_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review counts and sentiment mix per listing and month, for the rentals dashboard."""
    return modeling.sentiment_by_listing_month(review_fact_source(spark, base_dir))


def review_sentiment_by_superhost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review sentiment mix by host superhost flag: do superhosts get kinder reviews?"""
    listings = modeling.stage_listings(read_table(spark, base_dir, "raw_listings"))
    hosts = modeling.stage_hosts(read_table(spark, base_dir, "raw_hosts"))
    return modeling.sentiment_by_superhost(review_fact_source(spark, base_dir), listings, hosts)


def host_scorecard(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the ``host_scorecard`` table of the listings and hosts dashboard and return it."""
    hosts = modeling.stage_hosts(read_table(spark, base_dir, "raw_hosts"))
    scores = modeling.host_scorecard(hosts, cleansed_listings(spark, base_dir),
                                     review_fact_source(spark, base_dir))
    return publish(scores, f"{_folder(spark, warehouse, 'host_scorecard')}/host_scorecard")


# ----------------------------------------------------------------- nightly build

MODEL_ORDER = ("dim_listings_cleansed", "dim_hosts_cleansed", "dim_listings_w_hosts",
               "fct_reviews", "mart_fullmoon_reviews")

MODEL_DEPENDENCIES = {
    "dim_listings_cleansed": (),
    "dim_hosts_cleansed": (),
    "dim_listings_w_hosts": ("dim_listings_cleansed", "dim_hosts_cleansed"),
    "fct_reviews": (),
    "mart_fullmoon_reviews": ("fct_reviews",),
}


def build_rentals_models(spark: SparkSession, base_dir: str, folder: str) -> list[str]:
    """Build the five rentals models in dependency order; return the names built.

    A model whose dependency failed is skipped, and so are its dependants.
    """
    builders = {
        "dim_listings_cleansed": lambda: stage_and_cleanse_listings(spark, base_dir, folder),
        "dim_hosts_cleansed": lambda: host_dimension_with_contract(spark, base_dir, folder),
        "dim_listings_w_hosts": lambda: publish_listings_with_hosts(
            spark.read.parquet(f"{folder}/dim_listings_cleansed"),
            spark.read.parquet(f"{folder}/dim_hosts_cleansed"),
            f"{folder}/dim_listings_w_hosts"),
        "fct_reviews": lambda: load_review_fact(spark, review_fact_source(spark, base_dir),
                                                f"{folder}/fct_reviews"),
        "mart_fullmoon_reviews": lambda: publish(
            full_moon_mart(spark, base_dir, spark.read.parquet(f"{folder}/fct_reviews")),
            f"{folder}/mart_fullmoon_reviews"),
    }
    built: list[str] = []
    failed: set[str] = set()
    for model in MODEL_ORDER:
        if any(dep in failed or dep not in built for dep in MODEL_DEPENDENCIES[model]):
            failed.add(model)
            continue
        try:
            builders[model]()
            built.append(model)
        except (ContractError, ValueError, PySparkException, Py4JError) as exc:
            # A failed model is reported and its dependants are skipped; the run goes on
            # with the models that do not depend on it.
            failed.add(model)
            print(f"model {model} failed: {exc}")
    return built


def nightly_model_build_audit(spark: SparkSession, base_dir: str,
                              warehouse: str | None = None,
                              as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Nightly build of the rentals models; returns the audit rows this run appended."""
    ensure_utc(spark)
    folder = _folder(spark, warehouse, "nightly_build")
    built = build_rentals_models(spark, base_dir, folder)
    return audit_log(spark, built, as_of, f"{folder}/audit_log")


# ------------------------------------------------------------- model-level checks

def reviews_before_listing_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """``listing_id`` once per review written before its listing was created."""
    listings = modeling.stage_listings(read_table(spark, base_dir, "raw_listings"))
    return checks.check_event_after_creation(listings, review_fact_source(spark, base_dir))


def minimum_nights_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleansed listings whose minimum nights is below one."""
    return checks.check_minimum_nights(cleansed_listings(spark, base_dir)).select(
        "listing_id", "minimum_nights")


def minimum_listing_count_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row when the cleansed listings hold fewer than 1000 rows."""
    return checks.check_min_row_count(cleansed_listings(spark, base_dir), 1000).withColumn(
        "severity", F.lit("error"))


def room_type_distinct_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row when raw listings do not use exactly four distinct room types."""
    return checks.check_distinct_count(read_table(spark, base_dir, "raw_listings"),
                                       "room_type", len(ROOM_TYPES))


def join_row_count_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row when the listing-host join's row count differs from the listing count."""
    return checks.check_equal_row_count(joined_listings(spark, base_dir),
                                        cleansed_listings(spark, base_dir))


def price_column_type_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row when ``price`` of the joined listings is not numeric."""
    return checks.check_column_type(joined_listings(spark, base_dir), "price", "numeric")


def price_quantile_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row when the 0.99 quantile of cleansed prices lies outside [50, 500]."""
    return checks.check_quantile_between(joined_listings(spark, base_dir), "price", 0.99,
                                         50, 500, "price_quantile")


def max_price_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warning row when the highest cleansed price exceeds 5000."""
    return checks.check_max_between(joined_listings(spark, base_dir), "price", None, 5000,
                                    "max_price").withColumn("severity", F.lit("warn"))


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the same tables (views named after them) that state what the
# jobs above return; the tests compare each job with its statement.

CLEANSED_LISTINGS_SQL = r"""
SELECT id AS listing_id, name AS listing_name, room_type,
       CASE WHEN minimum_nights = 0 THEN 1 ELSE minimum_nights END AS minimum_nights, host_id,
       CASE WHEN regexp_full_match(trim(replace(price, '$', '')), '-?[0-9]+(\.[0-9]{0,2})?')
            THEN TRY_CAST(trim(replace(price, '$', '')) AS DECIMAL(10, 2)) END AS price,
       created_at, updated_at
FROM raw_listings
"""

HOST_DIMENSION_SQL = """
SELECT id AS host_id, name AS host_name, is_superhost, created_at, updated_at FROM raw_hosts
"""

LISTINGS_WITH_HOSTS_SQL = f"""
SELECT l.listing_id, l.listing_name, l.room_type, l.minimum_nights, l.price, l.host_id,
       h.name AS host_name, h.is_superhost AS host_is_superhost, l.created_at,
       CASE WHEN l.updated_at IS NOT NULL AND h.updated_at IS NOT NULL
            THEN greatest(l.updated_at, h.updated_at) END AS updated_at
FROM ({CLEANSED_LISTINGS_SQL}) l LEFT JOIN raw_hosts h ON l.host_id = h.id
"""

FULL_MOON_SENTIMENT_COUNTS_SQL = """
SELECT is_full_moon, sentiment AS review_sentiment, count(*) AS reviews FROM (
  SELECT sentiment,
         CASE WHEN CAST(date AS DATE) IN (SELECT full_moon_date + 1 FROM full_moons)
              THEN 'full moon' ELSE 'not full moon' END AS is_full_moon
  FROM raw_reviews WHERE comments IS NOT NULL)
GROUP BY is_full_moon, sentiment
"""

REVIEWS_BEFORE_LISTING_CHECK_SQL = """
SELECT r.listing_id FROM raw_reviews r JOIN raw_listings l ON r.listing_id = l.id
WHERE r.comments IS NOT NULL AND r.date < l.created_at
"""

MINIMUM_NIGHTS_CHECK_SQL = f"""
SELECT listing_id, minimum_nights FROM ({CLEANSED_LISTINGS_SQL}) WHERE minimum_nights < 1
"""

MINIMUM_LISTING_COUNT_CHECK_SQL = """
SELECT cnt, 'error' AS severity FROM (SELECT count(*) AS cnt FROM raw_listings) WHERE cnt < 1000
"""

ROOM_TYPE_DISTINCT_COUNT_SQL = """
SELECT distinct_count FROM (SELECT count(DISTINCT room_type) AS distinct_count FROM raw_listings)
WHERE distinct_count <> 4
"""

JOIN_ROW_COUNT_CHECK_SQL = """
SELECT joined_count, listing_count FROM (
  SELECT (SELECT count(*) FROM raw_listings l LEFT JOIN raw_hosts h ON l.host_id = h.id)
           AS joined_count,
         (SELECT count(*) FROM raw_listings) AS listing_count)
WHERE joined_count <> listing_count
"""

PRICE_QUANTILE_CHECK_SQL = f"""
SELECT q FROM (SELECT quantile_cont(price::DOUBLE, 0.99) AS q FROM ({CLEANSED_LISTINGS_SQL})
               WHERE price IS NOT NULL)
WHERE q < 50 OR q > 500
"""

MAX_PRICE_CHECK_SQL = f"""
SELECT m, 'warn' AS severity FROM (SELECT max(price) AS m FROM ({CLEANSED_LISTINGS_SQL}))
WHERE m > 5000
"""

_FIELD_KEY_SQL = "CASE WHEN {c} IS NULL THEN 'N' ELSE 'V' || length(CAST({c} AS VARCHAR)) || ':' || CAST({c} AS VARCHAR) END"

REVIEW_ID_SQL = "md5(" + " || '|' || ".join(
    _FIELD_KEY_SQL.format(c=c) for c in ("listing_id", "date", "reviewer_name", "comments")) + ")"

REVIEW_FACT_SQL = f"""
SELECT {REVIEW_ID_SQL} AS review_id, listing_id, date AS review_date, reviewer_name,
       comments AS review_text, sentiment AS review_sentiment
FROM raw_reviews WHERE comments IS NOT NULL
"""

FULL_MOON_REVIEW_MART_SQL = f"""
SELECT *, CASE WHEN CAST(review_date AS DATE) IN (SELECT full_moon_date + 1 FROM full_moons)
               THEN 'full moon' ELSE 'not full moon' END AS is_full_moon
FROM ({REVIEW_FACT_SQL})
"""

REVIEW_SENTIMENT_BY_LISTING_MONTH_SQL = """
SELECT listing_id, CAST(date_trunc('month', date) AS DATE) AS review_month, count(*),
       count(*) FILTER (WHERE sentiment = 'positive'),
       count(*) FILTER (WHERE sentiment = 'neutral'),
       count(*) FILTER (WHERE sentiment = 'negative'),
       count(*) FILTER (WHERE sentiment IS NULL
                        OR sentiment NOT IN ('positive', 'neutral', 'negative'))
FROM raw_reviews WHERE comments IS NOT NULL
GROUP BY listing_id, review_month
"""

REVIEW_SENTIMENT_BY_SUPERHOST_SQL = """
WITH c AS (
  SELECT h.is_superhost AS host_is_superhost, r.sentiment AS review_sentiment, count(*) AS reviews
  FROM raw_reviews r LEFT JOIN raw_listings l ON r.listing_id = l.id
  LEFT JOIN raw_hosts h ON l.host_id = h.id
  WHERE r.comments IS NOT NULL
  GROUP BY h.is_superhost, r.sentiment)
SELECT host_is_superhost, review_sentiment, reviews,
       round(100 * CAST(reviews AS DECIMAL(38, 0))
             / sum(reviews) OVER (PARTITION BY host_is_superhost), 2)
FROM c
"""

HOST_SCORECARD_SQL = f"""
WITH r AS (
  SELECT listing_id, count(*) AS n, count(*) FILTER (sentiment = 'positive') AS p, max(date) AS d
  FROM raw_reviews WHERE comments IS NOT NULL GROUP BY listing_id
), h AS (
  SELECT host_id, count(*) AS listings, avg(price::DOUBLE) AS price, sum(n) AS n, sum(p) AS p, max(d) AS d
  FROM ({CLEANSED_LISTINGS_SQL}) l LEFT JOIN r USING (listing_id) GROUP BY host_id)
SELECT id, name, is_superhost, coalesce(listings, 0)::BIGINT, price, coalesce(n, 0)::BIGINT,
       100 * p / n, d
FROM raw_hosts LEFT JOIN h ON id = host_id
"""
