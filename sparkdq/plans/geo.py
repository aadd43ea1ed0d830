"""Address reconciliation jobs over the shop customers and the country and place
lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdq.functions.text import extract_city as city_of
from sparkdq.operators import geo
from sparkdq.session import new_run_folder
from sparkdq.sources.sinks import publish
from sparkdq.sources.tables import Sources

MISMATCH_TABLE = "customer_address_country_mismatches"


def extract_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """The city named in each customer address (NYC and LA expanded)."""
    customers = Sources(spark, base_dir).shop_customers
    return customers.select("customer_id", "address",
                            city_of("address").alias("extracted_city"))


def normalize_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Free-text customer countries as lower-case ISO alpha-2 codes."""
    src = Sources(spark, base_dir)
    return geo.normalize_country(src.shop_customers.select("customer_id", "country"),
                                 "country", src.country_codes)


def city_country_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose address city lies in another country, or in no known city."""
    src = Sources(spark, base_dir)
    return geo.city_country_mismatches(src.shop_customers, src.places)


def address_country_mismatches(spark: SparkSession, base_dir: str,
                               warehouse: str | None = None) -> DataFrame:
    """Resolve addresses through the gazetteer and replace the mismatch table."""
    src = Sources(spark, base_dir)
    folder = warehouse or new_run_folder(spark, MISMATCH_TABLE)
    mismatches = geo.address_country_mismatches(src.shop_customers, src.places,
                                                src.country_codes)
    return publish(mismatches, f"{folder}/{MISMATCH_TABLE}")


def address_country_check(spark: SparkSession, base_dir: str,
                          warehouse: str | None = None) -> DataFrame:
    """Stored address-country mismatches of customers that still exist."""
    stored = address_country_mismatches(spark, base_dir, warehouse)
    customers = Sources(spark, base_dir).shop_customers
    return geo.check_address_country(stored, customers.select(
        F.col("customer_id")))


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the same tables (views named after them) that state what the
# jobs above return; the tests compare each job with its statement.

_CITY_SQL = ("CASE WHEN {f} = 'NYC' THEN 'New York' WHEN {f} = 'LA' THEN 'Los Angeles' "
             "ELSE {f} END")
_FIELD_SQL = "NULLIF(trim(split_part({a}, ',', 2)), '')"


def _city_sql(address: str) -> str:
    return _CITY_SQL.format(f=_FIELD_SQL.format(a=address))


EXTRACT_CITY_SQL = f"""
SELECT customer_id, address, {_city_sql('address')} AS extracted_city
FROM shop_customers
"""

_COUNTRY_ALIASES_SQL = """
country_alias AS (
  SELECT alias, code FROM (
    SELECT alias, code, row_number() OVER (PARTITION BY alias ORDER BY r, code) AS rn FROM (
      SELECT lower(name) AS alias, lower(alpha_2) AS code, 1 AS r FROM country_codes
      UNION ALL SELECT lower(alpha_2), lower(alpha_2), 1 FROM country_codes
      UNION ALL SELECT lower(alpha_3), lower(alpha_2), 1 FROM country_codes
      UNION ALL SELECT * FROM (VALUES ('uae', 'ae', 0), ('uk', 'gb', 0), ('hk', 'cn', 0),
                                      ('mo', 'cn', 0)) v(alias, code, r)
    ) WHERE alias IS NOT NULL
  ) WHERE rn = 1
)"""

NORMALIZED_COUNTRY_SQL = f"""
WITH {_COUNTRY_ALIASES_SQL}
SELECT c.customer_id, c.country, a.code AS country_code
FROM shop_customers c LEFT JOIN country_alias a ON lower(trim(c.country)) = a.alias
"""

CITY_COUNTRY_MISMATCHES_SQL = f"""
WITH city_lookup AS (
  SELECT k, country_code FROM (
    SELECT lower(trim(city)) AS k, country_code,
           row_number() OVER (PARTITION BY lower(trim(city)) ORDER BY priority, country_code) AS rn
    FROM places WHERE city IS NOT NULL) WHERE rn = 1
), c AS (
  SELECT customer_id, address, {_city_sql('address')} AS extracted_city, country AS country_actual
  FROM shop_customers
)
SELECT c.customer_id, c.address, c.extracted_city, c.country_actual,
       l.country_code AS country_expected
FROM c LEFT JOIN city_lookup l ON lower(c.extracted_city) = l.k
WHERE NOT coalesce(lower(trim(c.country_actual)) = lower(trim(l.country_code)), false)
"""

_MISMATCHES_BODY_SQL = f"""
WITH {_COUNTRY_ALIASES_SQL},
place_lookup AS (
  SELECT place, country, nom_city, country_code FROM (
    SELECT place, country, coalesce(city, town, village, 'N/A') AS nom_city, country_code,
           row_number() OVER (PARTITION BY place ORDER BY priority, country_code,
             CASE WHEN city IS NOT NULL THEN 0 WHEN town IS NOT NULL THEN 1
                  WHEN village IS NOT NULL THEN 2 ELSE 3 END,
             coalesce(city, town, village, 'N/A'), country) AS rn
    FROM places) WHERE rn = 1
), cust AS (
  SELECT customer_id, country AS customer_country, address AS customer_address,
         a.code AS customer_ccode, lower({_city_sql('address')}) AS city
  FROM shop_customers LEFT JOIN country_alias a ON lower(trim(country)) = a.alias
), mismatches AS (
  SELECT customer_id, customer_country, customer_address, customer_ccode,
         CASE WHEN p.place IS NULL THEN 'Not Found' ELSE p.country END AS nom_country,
         CASE WHEN p.place IS NULL THEN 'Not Found' ELSE p.nom_city END AS nom_city,
         CASE WHEN p.place IS NULL THEN 'Not Found' ELSE p.country_code END AS nom_ccode
  FROM cust LEFT JOIN place_lookup p ON cust.city = p.place
  WHERE customer_ccode IS NULL
     OR customer_ccode <> (CASE WHEN p.place IS NULL THEN 'Not Found' ELSE p.country_code END)
)"""

ADDRESS_COUNTRY_MISMATCHES_SQL = _MISMATCHES_BODY_SQL + """
SELECT * FROM mismatches
"""

ADDRESS_COUNTRY_CHECK_SQL = _MISMATCHES_BODY_SQL + f"""
SELECT DISTINCT customer_id, customer_address, customer_country,
       {_city_sql('customer_address')} AS extracted_city,
       customer_ccode, nom_country, nom_city, nom_ccode
FROM mismatches
WHERE customer_id IN (SELECT customer_id FROM shop_customers)
"""
