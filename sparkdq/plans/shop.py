"""Check jobs over the shop and rentals sources.

Each job reads the tables it needs with their declared schemas and returns the
offending rows (or one row per declared use with its failure count).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdq.functions.text import CURRENCY_EXTRA_PLACEHOLDERS, is_iso_date_text
from sparkdq.functions.times import ntz_lit
from sparkdq.operators import checks, modeling, profiling
from sparkdq.plans import DEFAULT_AS_OF, catalog
from sparkdq.sources.tables import Sources, read_table


def _status(failures: str = "failures"):
    return F.when(F.col(failures) > 0, F.lit("fail")).otherwise(F.lit("pass"))


# ------------------------------------------------------------ declared-use checks

def not_null_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL count of every column declared never NULL, one scan per table."""
    src = Sources(spark, base_dir)
    tables = {t: src[t] for t, _ in catalog.NOT_NULL_USES}
    uses = [(t, c, F.col(c).isNull()) for t, c in catalog.NOT_NULL_USES]
    return (checks.count_row_failures(tables, uses)
            .select("table_name", "column_name", "failures", _status().alias("status")))


def unique_value_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values occurring more than once in columns declared unique."""
    src = Sources(spark, base_dir)
    out = None
    for table, column in catalog.UNIQUE_USES:
        part = checks.check_unique(src[table], column).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"), "n_records")
        out = part if out is None else out.unionByName(part)
    return out


def accepted_values_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values outside each column's accepted list, with how often they occur."""
    src = Sources(spark, base_dir)
    out = None
    for table, column, values in catalog.ACCEPTED_VALUES:
        part = checks.check_accepted_values(src[table], column, values).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"), "n_records")
        out = part if out is None else out.unionByName(part)
    return out


def relationship_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child rows whose foreign key points at no parent row."""
    src = Sources(spark, base_dir)
    out = None
    for child, ccol, parent, pcol in catalog.RELATIONSHIPS:
        part = checks.check_relationships(src[child], ccol, src[parent], pcol).select(
            F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
            F.col(ccol).cast("bigint").alias("child_value"))
        out = part if out is None else out.unionByName(part)
    return out


def range_checks(spark: SparkSession, base_dir: str,
                 as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Values outside declared inclusive ranges, counted per use in one scan per table."""
    src = Sources(spark, base_dir)
    as_of_date = as_of.date()
    youngest = F.add_months(F.lit(as_of_date), -12 * catalog.MINIMUM_AGE_YEARS)
    bday = F.when(is_iso_date_text("birthday"), F.try_to_date("birthday", "yyyy-MM-dd"))
    uses = [
        ("shop_orders", "order_date", F.col("order_date") > F.lit(as_of_date)),
        ("shop_orders", "amount", F.col("amount") < F.lit(catalog.MIN_ORDER_AMOUNT).cast("decimal(18,2)")),
        ("shop_customers", "created_at",
         F.col("created_at") > ntz_lit(as_of)),
        ("shop_customers", "birthday",
         (bday < F.lit(catalog.OLDEST_BIRTHDAY)) | (bday > youngest)),
    ]
    tables = {"shop_orders": src.shop_orders, "shop_customers": src.shop_customers}
    return (checks.count_row_failures(tables, uses)
            .select("table_name", "column_name", "failures", _status().alias("status")))


def regex_format_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-NULL values not matching their declared text format, counted per use."""
    src = Sources(spark, base_dir)
    tables = {t: src[t] for t, _, _ in catalog.REGEX_FORMATS}
    uses = [(t, c, F.col(c).isNotNull() & ~checks.regex_full(c, rx))
            for t, c, rx in catalog.REGEX_FORMATS]
    return checks.count_row_failures(tables, uses).select("table_name", "column_name", "failures")


def phone_format_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer phones not in international form (a plus and 5 to 15 digits)."""
    return checks.check_regex_list(read_table(spark, base_dir, "shop_customers"),
                                   "phone_number", catalog.PHONE_FORMATS).select(
        "customer_id", "phone_number")


def placed_order_timeliness(spark: SparkSession, base_dir: str,
                            as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Orders still PLACED more than seven days after their order date."""
    cutoff = F.date_sub(F.lit(as_of.date()), catalog.PLACED_MAX_DAYS)
    orders = read_table(spark, base_dir, "shop_orders")
    ok = ~((F.col("status") == F.lit("PLACED")) & (F.col("order_date") < cutoff))
    return checks.check_expression(orders, ok).select("order_id", "status", "order_date")


def empty_email_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose email is empty or only spaces."""
    return checks.check_not_empty_string(read_table(spark, base_dir, "shop_customers"),
                                         "email").select("customer_id", "email")


def birthday_placeholder_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of birthdays holding placeholder text, graded against 2 % and 5 %."""
    customers = read_table(spark, base_dir, "shop_customers")
    counts = checks.count_row_failures(
        {"shop_customers": customers},
        [("shop_customers", "birthday",
          F.col("birthday").isin(list(catalog.BIRTHDAY_PLACEHOLDER_VALUES)))])
    frac = F.try_divide(F.col("failures").cast("double"), F.col("total_rows"))
    return counts.select("failures", "total_rows", frac.alias("failure_fraction")).withColumn(
        "status", F.when(F.col("failure_fraction") > catalog.BIRTHDAY_PLACEHOLDER_ERROR, "fail")
        .when(F.col("failure_fraction") > catalog.BIRTHDAY_PLACEHOLDER_WARN, "warn")
        .otherwise("pass"))


def birthday_before_creation_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose birthday is not before their account creation time."""
    return checks.check_date_before(read_table(spark, base_dir, "shop_customers"),
                                    "birthday", "created_at").select(
        "customer_id", "birthday", "created_at")


def currency_placeholder_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose currency holds a placeholder (``n/a``, ``-``, ``pending``, ...)."""
    return checks.check_no_placeholders(read_table(spark, base_dir, "shop_orders"), "currency",
                                        CURRENCY_EXTRA_PLACEHOLDERS).select("order_id", "currency")


def repeated_digit_phone_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phones made of one digit repeated, such as ``+1111111`` or ``(000) 000-0000``."""
    return checks.check_repeated_digit_phone(read_table(spark, base_dir, "shop_customers"),
                                             "phone_number")


# ----------------------------------------------------------------------- lookups

def phone_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phone prefix lookup: ``country_code`` (alpha-2), ``phone_prefix``,
    ``numeric_code`` from the country lookup read with text types; empty text is NULL."""
    codes = read_table(spark, base_dir, "country_codes")
    return codes.select(*[F.nullif(F.col(c), F.lit("")).alias(alias) for c, alias in
                          (("alpha_2", "country_code"), ("phone_prefix", "phone_prefix"),
                           ("numeric_code", "numeric_code"))])


def seed_lookup_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The country lookup with its declared text types, as the phone prefix lookup."""
    return phone_prefixes(spark, base_dir)


def phone_country_prefix_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose phone does not start with their country's dialling prefix."""
    return checks.check_phone_country(read_table(spark, base_dir, "shop_customers"),
                                      phone_prefixes(spark, base_dir))


# ----------------------------------------------------------------- IQR outliers

def amount_outliers_by_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order amounts outside the 1.5 IQR fences of their currency (groups of 2+)."""
    return checks.check_iqr_outliers(read_table(spark, base_dir, "shop_orders"), "amount",
                                     ["currency"], multiplier=1.5, min_n=2)


def category_amount_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive amounts outside 3 IQR of their category (groups of 100+), with bounds."""
    return checks.check_iqr_outliers_bounds(
        read_table(spark, base_dir, "category_orders"), "order_amount", ["category"],
        where=F.col("order_amount") > 0, multiplier=3.0, min_records=100)


def order_amount_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order amounts outside the global 1.5 IQR fences, with the fences (warning)."""
    return checks.check_amount_outliers(read_table(spark, base_dir, "category_orders"))


def daily_revenue_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue profile of category orders with IQR anomaly status."""
    return profiling.daily_revenue_anomalies(read_table(spark, base_dir, "category_orders"))


def daily_revenue_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days whose revenue is a LOW or HIGH anomaly (warning)."""
    return checks.check_daily_revenue(daily_revenue_anomalies(spark, base_dir))


# ----------------------------------------------------------------- business rules

def duplicate_orders_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order groups repeating customer, date, amount, status and currency."""
    return checks.check_duplicate_orders(read_table(spark, base_dir, "shop_orders"))


def customer_created_before_first_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose account was created after their first order was created."""
    src = Sources(spark, base_dir)
    return checks.check_created_before_first_order(src.shop_customers, src.shop_orders)


def currency_country_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose currency does not fit the customer's country."""
    src = Sources(spark, base_dir)
    return checks.check_currency_country(src.shop_orders, src.shop_customers)


# ----------------------------------------------------------------- table macros

def keep_positive_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with a positive amount."""
    return modeling.keep_positive(read_table(spark, base_dir, "shop_orders"), "amount")


def drop_empty_string_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer rows in which every text column is present and non-empty."""
    return modeling.drop_empty_strings(read_table(spark, base_dir, "shop_customers"))


def rows_at_latest_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders of the latest load, projected to ``amount, order_id, status``."""
    return modeling.rows_at_max(read_table(spark, base_dir, "shop_orders"), "loaded_at",
                                ["status", "amount", "order_id", "status"])


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the same tables (views named after them) that state what the
# jobs above return; the tests compare each job with its statement.

NOT_NULL_CHECKS_SQL = """
SELECT table_name, column_name, failures,
       CASE WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status FROM (
  SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS failures FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'status', count(*) FILTER (WHERE status IS NULL) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'loaded_at', count(*) FILTER (WHERE loaded_at IS NULL) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM shop_orders
  UNION ALL SELECT 'shop_customers', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM shop_customers
  UNION ALL SELECT 'shop_customers', 'email', count(*) FILTER (WHERE email IS NULL) FROM shop_customers
  UNION ALL SELECT 'shop_customers', 'birthday', count(*) FILTER (WHERE birthday IS NULL) FROM shop_customers
  UNION ALL SELECT 'raw_listings', 'id', count(*) FILTER (WHERE id IS NULL) FROM raw_listings
  UNION ALL SELECT 'raw_listings', 'host_id', count(*) FILTER (WHERE host_id IS NULL) FROM raw_listings
  UNION ALL SELECT 'raw_hosts', 'id', count(*) FILTER (WHERE id IS NULL) FROM raw_hosts
  UNION ALL SELECT 'raw_hosts', 'name', count(*) FILTER (WHERE name IS NULL) FROM raw_hosts
  UNION ALL SELECT 'raw_reviews', 'listing_id', count(*) FILTER (WHERE listing_id IS NULL) FROM raw_reviews
)
"""

UNIQUE_VALUE_CHECKS_SQL = """
SELECT 'shop_orders', 'order_id', CAST(order_id AS VARCHAR), count(*) FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'shop_customers', 'customer_id', CAST(customer_id AS VARCHAR), count(*) FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'shop_customers', 'email', email, count(*) FROM shop_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'raw_listings', 'id', CAST(id AS VARCHAR), count(*) FROM raw_listings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'raw_hosts', 'id', CAST(id AS VARCHAR), count(*) FROM raw_hosts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

ACCEPTED_VALUES_CHECKS_SQL = """
SELECT 'raw_listings', 'room_type', room_type, count(*) FROM raw_listings
 WHERE room_type NOT IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room') GROUP BY room_type
UNION ALL SELECT 'raw_hosts', 'is_superhost', is_superhost, count(*) FROM raw_hosts
 WHERE is_superhost NOT IN ('t', 'f') GROUP BY is_superhost
UNION ALL SELECT 'raw_reviews', 'sentiment', sentiment, count(*) FROM raw_reviews
 WHERE sentiment NOT IN ('positive', 'neutral', 'negative') GROUP BY sentiment
UNION ALL SELECT 'shop_orders', 'status', status, count(*) FROM shop_orders
 WHERE status NOT IN ('PLACED', 'SHIPPED', 'CANCELLED', 'DELIVERED', 'REFUNDED') GROUP BY status
UNION ALL SELECT 'shop_orders', 'currency', currency, count(*) FROM shop_orders
 WHERE currency NOT IN ('SEK', 'CAD', 'AUD', 'GBP', 'JPY', 'CHF', 'NOK', 'DKK', 'USD', 'EUR', 'NZD')
 GROUP BY currency
"""

RELATIONSHIP_CHECKS_SQL = """
SELECT 'raw_listings', 'host_id', host_id FROM raw_listings l
 WHERE host_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_hosts h WHERE h.id = l.host_id)
UNION ALL SELECT 'raw_reviews', 'listing_id', listing_id FROM raw_reviews r
 WHERE listing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_listings l WHERE l.id = r.listing_id)
UNION ALL SELECT 'shop_orders', 'customer_id', customer_id FROM shop_orders o
 WHERE customer_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
"""

RANGE_CHECKS_SQL = """
WITH b AS (
  SELECT CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(birthday, '%Y-%m-%d')::DATE END AS d FROM shop_customers
), counts AS (
  SELECT 'shop_orders' AS table_name, 'order_date' AS column_name,
         count(*) FILTER (WHERE order_date > DATE '2026-12-01') AS failures FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'amount', count(*) FILTER (WHERE amount < 0.01) FROM shop_orders
  UNION ALL SELECT 'shop_customers', 'created_at',
         count(*) FILTER (WHERE created_at > TIMESTAMP '2026-12-01 00:00:00') FROM shop_customers
  UNION ALL SELECT 'shop_customers', 'birthday',
         count(*) FILTER (WHERE d < DATE '1910-01-01' OR d > DATE '2008-12-01') FROM b
)
SELECT table_name, column_name, failures, CASE WHEN failures > 0 THEN 'fail' ELSE 'pass' END
FROM counts
"""

REGEX_FORMAT_CHECKS_SQL = """
SELECT 'raw_listings', 'price', count(*) FILTER (WHERE price IS NOT NULL
       AND NOT regexp_full_match(price, '\\$[0-9][0-9.]+')) FROM raw_listings
UNION ALL SELECT 'shop_customers', 'email', count(*) FILTER (WHERE email IS NOT NULL
       AND NOT regexp_full_match(email, '.+@.+[.].+')) FROM shop_customers
UNION ALL SELECT 'shop_customers', 'birthday', count(*) FILTER (WHERE birthday IS NOT NULL
       AND NOT regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) FROM shop_customers
"""

PHONE_FORMAT_CHECK_SQL = """
SELECT customer_id, phone_number FROM shop_customers
WHERE phone_number IS NOT NULL AND NOT regexp_full_match(phone_number, '[+][0-9]{5,15}')
"""

PLACED_ORDER_TIMELINESS_SQL = """
SELECT order_id, status, order_date FROM shop_orders
WHERE status = 'PLACED' AND order_date < DATE '2026-11-24'
"""

EMPTY_EMAIL_CHECK_SQL = """
SELECT customer_id, email FROM shop_customers WHERE trim(email) = ''
"""

BIRTHDAY_PLACEHOLDER_CHECK_SQL = """
SELECT failures, total_rows, failures / total_rows AS failure_fraction,
       CASE WHEN failures / total_rows > 0.05 THEN 'fail'
            WHEN failures / total_rows > 0.02 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT count(*) FILTER (WHERE birthday IN ('', 'N/A', 'n/a', 'NA', 'null', 'NULL', 'None',
                                                  'unknown', 'Unknown', '0000-00-00')) AS failures,
             count(*) AS total_rows FROM shop_customers)
"""

CURRENCY_PLACEHOLDER_CHECK_SQL = """
SELECT order_id, currency FROM shop_orders
WHERE lower(trim(currency)) IN ('n/a', 'unknown', 'tbd', 'none', 'null', 'na', 'not available',
                                '-', '–', '—', '.', '...', 'empty', 'pending', 'xxx')
"""

REPEATED_DIGIT_PHONE_CHECK_SQL = """
SELECT raw_phone, digits FROM (
  SELECT phone_number AS raw_phone, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits
  FROM shop_customers WHERE phone_number IS NOT NULL)
WHERE length(digits) >= 5 AND digits = repeat(substr(digits, 1, 1), length(digits))
"""

SEED_LOOKUP_LOAD_SQL = """
SELECT alpha_2 AS country_code, phone_prefix, numeric_code FROM country_codes
"""

PHONE_COUNTRY_PREFIX_CHECK_SQL = """
SELECT c.phone_number, c.country, p.phone_prefix AS expected_prefix
FROM shop_customers c JOIN country_codes p ON c.country = p.alpha_2
WHERE c.phone_number IS NOT NULL AND p.phone_prefix IS NOT NULL
  AND NOT starts_with(c.phone_number, p.phone_prefix)
"""

AMOUNT_OUTLIERS_BY_CURRENCY_SQL = """
WITH f AS (
  SELECT currency, quantile_cont(amount::DOUBLE, 0.25) AS q1,
         quantile_cont(amount::DOUBLE, 0.75) AS q3
  FROM shop_orders WHERE amount IS NOT NULL GROUP BY currency HAVING count(*) >= 2
), b AS (
  SELECT currency, round(q1 - 1.5 * (q3 - q1), 6) AS lo, round(q3 + 1.5 * (q3 - q1), 6) AS hi
  FROM f)
SELECT o.currency, o.amount FROM shop_orders o JOIN b ON o.currency = b.currency
WHERE o.amount IS NOT NULL AND (o.amount::DOUBLE < b.lo OR o.amount::DOUBLE > b.hi)
"""

CATEGORY_AMOUNT_OUTLIERS_SQL = """
WITH pos AS (SELECT * FROM category_orders WHERE order_amount > 0),
f AS (
  SELECT category, quantile_cont(order_amount::DOUBLE, 0.25) AS q1,
         quantile_cont(order_amount::DOUBLE, 0.75) AS q3
  FROM pos GROUP BY category HAVING count(*) >= 100
), b AS (
  SELECT category, round(q1 - 3 * (q3 - q1), 6) AS lo, round(q3 + 3 * (q3 - q1), 6) AS hi FROM f)
SELECT p.category, p.order_amount, b.lo, b.hi FROM pos p JOIN b ON p.category = b.category
WHERE p.order_amount::DOUBLE < b.lo OR p.order_amount::DOUBLE > b.hi
"""

ORDER_AMOUNT_OUTLIERS_SQL = """
WITH f AS (
  SELECT quantile_cont(order_amount::DOUBLE, 0.25) AS q1,
         quantile_cont(order_amount::DOUBLE, 0.75) AS q3
  FROM category_orders WHERE order_amount IS NOT NULL
), b AS (SELECT round(q1 - 1.5 * (q3 - q1), 6) AS lo, round(q3 + 1.5 * (q3 - q1), 6) AS hi FROM f)
SELECT o.order_id, o.order_amount, b.lo, b.hi FROM category_orders o, b
WHERE o.order_amount::DOUBLE < b.lo OR o.order_amount::DOUBLE > b.hi
"""

DAILY_REVENUE_ANOMALIES_SQL = """
WITH d AS (
  SELECT order_date, count(*) AS order_count, sum(order_amount) AS daily_revenue,
         avg(order_amount::DOUBLE) AS average_daily_order,
         count(*) FILTER (WHERE order_amount < 0) AS negative_order_count
  FROM category_orders GROUP BY order_date
), f AS (
  SELECT quantile_cont(daily_revenue::DOUBLE, 0.25) AS q1,
         quantile_cont(daily_revenue::DOUBLE, 0.75) AS q3 FROM d
), b AS (SELECT round(q1 - 1.5 * (q3 - q1), 6) AS lo, round(q3 + 1.5 * (q3 - q1), 6) AS hi FROM f)
SELECT d.order_date, d.order_count, d.daily_revenue, d.average_daily_order,
       d.negative_order_count, b.lo AS lower_fence, b.hi AS upper_fence,
       CASE WHEN d.daily_revenue::DOUBLE < b.lo THEN 'LOW_ANOMALY'
            WHEN d.daily_revenue::DOUBLE > b.hi THEN 'HIGH_ANOMALY' ELSE '-' END AS status
FROM d, b
"""

DAILY_REVENUE_CHECK_SQL = f"""
SELECT * FROM ({DAILY_REVENUE_ANOMALIES_SQL}) WHERE status IN ('LOW_ANOMALY', 'HIGH_ANOMALY')
"""

DUPLICATE_ORDERS_CHECK_SQL = """
SELECT customer_id, order_date, amount, status, currency, count(*) AS duplicate_count
FROM shop_orders GROUP BY customer_id, order_date, amount, status, currency HAVING count(*) >= 2
"""

CUSTOMER_CREATED_BEFORE_FIRST_ORDER_SQL = """
WITH f AS (SELECT customer_id, min(created_at) AS first_order_at FROM shop_orders
           WHERE customer_id IS NOT NULL GROUP BY customer_id),
c AS (SELECT DISTINCT customer_id, created_at FROM shop_customers)
SELECT c.customer_id, c.created_at, f.first_order_at FROM c JOIN f USING (customer_id)
WHERE c.created_at > f.first_order_at
"""

CURRENCY_COUNTRY_CHECK_SQL = """
SELECT o.order_id, o.currency, c.country, o.customer_id
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE NOT ((c.country = 'US' AND o.currency = 'USD') OR (c.country = 'GB' AND o.currency = 'GBP')
           OR (o.currency = 'EUR' AND c.country IN ('FR', 'ES', 'IT', 'NL', 'BE', 'AT', 'DE')))
"""

KEEP_POSITIVE_AMOUNTS_SQL = "SELECT * FROM shop_orders WHERE amount > 0"

DROP_EMPTY_STRING_ROWS_SQL = """
SELECT * FROM shop_customers
WHERE first_name <> '' AND last_name <> '' AND email <> '' AND phone_number <> ''
  AND birthday <> '' AND address <> '' AND country <> ''
"""

ROWS_AT_LATEST_LOAD_SQL = """
SELECT amount, order_id, status FROM shop_orders
WHERE loaded_at = (SELECT max(loaded_at) FROM shop_orders)
"""

BIRTHDAY_BEFORE_CREATION_CHECK_SQL = """
WITH p AS (
  SELECT customer_id, birthday, created_at, coalesce(
    CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(birthday, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN date_trunc('day', try_strptime(birthday, '%Y-%m-%d %H:%M:%S')) END,
    CASE WHEN regexp_full_match(birthday, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN try_strptime(birthday, '%m/%d/%Y') END,
    CASE WHEN regexp_full_match(birthday, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
         THEN try_strptime(birthday, '%d-%b-%Y') END) AS d
  FROM shop_customers)
SELECT customer_id, birthday, created_at FROM p WHERE d >= created_at
"""
