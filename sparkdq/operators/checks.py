"""Data checks: each returns the offending rows; no rows means the check passes.

A row whose predicate is NULL is not a violation (SQL three-valued logic).  Row-level
checks also expose their predicate, so a suite can count many checks on one table in a
single scan (see ``sparkdq.operators.monitoring.check_results``).

Aggregating checks group with Spark's hash aggregate, which combines on the map side, so
a hot key (one listing holds about a tenth of all reviews) is collapsed before the
shuffle.  Row-preserving joins against parents rely on AQE's skew-join split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkdq.functions.stats import (exact_quantiles, fence_values, outside_fences,
                                     quartile_fences)
from sparkdq.functions.text import (PLACEHOLDERS, digits_only, is_one_repeated_digit,
                                    is_placeholder, parse_date_lenient)


@dataclass(frozen=True)
class Check:
    """A declared check: metadata plus a function that builds its violations.

    ``violations`` receives the mapping of table name to DataFrame.  ``predicate``, when
    set, is the row-level failure condition over ``table``: the suite then counts it in
    the table's shared scan instead of running the violations query.  ``value_rule``,
    when set, fails a distinct value of ``column`` given ``(value, row count)``; the
    failures are the number of failing distinct values, and all such checks of a table
    share one pass of value counts.  ``unit`` is
    ``'rows'`` (thresholds compare the failure count) or ``'fraction'`` (failures divided
    by the table's rows); ``warn_if`` and ``error_if`` are thresholds such as ``'!= 0'``
    or ``'> 0.05'``.
    """

    name: str
    table: str
    column: str | None
    dimension: str
    violations: Callable[[dict[str, DataFrame]], DataFrame]
    severity: str = "error"
    description: str = ""
    impact: str | None = None
    predicate: Callable[[], Column] | None = None
    value_rule: Callable[[Column, Column], Column] | None = None
    warn_if: str = "!= 0"
    error_if: str = "!= 0"
    unit: str = "rows"
    tags: tuple[str, ...] = field(default_factory=tuple)


# ---------------------------------------------------------------- generic row checks

def check_positive(df: DataFrame, col: str) -> DataFrame:
    """Whole rows with ``col <= 0``."""
    return df.filter(F.col(col) <= 0)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where the predicate is false (NULL passes)."""
    return df.filter(~predicate)


def check_not_empty_string(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value, trimmed of spaces, is ``''``; NULL is not reported."""
    return df.filter(F.trim(F.col(col)) == F.lit(""))


def check_between(df: DataFrame, value: Column, min_value: Column | None = None,
                  max_value: Column | None = None) -> DataFrame:
    """Rows whose value lies outside inclusive bounds; NULL values pass."""
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | (value < min_value)
    if max_value is not None:
        cond = cond | (value > max_value)
    return df.filter(cond)


def regex_full(col: str | Column, pattern: str) -> Column:
    """Whether the whole text matches ``pattern``; its ``$`` means the end of the text."""
    c = F.col(col) if isinstance(col, str) else col
    if pattern.endswith("$") and not pattern.endswith(r"\$"):
        pattern = pattern[:-1] + r"\z"
    return c.rlike(pattern)


def check_regex(df: DataFrame, col: str, regex: str) -> DataFrame:
    """Rows whose non-NULL value does not match the pattern."""
    return df.filter(F.col(col).isNotNull() & ~regex_full(col, regex))


def check_regex_list(df: DataFrame, col: str, regexes: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL value matches none of the patterns."""
    any_match = None
    for rx in regexes:
        m = regex_full(col, rx)
        any_match = m if any_match is None else any_match | m
    return df.filter(F.col(col).isNotNull() & ~any_match)


def check_not_in_set(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Rows whose value is in a forbidden set (exact comparison)."""
    return df.filter(F.col(col).isin(list(values)))


def check_no_placeholders(df: DataFrame, col: str, extra: Iterable[str] = ()) -> DataFrame:
    """Rows whose trimmed, lower-cased value is a placeholder (or one of ``extra``)."""
    return df.filter(is_placeholder(col, PLACEHOLDERS, trim=True, lower=True, extra=extra))


def check_repeated_digit_phone(df: DataFrame, col: str, min_len: int = 5) -> DataFrame:
    """``raw_phone, digits`` where the digits of the phone are one digit repeated."""
    digits = digits_only(col)
    return (df.filter(F.col(col).isNotNull())
            .select(F.col(col).alias("raw_phone"), digits.alias("digits"))
            .filter(is_one_repeated_digit(F.col("digits"), min_len)))


def check_date_before(df: DataFrame, col: str, compare_col: str) -> DataFrame:
    """Whole rows where ``col`` read as a date (00:00) is at or after ``compare_col``.

    NULLs and text that does not read as a date pass.
    """
    as_date = parse_date_lenient(col)
    return df.filter(as_date.cast(T.TimestampNTZType()) >= F.col(compare_col))


# ------------------------------------------------------------- aggregate row checks

def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-NULL value occurring more than once: ``value, n_records``."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("n_records")).filter(F.col("n_records") > 1))


def check_accepted_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """One row per distinct non-NULL value outside the list, with ``n_records``."""
    return (df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(col).agg(F.count(F.lit(1)).alias("n_records")))


def check_unique_combination(df: DataFrame, cols: Sequence[str],
                             count_col: str = "n_records") -> DataFrame:
    """One row per repeated combination (NULLs group together) with its count."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))
            .filter(F.col(count_col) >= 2))


def check_relationships(child: DataFrame, col: str, parent: DataFrame,
                        field_name: str) -> DataFrame:
    """One row per child row whose non-NULL key matches no parent key.

    Both sides reach the anti join straight from their exchange, so that AQE can split the
    partition of a key that holds a large share of the child rows.
    """
    parents = parent.select(F.col(field_name).alias("_k")).filter(F.col("_k").isNotNull())
    kids = child.filter(F.col(col).isNotNull())
    return kids.join(parents, kids[col] == parents["_k"], "left_anti")


def check_min_row_count(df: DataFrame, n: int) -> DataFrame:
    """One row ``cnt`` when the table has fewer than ``n`` rows (0 included)."""
    return df.agg(F.count(F.lit(1)).alias("cnt")).filter(F.col("cnt") < n)


def check_distinct_count(df: DataFrame, col: str, n: int) -> DataFrame:
    """One row ``distinct_count`` when the number of distinct non-NULL values is not n."""
    return (df.agg(F.count_distinct(F.col(col)).alias("distinct_count"))
            .filter(F.col("distinct_count") != n))


def check_equal_row_count(df: DataFrame, other: DataFrame, names=("joined_count",
                                                                   "listing_count")) -> DataFrame:
    """One row with both counts when they differ; both counts come from one union."""
    a, b = names
    counts = (df.select(F.lit(a).alias("_side")).unionByName(other.select(F.lit(b).alias("_side")))
              .groupBy().agg(F.count_if(F.col("_side") == a).alias(a),
                             F.count_if(F.col("_side") == b).alias(b)))
    return counts.filter(F.col(a) != F.col(b))


NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def type_family(dt: T.DataType) -> str:
    """``numeric``, ``text``, ``date``, ``timestamp``, ``boolean`` or ``other``."""
    if isinstance(dt, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dt, (T.StringType, T.CharType, T.VarcharType)):
        return "text"
    if isinstance(dt, T.DateType):
        return "date"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    return "other"


def check_column_type(df: DataFrame, col: str, family: str = "numeric") -> DataFrame:
    """One row ``column_name, data_type`` when the column's type is outside the family.

    The answer depends only on the schema; it is emitted through a one-row aggregate of
    the table itself so the check stays an ordinary DataFrame of the data it guards.
    """
    dt = df.schema[col].dataType
    ok = type_family(dt) == family
    return (df.agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.lit(not ok))
            .select(F.lit(col).alias("column_name"),
                    F.lit(dt.simpleString().lower()).alias("data_type")))


def check_quantile_between(df: DataFrame, col: str, q: float, min_value: float | None,
                           max_value: float | None, out_col: str = "price_quantile") -> DataFrame:
    """One row with the continuous ``q`` quantile when it lies outside inclusive bounds.

    The quantile is exact, and no task holds all distinct values.
    """
    quant = (exact_quantiles(df.select(F.col(col).cast("double").alias("_v")), "_v", [q])
             .select(F.col("quantiles")[0].alias(out_col)))
    v = F.col(out_col)
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | (v < min_value)
    if max_value is not None:
        cond = cond | (v > max_value)
    return quant.filter(v.isNotNull() & cond)


def check_max_between(df: DataFrame, col: str, min_value=None, max_value=None,
                      out_col: str = "max_price") -> DataFrame:
    """One row with the maximum when it lies outside inclusive bounds; all-NULL passes."""
    mx = df.agg(F.max(col).alias(out_col))
    v = F.col(out_col)
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | (v < min_value)
    if max_value is not None:
        cond = cond | (v > max_value)
    return mx.filter(v.isNotNull() & cond)


# -------------------------------------------------------------------- IQR outliers

def check_iqr_outliers(df: DataFrame, col: str, group_by: Sequence[str] = (),
                       where: Column | None = None, multiplier: float = 1.5,
                       min_n: int | None = 20, with_bounds: bool = False,
                       bound_names=("lower_fence", "upper_fence"),
                       approximate: bool = False) -> DataFrame:
    """Rows whose value lies strictly outside its group's interquartile fences.

    Returns the group columns and ``value`` (plus the fences when ``with_bounds``).
    NULL values and rows failing ``where`` are removed first; groups under ``min_n``
    values are skipped.  NULL group keys never join their fences, so they never fail.
    Without groups the two fences are scalar subqueries, so no join is needed at all.
    ``approximate`` computes the quartiles with quantile sketches, whose memory does not
    grow with the group (for very large groups; fences may move slightly).
    """
    base = df.filter(F.col(col).isNotNull())
    if where is not None:
        base = base.filter(where)
    fences = quartile_fences(base, col, group_by, multiplier, min_n, approximate=approximate)
    lo_name, hi_name = bound_names
    if not group_by:
        lo, hi = fence_values(fences)
        rows = base.select(F.col(col).alias("value"), lo.alias(lo_name), hi.alias(hi_name))
    else:
        rows = base.join(fences.select(*group_by, F.col("lower_fence").alias(lo_name),
                                       F.col("upper_fence").alias(hi_name)), list(group_by))
        rows = rows.select(*group_by, F.col(col).alias("value"), lo_name, hi_name)
    rows = rows.filter(outside_fences("value", lo_name, hi_name))
    return rows if with_bounds else rows.drop(lo_name, hi_name)


def check_iqr_outliers_bounds(df: DataFrame, col: str, group_by: Sequence[str] = (),
                              where: Column | None = None, multiplier: float = 1.5,
                              min_records: int | None = 20) -> DataFrame:
    """As ``check_iqr_outliers``, with each row's ``lower_bound`` and ``upper_bound``."""
    return check_iqr_outliers(df, col, group_by, where, multiplier, min_records,
                              with_bounds=True, bound_names=("lower_bound", "upper_bound"))


# ------------------------------------------------------------------ business rules

def check_amount_outliers(orders: DataFrame, id_col: str = "order_id",
                          amount_col: str = "order_amount",
                          multiplier: float = 1.5) -> DataFrame:
    """``order_id, order_amount, lower_fence, upper_fence`` for amounts outside the global
    interquartile fences (no minimum sample); NULL amounts are ignored."""
    base = orders.filter(F.col(amount_col).isNotNull())
    lo, hi = fence_values(quartile_fences(base, amount_col, (), multiplier))
    v = F.col(amount_col).cast("double")
    return base.filter((v < lo) | (v > hi)).select(
        id_col, amount_col, lo.alias("lower_fence"), hi.alias("upper_fence"))


def check_daily_revenue(daily: DataFrame) -> DataFrame:
    """Days of a daily revenue profile whose status is an anomaly."""
    return daily.filter(F.col("status").isin("LOW_ANOMALY", "HIGH_ANOMALY"))


def check_event_after_creation(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """``listing_id`` once per review dated strictly before its listing's creation.

    An inner equi-join with an inequality residual; AQE splits the hot listing's
    partition when one key dominates.
    """
    lst = listings.select(F.col("listing_id").alias("_lid"), F.col("created_at").alias("_created"))
    return (reviews.join(lst, (reviews["listing_id"] == lst["_lid"])
                         & (reviews["review_date"] < lst["_created"]), "inner")
            .select("listing_id"))


def check_minimum_nights(listings: DataFrame) -> DataFrame:
    """Listings whose ``minimum_nights`` is below 1 (NULL not reported)."""
    return listings.filter(F.col("minimum_nights") < 1)


def check_duplicate_orders(orders: DataFrame,
                           cols: Sequence[str] = ("customer_id", "order_date", "amount",
                                                  "status", "currency")) -> DataFrame:
    """Order groups repeating the same values, with ``duplicate_count``."""
    return check_unique_combination(orders, cols, "duplicate_count")


def check_created_before_first_order(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers created strictly after their earliest order's ``created_at``.

    Orders are reduced to one row per customer before the join.
    """
    first = (orders.filter(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
             .groupBy("customer_id").agg(F.min("created_at").alias("first_order_at")))
    cust = (customers.select("customer_id", F.col("created_at").alias("customer_created_at"))
            .filter(F.col("customer_id").isNotNull() & F.col("customer_created_at").isNotNull())
            .distinct())
    return (cust.join(first, "customer_id")
            .filter(F.col("customer_created_at") > F.col("first_order_at"))
            .select("customer_id", "customer_created_at", "first_order_at"))


# Currency rules: a country that requires one currency, and the countries paying in euro.
COUNTRY_CURRENCY = {"US": "USD", "GB": "GBP"}
EURO_COUNTRIES = ("FR", "ES", "IT", "NL", "BE", "AT", "DE")


def currency_fits_country(currency: Column, country: Column) -> Column:
    """SQL predicate: the pair is allowed (NULL when undecidable, which passes)."""
    allowed = None
    for ctry, cur in COUNTRY_CURRENCY.items():
        term = (country == F.lit(ctry)) & (currency == F.lit(cur))
        allowed = term if allowed is None else allowed | term
    return allowed | ((currency == F.lit("EUR")) & country.isin(list(EURO_COUNTRIES)))


def check_currency_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``order_id, currency, country, customer_id`` where the currency does not fit.

    Orders without a customer are ignored; a repeated customer row repeats the order.
    """
    cust = customers.select(F.col("customer_id").alias("_cid"), "country")
    joined = orders.join(cust, orders["customer_id"] == cust["_cid"], "inner")
    return (joined.filter(~currency_fits_country(F.col("currency"), F.col("country")))
            .select("order_id", "currency", "country", "customer_id"))


def check_phone_country(customers: DataFrame, prefixes: DataFrame, col: str = "phone_number",
                        country_col: str = "country") -> DataFrame:
    """``phone_number, country, expected_prefix`` where the phone misses its country's
    dialling prefix.  ``prefixes`` has ``country_code, phone_prefix``."""
    pre = prefixes.select(F.col("country_code").alias("_cc"),
                          F.col("phone_prefix").alias("expected_prefix"))
    joined = customers.join(pre, customers[country_col] == pre["_cc"], "inner")
    return (joined.filter(F.col(col).isNotNull() & F.col("expected_prefix").isNotNull()
                          & ~F.col(col).startswith(F.col("expected_prefix")))
            .select(F.col(col).alias("phone_number"), F.col(country_col).alias("country"),
                    "expected_prefix"))


# ------------------------------------------------------------ shared-scan counting

def count_row_failures(tables: dict[str, DataFrame],
                       uses: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Failure counts of many row-level predicates, one scan per table.

    ``uses`` holds ``(table_name, column_name, failing_predicate)``.  All predicates of
    a table are counted in one aggregate (``count_if``), which is then reshaped into
    ``table_name, column_name, failures, total_rows``, in the order of ``uses``.
    """
    by_table: dict[str, list[tuple[int, str, Column]]] = {}
    for i, (table, column, pred) in enumerate(uses):
        by_table.setdefault(table, []).append((i, column, pred))
    out = None
    for table, items in by_table.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(pred).alias(f"f{i}") for i, _, pred in items]
        part = tables[table].agg(*aggs).select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("_pos"), F.lit(table).alias("table_name"),
                     F.lit(column).alias("column_name"), F.col(f"f{i}").alias("failures"),
                     F.col("_rows").alias("total_rows"))
            for i, column, _ in items])))
        out = part if out is None else out.unionByName(part)
    return out.orderBy("_pos").drop("_pos")


def count_value_failures(tables: dict[str, DataFrame],
                         uses: Sequence[tuple[str, str, str, Callable[[Column, Column], Column]]]
                         ) -> DataFrame:
    """Failing distinct values of many value-level rules, one scan per table.

    ``uses`` holds ``(table_name, column, check_name, rule)`` where ``rule(value, n)``
    fails a distinct non-NULL value occurring ``n`` times.  Each table's checked columns
    are exploded into ``(column, value)`` pairs and counted once (map-side combined);
    the result has ``check_name, failures``.
    """
    by_table: dict[str, list[tuple[str, str, Callable]]] = {}
    for table, column, name, rule in uses:
        by_table.setdefault(table, []).append((column, name, rule))
    out = None
    for table, items in by_table.items():
        columns = sorted({c for c, _, _ in items})
        df = tables[table]
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
            for c in columns])).alias("_p")).select("_p.*").filter(F.col("value").isNotNull())
        counted = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
        aggs = [F.count_if((F.col("column") == c) & rule(F.col("value"), F.col("n"))).alias(f"f{i}")
                for i, (c, _, rule) in enumerate(items)]
        part = counted.agg(*aggs).select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("check_name"), F.col(f"f{i}").alias("failures"))
            for i, (_, name, _) in enumerate(items)])))
        out = part if out is None else out.unionByName(part)
    return out
