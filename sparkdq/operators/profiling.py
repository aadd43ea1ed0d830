"""Column and table profiles, and the daily revenue anomaly profile.

Every per-column profile reads each table once.  Profiles without distinct counts
(completeness, validity) are one wide aggregate whose single row is reshaped into one
row per column with ``inline(array(struct(...)))``.  Profiles with exact distinct
counts (uniqueness, column statistics) explode each row into narrow ``(column, value)``
pairs and count them with map-side combining, then evaluate every metric once per
distinct value.  Which metrics apply to a column is decided in Python from ``df.schema``
and the column's name, so the plans hold only real work and constants.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkdq.functions.stats import fence_values, percent, quartile_fences
from sparkdq.functions.text import (COMPLETENESS_PLACEHOLDERS, PLACEHOLDERS, name_like,
                                    parse_date_lenient)
from sparkdq.functions.times import ntz_lit
from sparkdq.operators.checks import type_family

Tables = Mapping[str, DataFrame]


def _zero() -> Column:
    return F.lit(0).cast("bigint")

# Column-name patterns (SQL ILIKE) that switch on the name-driven validity metrics.
ID_PATTERN = "%_id"
FINANCIAL_WORDS = ("amount", "price", "cost", "total")
PERCENT_WORDS = ("percent", "rate", "pct")
QUANTITY_WORDS = ("quantity",)

EXTREME_HIGH = 1_000_000
ANCIENT_DATE = _dt.date(1900, 1, 1)

VALIDITY_METRICS = (
    "negative_values", "zero_values", "extreme_high_values", "future_dates",
    "ancient_dates", "weekend_dates", "invalid_id_values", "negative_financial_values",
    "invalid_percentage_values", "invalid_quantity_values", "min_length", "max_length",
    "avg_length", "length_stddev", "looks_like_number", "looks_like_date")


def _ts(value: _dt.datetime) -> Column:
    return ntz_lit(value)


def _reshape(row_df: DataFrame, entries: list[Column]) -> DataFrame:
    """Turn the single aggregate row into one row per struct in ``entries``."""
    return row_df.select(F.inline(F.array(*entries)))


def _unpivot_per_table(tables: Tables, build) -> DataFrame:
    """Union of one reshaped aggregate per table; ``build(name, df)`` returns it."""
    out = None
    for name, df in tables.items():
        part = build(name, df)
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------------- completeness

def profile_completeness(tables: Tables) -> DataFrame:
    """Per column: ``nulls_count``, ``empty_values`` and ``invalid_placeholders``.

    Empty means exactly ``''``; placeholders are compared exactly, case-sensitively and
    untrimmed.  Both are 0 for columns that are not text.
    """
    def build(name: str, df: DataFrame) -> DataFrame:
        aggs, entries = [], []
        for i, f in enumerate(df.schema.fields):
            c = F.col(f.name)
            aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
            if type_family(f.dataType) == "text":
                aggs.append(F.count_if(c == F.lit("")).alias(f"e{i}"))
                aggs.append(F.count_if(c.isin(list(COMPLETENESS_PLACEHOLDERS))).alias(f"p{i}"))
                e, p = F.col(f"e{i}"), F.col(f"p{i}")
            else:
                e, p = _zero(), _zero()
            entries.append(F.struct(F.lit(name).alias("table_name"),
                                    F.lit(f.name).alias("column_name"),
                                    F.col(f"n{i}").alias("nulls_count"),
                                    e.alias("empty_values"), p.alias("invalid_placeholders")))
        return _reshape(df.agg(*aggs), entries)
    return _unpivot_per_table(tables, build)


# --------------------------------------------------------------------- uniqueness

def _sketchable(c: Column, dt: T.DataType) -> Column:
    """A column type the HLL sketch accepts: integers as they are, anything else as text
    behind a fixed prefix (the sketch ignores empty text, which is a real value here)."""
    if isinstance(dt, (T.IntegerType, T.LongType)):
        return c
    if isinstance(dt, (T.ByteType, T.ShortType)):
        return c.cast("int")
    return F.concat(F.lit("v:"), c.cast("string"))


def profile_uniqueness(tables: Tables, approximate: bool = False,
                       lg_config_k: int = 14) -> DataFrame:
    """Per column: ``total_records``, ``unique_records`` (distinct non-NULL values) and
    ``duplicates`` (non-NULL values minus distinct ones).

    Exact counts read the table once and count ``(column, value)`` pairs with map-side
    combining (see ``profile_column_stats``).  With ``approximate=True`` a DataSketches
    HLL sketch per column replaces them: nothing is shuffled but the sketches, the sketch is an object buffer of ``2**lg_config_k`` registers, and the
    relative standard error is about ``1.04 / sqrt(2**lg_config_k)`` (0.8 % at 14); small
    cardinalities are counted exactly.
    """
    if not approximate:
        return _unpivot_per_table(tables, _exact_uniqueness)

    def build(name: str, df: DataFrame) -> DataFrame:
        aggs, entries = [F.count(F.lit(1)).alias("_total")], []
        for i, f in enumerate(df.schema.fields):
            c = F.col(f.name)
            distinct = (F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(c, f.dataType),
                                                               lg_config_k))
                        if approximate else F.count_distinct(c))
            aggs += [F.count(c).alias(f"nn{i}"), distinct.alias(f"d{i}")]
            nn = F.col(f"nn{i}")
            uniq = F.least(F.col(f"d{i}"), nn) if approximate else F.col(f"d{i}")
            if approximate:
                entries.append(F.struct(
                    F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                    F.col("_total").alias("total_records"), nn.alias("non_null_records"),
                    uniq.alias("approx_unique"), (nn - uniq).alias("approx_duplicates")))
            else:
                entries.append(F.struct(
                    F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                    F.col("_total").alias("total_records"), uniq.alias("unique_records"),
                    (nn - uniq).alias("duplicates")))
        return _reshape(df.agg(*aggs), entries)
    return _unpivot_per_table(tables, build)


# ----------------------------------------------------------------------- validity

def _validity_exprs(f: T.StructField, as_of: _dt.datetime) -> dict[str, Column]:
    """The aggregate expressions of the validity metrics that apply to one column."""
    c, fam = F.col(f.name), type_family(f.dataType)
    as_of_date = F.lit(as_of.date())
    out: dict[str, Column] = {}
    if fam == "numeric":
        out["negative_values"] = F.count_if(c < 0)
        out["zero_values"] = F.count_if(c == 0)
        out["extreme_high_values"] = F.count_if(c > EXTREME_HIGH)
        if name_like(f.name, ID_PATTERN):
            out["invalid_id_values"] = F.count_if(c <= 0)
        low = f.name.lower()
        if any(w in low for w in FINANCIAL_WORDS):
            out["negative_financial_values"] = F.count_if(c < 0)
        if any(w in low for w in PERCENT_WORDS):
            out["invalid_percentage_values"] = F.count_if((c < 0) | (c > 100))
        if any(w in low for w in QUANTITY_WORDS):
            out["invalid_quantity_values"] = F.count_if(c <= 0)
    elif fam in ("date", "timestamp"):
        if fam == "date":
            out["future_dates"] = F.count_if(c > as_of_date)
            out["ancient_dates"] = F.count_if(c < F.lit(ANCIENT_DATE))
        else:
            out["future_dates"] = F.count_if(c > as_of_date.cast(T.TimestampNTZType()))
            out["ancient_dates"] = F.count_if(
                c < ntz_lit(ANCIENT_DATE))
        out["weekend_dates"] = F.count_if(F.dayofweek(c).isin(1, 7))
    elif fam == "text":
        n = F.length(c)
        out["min_length"] = F.min(n).cast("bigint")
        out["max_length"] = F.max(n).cast("bigint")
        out["avg_length"] = F.round(F.avg(n)).cast("bigint")
        out["length_stddev"] = F.round(F.stddev_samp(n)).cast("bigint")
        out["looks_like_number"] = F.count_if(c.rlike(r"^[0-9]+\z"))
        out["looks_like_date"] = F.count_if(parse_date_lenient(c).isNotNull())
    return out


def _validity_fields(f: T.StructField, i: int, computed: dict[str, Column]) -> list[Column]:
    """Struct fields of the 16 validity metrics; metrics that do not apply are 0."""
    fields = []
    for m in VALIDITY_METRICS:
        if m in computed:
            fields.append(F.col(f"v{i}_{m}").cast("bigint").alias(m))
        else:
            fields.append(_zero().alias(m))
    return fields


def profile_validity(tables: Tables, as_of: _dt.datetime) -> DataFrame:
    """Per column: 16 type- and name-driven validity metrics (0 where they do not apply).

    Length statistics of text columns are rounded half up and NULL without values.
    """
    def build(name: str, df: DataFrame) -> DataFrame:
        aggs, entries = [F.count(F.lit(1)).alias("_rows")], []
        for i, f in enumerate(df.schema.fields):
            computed = _validity_exprs(f, as_of)
            aggs += [e.alias(f"v{i}_{m}") for m, e in computed.items()]
            entries.append(F.struct(F.lit(name).alias("table_name"),
                                    F.lit(f.name).alias("column_name"),
                                    *_validity_fields(f, i, computed)))
        return _reshape(df.agg(*aggs), entries)
    return _unpivot_per_table(tables, build)


# ------------------------------------------------------------------- column stats

COLUMN_STATS_BASE = ("table_name", "column_name", "data_type", "total_rows", "non_null_count",
                     "null_count", "null_percent", "empty_values", "invalid_placeholders",
                     "distinct_count", "cardinality_prcnt", "min_value", "max_value",
                     "profiled_at")


# Count metrics of the column profile (besides the validity metrics): text only.
TEXT_COUNT_METRICS = ("empty_values", "invalid_placeholders", "exact_placeholders")
_EPOCH = _dt.datetime(1970, 1, 1)


def _value_predicates(f: T.StructField, v: Column, as_of: _dt.datetime) -> dict[str, Column]:
    """Predicates of the count metrics of one column, over one (typed) value ``v``."""
    fam = type_family(f.dataType)
    out: dict[str, Column] = {}
    if fam == "numeric":
        out["negative_values"] = v < 0
        out["zero_values"] = v == 0
        out["extreme_high_values"] = v > EXTREME_HIGH
        low = f.name.lower()
        if name_like(f.name, ID_PATTERN):
            out["invalid_id_values"] = v <= 0
        if any(w in low for w in FINANCIAL_WORDS):
            out["negative_financial_values"] = v < 0
        if any(w in low for w in PERCENT_WORDS):
            out["invalid_percentage_values"] = (v < 0) | (v > 100)
        if any(w in low for w in QUANTITY_WORDS):
            out["invalid_quantity_values"] = v <= 0
    elif fam in ("date", "timestamp"):
        as_of_date = F.lit(as_of.date())
        if fam == "date":
            out["future_dates"] = v > as_of_date
            out["ancient_dates"] = v < F.lit(ANCIENT_DATE)
        else:
            out["future_dates"] = v > as_of_date.cast(T.TimestampNTZType())
            out["ancient_dates"] = v < ntz_lit(ANCIENT_DATE)
        out["weekend_dates"] = F.dayofweek(v).isin(1, 7)
    elif fam == "text":
        out["looks_like_number"] = v.rlike(r"^[0-9]+\z")
        out["looks_like_date"] = parse_date_lenient(v).isNotNull()
        out["empty_values"] = v == F.lit("")
        out["invalid_placeholders"] = F.lower(v).isin(list(PLACEHOLDERS))
        out["exact_placeholders"] = v.isin(list(COMPLETENESS_PLACEHOLDERS))
    return out


_EPOCH_DAY = _dt.date(1970, 1, 1)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _epoch_ntz() -> Column:
    return ntz_lit(_EPOCH)


def _long_key(f: T.StructField) -> Column | None:
    """A 64-bit key that keeps equality and order of integral, short decimal, date and
    timestamp values (unscaled decimal, days or microseconds since 1970); else None."""
    c, dt = F.col(f.name), f.dataType
    if isinstance(dt, _INTEGRAL):
        return c.cast("long")
    if isinstance(dt, T.DecimalType) and dt.precision <= 18:
        return (c * F.lit(10 ** dt.scale)).cast("long")
    if isinstance(dt, T.DateType):
        return F.datediff(c, F.lit(_EPOCH_DAY)).cast("long")
    if isinstance(dt, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", _epoch_ntz(), c)
    if isinstance(dt, T.TimestampType):
        return F.unix_micros(c)
    return None


def _text_key(f: T.StructField) -> Column:
    """The value as canonical text, for types without a 64-bit key."""
    c = F.col(f.name)
    if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
        c = c + F.lit(0.0)  # -0.0 and 0.0 are one value
    return c.cast("string")


def _from_long(f: T.StructField, k: Column) -> Column:
    """The value of a column back from its 64-bit key."""
    dt = f.dataType
    if isinstance(dt, _INTEGRAL):
        return k.cast(dt)
    if isinstance(dt, T.DecimalType):
        return (k.cast(f"decimal({dt.precision},0)") / F.lit(10 ** dt.scale)).cast(dt)
    if isinstance(dt, T.DateType):
        return F.date_add(F.lit(_EPOCH_DAY), k.cast("int"))
    if isinstance(dt, T.TimestampNTZType):
        return F.timestamp_add("MICROSECOND", k, _epoch_ntz())
    return F.timestamp_micros(k)


def _value_pairs(df: DataFrame) -> DataFrame:
    """``idx, kl, ks, cnt``: how often each value occurs in each column.

    A value is keyed by a 64-bit number where its type allows (``kl``), else by its
    text (``ks``); numbers and times never pass through text on the hot path.
    """
    structs = []
    for i, f in enumerate(df.schema.fields):
        kl = _long_key(f)
        structs.append(F.struct(
            F.lit(i).alias("idx"),
            (kl if kl is not None else F.lit(None).cast("long")).alias("kl"),
            (F.lit(None).cast("string") if kl is not None else _text_key(f)).alias("ks")))
    pairs = df.select(F.explode(F.array(*structs)).alias("_p")).select("_p.*")
    return pairs.groupBy("idx", "kl", "ks").agg(F.count(F.lit(1)).alias("cnt"))


def _present() -> Column:
    return F.col("kl").isNotNull() | F.col("ks").isNotNull()


def _column_names(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame(
        [(i, f.name) for i, f in enumerate(df.schema.fields)], "idx int, column_name string")


def _exact_uniqueness(name: str, df: DataFrame) -> DataFrame:
    counted = _value_pairs(df)
    cnt, zero = F.col("cnt"), F.lit(0).cast("bigint")
    per_column = counted.groupBy("idx").agg(
        F.sum(cnt).alias("total"), F.sum(F.when(_present(), cnt)).alias("nn"),
        F.count(F.when(_present(), F.lit(1))).alias("uniq"))
    rows = _column_names(df).join(F.broadcast(per_column), "idx", "left")
    uniq, nn = F.coalesce("uniq", zero), F.coalesce("nn", zero)
    return rows.select(
        F.lit(name).alias("table_name"), "column_name",
        F.coalesce("total", zero).alias("total_records"), uniq.alias("unique_records"),
        (nn - uniq).alias("duplicates"))


def _column_stats_one(name: str, df: DataFrame, as_of: _dt.datetime,
                      with_exact_placeholders: bool) -> DataFrame:
    fields = df.schema.fields
    counted = _value_pairs(df)

    idx, kl, ks, cnt = F.col("idx"), F.col("kl"), F.col("ks"), F.col("cnt")
    long_keyed = [_long_key(f) is not None for f in fields]
    typed = [_from_long(f, kl) if long_keyed[i]
             else (ks if isinstance(f.dataType, T.StringType) else ks.cast(f.dataType))
             for i, f in enumerate(fields)]
    preds = [_value_predicates(f, typed[i], as_of) for i, f in enumerate(fields)]

    def by_column(pick) -> Column | None:
        expr = None
        for i, f in enumerate(fields):
            e = pick(i, f)
            if e is None:
                continue
            expr = F.when(idx == i, e) if expr is None else expr.when(idx == i, e)
        return expr

    def weighted(cond: Column | None) -> Column:
        return F.lit(0).cast("bigint") if cond is None else F.coalesce(
            F.sum(F.when(cond, cnt)), F.lit(0).cast("bigint"))

    metrics = [m for m in VALIDITY_METRICS if not m.endswith("_length")
               and m != "length_stddev"] + list(TEXT_COUNT_METRICS)
    ordered = [type_family(f.dataType) in ("numeric", "date", "timestamp") for f in fields]
    # Keys of 64-bit keyed columns sort like their values; other ordered columns (floating
    # point, decimals over 18 digits) get their own exact minimum and maximum.
    sort = by_column(lambda i, f: kl if long_keyed[i] and ordered[i] else None)
    own_range = [i for i in range(len(fields)) if ordered[i] and not long_keyed[i]]
    is_text = by_column(lambda i, f: F.lit(True) if type_family(f.dataType) == "text" else None)
    is_text = F.lit(False) if is_text is None else F.coalesce(is_text, F.lit(False))
    length = F.when(ks.isNotNull() & is_text, F.length(ks))
    big = length.cast("decimal(38,0)")
    aggs = [F.sum(cnt).alias("total_rows"),
            F.coalesce(F.sum(F.when(_present(), cnt)), F.lit(0).cast("bigint")).alias("nn"),
            F.count(F.when(_present(), F.lit(1))).alias("distinct_count"),
            *[weighted(by_column(lambda i, f, m=m: preds[i].get(m))).alias(m) for m in metrics],
            F.min(length).cast("bigint").alias("min_length"),
            F.max(length).cast("bigint").alias("max_length"),
            F.sum(big * cnt).alias("_s1"), F.sum(big * big * cnt).alias("_s2"),
            F.sum(F.when(length.isNotNull(), cnt)).alias("_n")]
    if sort is not None:
        aggs += [F.min(sort).alias("_min"), F.max(sort).alias("_max")]
    for i in own_range:
        value = F.when(idx == i, typed[i])
        aggs += [F.min(value).alias(f"_min{i}"), F.max(value).alias(f"_max{i}")]
    per_column = counted.groupBy("idx").agg(*aggs)

    def render(bound: str) -> Column:
        """The least or greatest value as text, rebuilt once per column from its key."""
        def pick(i: int, f: T.StructField) -> Column | None:
            if not ordered[i]:
                return None
            if long_keyed[i]:
                return _from_long(f, F.col(bound)).cast("string")
            return F.col(f"{bound}{i}").cast("string")
        expr = by_column(pick)
        return F.lit(None).cast("string") if expr is None else expr

    meta = df.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString().lower(), type_family(f.dataType) == "text")
         for i, f in enumerate(fields)],
        "idx int, column_name string, data_type string, is_text boolean")
    rows = meta.join(F.broadcast(per_column), "idx", "left")
    # Every row yields one pair per column, so each column's total is the table's rows
    # (0 for an empty table, whose columns have no pairs at all).
    total = F.coalesce(F.col("total_rows"), F.lit(0).cast("bigint"))
    nn = F.coalesce(F.col("nn"), F.lit(0).cast("bigint"))
    n_len = F.col("_n").cast("decimal(38,0)")
    var_num = n_len * F.col("_s2") - F.col("_s1") * F.col("_s1")
    stddev = F.sqrt(F.try_divide(var_num.cast("double"), (n_len * (n_len - 1)).cast("double")))
    zero = F.lit(0).cast("bigint")

    def text_only(c: Column) -> Column:
        return F.when(F.col("is_text"), c).otherwise(zero)

    out = [F.lit(name).alias("table_name"), "column_name", "data_type",
           total.alias("total_rows"), nn.alias("non_null_count"),
           (total - nn).alias("null_count"),
           percent(total - nn, total, 2).alias("null_percent"),
           F.coalesce("empty_values", zero).alias("empty_values"),
           F.coalesce("invalid_placeholders", zero).alias("invalid_placeholders"),
           F.coalesce("distinct_count", zero).alias("distinct_count"),
           percent(F.col("distinct_count"), nn, 2).alias("cardinality_prcnt"),
           render("_min").alias("min_value"), render("_max").alias("max_value"),
           _ts(as_of).alias("profiled_at")]
    for m in VALIDITY_METRICS:
        if m == "min_length" or m == "max_length":
            out.append(text_only(F.col(m)).alias(m))
        elif m == "avg_length":
            out.append(text_only(F.round(F.try_divide(F.col("_s1"), n_len), 0).cast("bigint")).alias(m))
        elif m == "length_stddev":
            out.append(text_only(F.round(stddev).cast("bigint")).alias(m))
        else:
            out.append(F.coalesce(F.col(m), zero).alias(m))
    if with_exact_placeholders:
        out.append(F.coalesce("exact_placeholders", zero).alias("exact_placeholders"))
    return rows.select(*out)


def profile_column_stats(tables: Tables, as_of: _dt.datetime,
                         with_exact_placeholders: bool = False) -> DataFrame:
    """Per column, in one scan of each table: the base statistics then the validity
    metrics.

    The table is read once and every row is exploded into narrow ``(column, value)``
    pairs (numbers and times as 64-bit keys, other values as text), which are counted
    with map-side combining: a value repeated in many
    rows travels once per partition.  Every metric is then evaluated once per distinct
    value and weighted by its count, so regexes and date parsing run per value, not per
    row, and exact distinct counts need no row expansion.  ``min_value``/``max_value``
    are the text of the least and greatest value of numeric, date and timestamp columns,
    NULL for text; ``invalid_placeholders`` lower-cases without trimming.  With
    ``with_exact_placeholders`` a last column ``exact_placeholders`` carries the
    completeness profile's case-sensitive placeholder count, so that every column
    profile can be derived from this one result (``derive_profiles``).
    """
    out = None
    for name, df in tables.items():
        part = _column_stats_one(name, df, as_of, with_exact_placeholders)
        out = part if out is None else out.unionByName(part)
    return out


def derive_profiles(stats: DataFrame) -> dict[str, DataFrame]:
    """Completeness, uniqueness, validity, column statistics and table overview, all
    derived from one stored ``profile_column_stats(..., with_exact_placeholders=True)``
    result: the tables are scanned once for the lot."""
    validity = ["table_name", "column_name", *VALIDITY_METRICS]
    last_data = F.max(F.when(F.col("column_name") == "created_at",
                             F.col("max_value").cast(T.TimestampNTZType())))
    return {
        "profile_column_stats": stats.drop("exact_placeholders"),
        "profile_completeness": stats.select(
            "table_name", "column_name", F.col("null_count").alias("nulls_count"),
            "empty_values", F.col("exact_placeholders").alias("invalid_placeholders")),
        "profile_uniqueness": stats.select(
            "table_name", "column_name", F.col("total_rows").alias("total_records"),
            F.col("distinct_count").alias("unique_records"),
            (F.col("non_null_count") - F.col("distinct_count")).alias("duplicates")),
        "profile_validity": stats.select(*validity),
        "profile_table_overview": stats.groupBy("table_name").agg(
            F.max("total_rows").alias("row_count"),
            F.count(F.lit(1)).cast("int").alias("column_count"),
            last_data.alias("last_data_at"), F.max("profiled_at").alias("profiled_at")),
    }


# ---------------------------------------------------------------- table overview

def profile_table_overview(tables: Tables, as_of: _dt.datetime,
                           time_col: str = "created_at") -> DataFrame:
    """Per table: ``row_count``, ``column_count`` (from the schema), ``last_data_at``
    (latest non-NULL ``time_col``) and ``profiled_at``."""
    out = None
    for name, df in tables.items():
        last = F.max(time_col) if time_col in df.columns else F.lit(None)
        part = df.agg(F.count(F.lit(1)).alias("row_count"),
                      last.cast(T.TimestampNTZType()).alias("last_data_at")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"), "last_data_at",
            _ts(as_of).alias("profiled_at"))
        out = part if out is None else out.unionByName(part)
    return out


def profile_summary(overview_history: DataFrame) -> DataFrame:
    """For the latest ``profiled_at`` only: distinct tables, total rows, total columns.

    Always exactly one row (a global aggregate); the latest run is a scalar subquery.
    """
    latest = overview_history.select(F.max("profiled_at")).scalar()
    return (overview_history.filter(F.col("profiled_at") == latest)
            .agg(F.count_distinct("table_name").alias("tables"),
                 F.coalesce(F.sum("row_count"), _zero()).cast("bigint").alias("rows_cnt"),
                 F.coalesce(F.sum("column_count"), _zero()).cast("bigint").alias("column_cnt")))


# ------------------------------------------------------------- value distribution

def value_distribution(tables: Tables, columns: Mapping[str, Sequence[str]],
                       as_of: _dt.datetime) -> DataFrame:
    """How often each value occurs, per profiled column, as a count and a percentage.

    Each table is scanned once for its values: the profiled columns are stacked into
    ``(column_name, value)`` pairs and counted in one aggregate (combined on the map
    side).  NULL is its own group.  The table's row count is a scalar subquery (a
    column-free count), so percentages need no join and no single-task window.
    """
    out = None
    for name, cols in columns.items():
        df = tables[name]
        total = df.select(F.count(F.lit(1))).scalar()
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in cols])).alias("_p")).select("_p.*")
        counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
        part = counts.select(
            F.lit(name).alias("table_name"), "column_name", "value", "row_count",
            percent(F.col("row_count"), total, 2).alias("percent"),
            _ts(as_of).alias("profiled_at"))
        out = part if out is None else out.unionByName(part)
    return out


# --------------------------------------------------------------- pattern analysis

def pattern_analysis(orders: DataFrame, customers: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Always six rows counting known data problems of orders and customers.

    Orphans are found from the number of orders per customer id, so that no id brings more
    than one row to the join (NULL ids match nothing and count as orphans); one aggregate
    counts the other order problems, and the two customer counts share one scan.
    """
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    orphans = per_customer.join(customers, "customer_id", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)))
    triple = ("customer_id", "order_date", "amount")
    o = orders.agg(
        F.count_if(F.col("order_date") > F.to_date("created_at")).alias("date_inconsistency"),
        F.count_if(F.col("amount") <= 0).alias("amount_outliers"),
        (F.count(F.lit(1)) - F.count_distinct(*[F.col(c) for c in triple])).alias("potential_duplicates"))
    o = o.withColumn("orphan_records", orphans.scalar())
    c = customers.agg(
        F.count_if((F.trim("first_name") == "") | (F.trim("last_name") == "")).alias("empty_strings"),
        F.count_if(F.col("email").isNotNull() & ~F.col("email").like("%@%.%")).alias("invalid_email"))
    descriptions = {
        "orphan_records": "Orders whose customer_id matches no customer, NULL included",
        "date_inconsistency": "Orders dated after the day they were created",
        "amount_outliers": "Orders with an amount of zero or less",
        "potential_duplicates": "Orders repeating a customer, date and amount",
        "empty_strings": "Customers with a blank first or last name",
        "invalid_email": "Emails not shaped like name@domain.tld",
    }

    def rows(df: DataFrame, table: str, kinds: list[str]) -> DataFrame:
        return df.select(F.inline(F.array(*[F.struct(
            F.lit(table).alias("table_name"), F.lit(k).alias("pattern_type"),
            F.lit(descriptions[k]).alias("description"),
            F.col(k).cast("bigint").alias("issue_count"),
            _ts(as_of).alias("profiled_at")) for k in kinds])))

    return (rows(o, "shop_orders", ["orphan_records", "date_inconsistency", "amount_outliers",
                                    "potential_duplicates"])
            .unionByName(rows(c, "shop_customers", ["empty_strings", "invalid_email"])))


# ---------------------------------------------------------- daily revenue anomalies

def daily_revenue_anomalies(df: DataFrame, date_col: str = "order_date",
                            amount_col: str = "order_amount",
                            multiplier: float = 1.5) -> DataFrame:
    """Per day: order count, revenue, mean order, negative orders, the IQR fences of
    daily revenue over all days and an anomaly status.

    Days are few (one row per calendar day), so the fences are computed over the daily
    aggregate and attached as scalar subqueries; the status is strict, after the fences
    are rounded to 6 decimals.
    """
    amt = F.col(amount_col)
    daily = df.groupBy(date_col).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(amt).cast("decimal(28,2)").alias("daily_revenue"),
        F.avg(amt.cast("double")).alias("average_daily_order"),
        F.count_if(amt < 0).alias("negative_order_count"))
    lo, hi = fence_values(quartile_fences(daily, "daily_revenue", (), multiplier))
    rev = F.col("daily_revenue").cast("double")
    return daily.select(
        date_col, "order_count", "daily_revenue", "average_daily_order",
        "negative_order_count", lo.alias("lower_fence"), hi.alias("upper_fence")).withColumn(
        "status", F.when(rev < F.col("lower_fence"), F.lit("LOW_ANOMALY"))
        .when(rev > F.col("upper_fence"), F.lit("HIGH_ANOMALY")).otherwise(F.lit("-"))
    ).orderBy(date_col)
