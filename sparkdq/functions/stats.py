"""Quartile fences.

``quartile_fences`` is the one routine behind every interquartile-range rule (outliers
by group, global outliers, daily revenue anomalies).  Its exact quartiles come from
``exact_quantiles``, which never holds the values of a group in one task.
``approximate=True`` swaps in ``percentile_approx`` alone (Greenwald-Khanna).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fences are rounded before comparing so that a value lying on a fence passes
# (the exact percentile is a double, e.g. 0.0175 comes back as 0.017499999999999998).
FENCE_DECIMALS = 6


def exact_quantiles(df: DataFrame, value_col: str, quantiles: Sequence[float],
                    group_cols: Sequence[str] = (), accuracy: int = 10_000) -> DataFrame:
    """Per group: ``n`` and ``quantiles``, an array of continuous quantiles of a double column.

    A sketch first brackets each quantile between two values.  Then every value outside all
    brackets is only counted, before the shuffle, and just those inside are ranked: about
    ``8 / accuracy`` of a group's rows per quantile, sorted with spilling.  Groups of up to
    ``accuracy`` rows, where brackets could miss a neighbour, are ranked whole.  Results equal
    the exact ``percentile``.  NULL values are ignored; without groups there is always one row.
    """
    values = df.filter(F.col(value_col).isNotNull()).select(
        *group_cols, F.col(value_col).alias("_v"))
    margin = 4 / accuracy  # several times the error of the sketch

    def edge(position: float, end: Column) -> Column:
        if not 0 < position < 1:
            return end
        return F.when(F.count(F.lit(1)) <= accuracy, end).otherwise(
            F.percentile_approx("_v", position, accuracy))

    brackets = values.groupBy(*group_cols).agg(F.struct(
        F.count(F.lit(1)).alias("n"),
        F.array(*[edge(q - margin, F.min("_v")) for q in quantiles]).alias("low"),
        F.array(*[edge(q + margin, F.max("_v")) for q in quantiles]).alias("high")).alias("_b"))
    if group_cols:
        keys = brackets.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group_cols)], "_b")
        same = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group_cols)]
        placed = values.join(keys, same)
    else:
        placed = values.withColumn("_b", brackets.select("_b").scalar())

    value, places = F.col("_v"), range(len(quantiles))
    low, high = ([F.col("_b")[side][i] for i in places] for side in ("low", "high"))
    inside = F.greatest(F.lit(False), *[value.between(low[i], high[i]) for i in places])
    passed = sum(((value > high[i]).cast("int") for i in places), F.lit(0))
    # Between two brackets the values left out come first, hence NULL before the others.
    cells = placed.groupBy(*group_cols, passed.alias("_passed"), F.when(inside, value).alias("_at")).agg(
        F.count(F.lit(1)).alias("_rows"), F.first("_b.n").alias("n"))
    order = (Window.partitionBy(*group_cols).orderBy("_passed", F.col("_at").asc_nulls_first())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = cells.withColumn("_seen", F.sum("_rows").over(order))

    positions = [F.lit(float(q)) * (F.col("n") - 1) for q in quantiles]
    found = ranked.groupBy(*group_cols).agg(
        F.coalesce(F.first("n"), F.lit(0)).alias("n"),
        *[F.min(F.when(F.col("_seen") > end(positions[i]), F.col("_at"))).alias(f"_{name}{i}")
          for i in places for name, end in (("below", F.floor), ("above", F.ceil))])

    def between(i: int) -> Column:
        below, above, position = F.col(f"_below{i}"), F.col(f"_above{i}"), positions[i]
        return F.when(below == above, below).otherwise(
            (F.ceil(position) - position) * below + (position - F.floor(position)) * above)

    return found.select(*group_cols, "n", F.array(*[between(i) for i in places]).alias("quantiles"))


def quartile_fences(df: DataFrame, value_col: str, group_cols: Sequence[str] = (),
                    multiplier: float = 1.5, min_count: int | None = None,
                    approximate: bool = False, accuracy: int = 10_000,
                    round_to: int | None = FENCE_DECIMALS) -> DataFrame:
    """Per group: ``n, q1, q3, lower_fence, upper_fence``.

    ``q1``/``q3`` are continuous quartiles with linear interpolation (or, approximately,
    values of the group within ``n/accuracy`` ranks of the exact position).  NULL values
    are ignored; groups with fewer than ``min_count`` values are dropped.  Fences are
    rounded to ``round_to`` decimals (``None`` keeps them as computed).
    """
    groups = [F.col(g) for g in group_cols]
    values = df.filter(F.col(value_col).isNotNull()).select(
        *groups, F.col(value_col).cast("double").alias("_v"))
    quarts = F.array(F.lit(0.25), F.lit(0.75))
    if approximate:
        stats = values.groupBy(*group_cols).agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("_v", quarts, accuracy).alias("_q"))
    else:
        stats = (exact_quantiles(values, "_v", (0.25, 0.75), group_cols)
                 .withColumnRenamed("quantiles", "_q"))
    if min_count is not None:
        stats = stats.filter(F.col("n") >= min_count)
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    iqr = q3 - q1
    lower, upper = q1 - F.lit(multiplier) * iqr, q3 + F.lit(multiplier) * iqr
    if round_to is not None:
        lower, upper = F.round(lower, round_to), F.round(upper, round_to)
    return stats.select(*group_cols, "n", q1.alias("q1"), q3.alias("q3"),
                        lower.alias("lower_fence"), upper.alias("upper_fence"))


def percent(part: Column, whole: Column, decimals: int) -> Column:
    """``100 * part / whole`` rounded half up to ``decimals`` places, as a double.

    Both are counts.  The result is rounded once, by whole-number division, so 12.345
    gives 12.35 and 87.504999 gives 87.50.  NULL when ``whole`` is 0 or NULL.
    """
    scale = 10 ** decimals
    doubled = part.cast("bigint") * F.lit(200 * scale) + whole.cast("bigint")
    halves = F.call_function("div", doubled, whole.cast("bigint") * F.lit(2))
    return F.when(whole != 0, halves / F.lit(scale)).cast("double")


def fence_values(fences: DataFrame) -> tuple[Column, Column]:
    """The lower and upper fence of a one-row fence table as Columns.

    Both come from one scalar subquery returning a struct, so the fences are computed
    once and no join (or cross join) with the one-row table is needed.
    """
    both = fences.select(F.struct("lower_fence", "upper_fence")).scalar()
    return both.getField("lower_fence"), both.getField("upper_fence")


def outside_fences(value: str, lower: str = "lower_fence", upper: str = "upper_fence"):
    """Strictly below the lower or above the upper fence."""
    v = F.col(value).cast("double")
    return (v < F.col(lower)) | (v > F.col(upper))
