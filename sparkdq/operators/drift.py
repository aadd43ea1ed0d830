"""How the mix of a column's values changes from month to month, and how many rows arrive a day."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts_by_month(rows: DataFrame, table: str, columns: Iterable[str], at: Column) -> DataFrame:
    """``table_name, column_name, month, value, n``; rows without a time are left out."""
    value = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                               for c in columns]))
    month = F.trunc(at.cast("date"), "month")
    return (rows.filter(at.isNotNull()).select(F.lit(table).alias("table_name"), month.alias("month"), value)
            .groupBy("table_name", "column_name", "month", "value").agg(F.count(F.lit(1)).alias("n")))


def value_drift(counts: DataFrame) -> DataFrame:
    """Compare each month that has rows with the one before it.

    ``drift`` is half the sum of the differences between the values' shares (the total
    variation distance); NULL is a value too.  ``new_values`` were in no earlier month.  Each
    share counts for its own month and against the next one, so that one grouping brings both
    months of a value together, also where one of them lacks it.
    """
    column = ["table_name", "column_name"]
    in_order = Window.partitionBy(*column).orderBy("month")
    months = (counts.groupBy(*column, "month").agg(F.sum("n").alias("row_count"))
              .withColumn("previous_month", F.lag("month").over(in_order))
              .withColumn("next_month", F.lead("month").over(in_order)))
    shares = counts.join(months, [*column, "month"]).withColumn("share", F.col("n") / F.col("row_count"))
    signed = F.inline(F.array(
        F.struct(F.col("month").alias("to"), F.col("share").alias("part")),
        F.struct(F.col("next_month").alias("to"), (-F.col("share")).alias("part"))))
    first_seen = F.min("month").over(Window.partitionBy(*column, "value"))
    by_value = (shares.withColumn("first_seen", first_seen).select(*column, "value", "first_seen", signed)
                .filter(F.col("to").isNotNull())
                .groupBy(*column, F.col("to").alias("month"), "value", "first_seen")
                .agg(F.abs(F.sum("part")).alias("change")))
    changes = by_value.groupBy(*column, "month").agg(
        (F.sum("change") / 2).alias("drift"),
        F.array_sort(F.collect_list(F.when(F.col("first_seen") == F.col("month"), F.col("value"))))
        .alias("new_values"))
    return changes.join(months, [*column, "month"]).select(
        *column, "month", "row_count", "previous_month",
        F.when(F.col("previous_month").isNotNull(), F.col("drift")).alias("drift"), "new_values")


def rows_by_day(rows: DataFrame, table: str, at: str, last_day: _dt.date) -> DataFrame:
    """``table_name, day, row_count`` up to ``last_day``; rows without a time are left out."""
    return (rows.select(F.lit(table).alias("table_name"), F.to_date(at).alias("day"))
            .filter(F.col("day") <= F.lit(last_day))
            .groupBy("table_name", "day").agg(F.count(F.lit(1)).alias("row_count")))


def volume_anomalies(counts: DataFrame, last_day: _dt.date, history_days: int = 14,
                     deviations: float = 3.0) -> DataFrame:
    """Days whose row count lies strictly outside the mean of the ``history_days`` before them
    plus or minus ``deviations`` sample standard deviations.

    Days without rows count as 0, from a table's first day with rows on; days with a shorter
    history are not judged.  A table's window holds a row per calendar day, whatever its size.
    """
    calendar = counts.groupBy("table_name").agg(F.min("day").alias("first_day")).select(
        "table_name", F.explode(F.sequence("first_day", F.lit(last_day))).alias("day"))
    every_day = (calendar.join(counts, ["table_name", "day"], "left")
                 .withColumn("row_count", F.coalesce("row_count", F.lit(0))))
    before = Window.partitionBy("table_name").orderBy("day").rowsBetween(-history_days, -1)
    mean, spread = F.avg("row_count").over(before), F.stddev_samp("row_count").over(before)
    judged = every_day.select(
        "table_name", "day", "row_count", F.count("day").over(before).alias("history"),
        F.round(mean - deviations * spread, 6).alias("lower_limit"),
        F.round(mean + deviations * spread, 6).alias("upper_limit"))
    status = (F.when(F.col("row_count") < F.col("lower_limit"), "LOW_ANOMALY")
              .when(F.col("row_count") > F.col("upper_limit"), "HIGH_ANOMALY"))
    return (judged.filter(F.col("history") == history_days).drop("history")
            .withColumn("status", status).filter(F.col("status").isNotNull()))
