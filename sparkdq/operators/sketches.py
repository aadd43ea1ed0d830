"""Approximate profiles for very large tables: quantile fences and frequent values.

* ``approximate_fences`` uses ``percentile_approx`` (a Greenwald-Khanna sketch per
  group, merged across partitions): memory per group is bounded by the accuracy, not
  by the group's size, so a group holding a third of all rows costs no more than a
  small one.
* ``frequent_values`` builds a Misra-Gries summary of at most ``k`` counters per column
  in every partition (``mapInPandas``, vectorised with pandas), then adds the summaries
  up with a grouped aggregate.  Only ``k`` rows per column and partition are shuffled,
  whatever the number of distinct values.  Each estimate is a lower bound of the true
  count, short by at most ``N / (k + 1)``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkdq.functions.stats import quartile_fences


def approximate_fences(df: DataFrame, value_col: str, group_cols: Sequence[str],
                       multiplier: float = 1.5, accuracy: int = 10_000) -> DataFrame:
    """Per group (NULL keys form their own group): exact ``n``, sketch quartiles ``q1``,
    ``q3`` (values of the group within ``n / accuracy`` ranks of the exact position) and
    fences computed exactly from them."""
    fences = quartile_fences(df, value_col, group_cols, multiplier, approximate=True,
                             accuracy=accuracy, round_to=None)
    return fences.select(*group_cols, F.col("n").cast("bigint").alias("n"), "q1", "q3",
                         "lower_fence", "upper_fence")


_SUMMARY_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType(), False),
    T.StructField("value", T.StringType(), True),
    T.StructField("est", T.LongType(), False),
])


def _misra_gries(k: int):
    """A ``mapInPandas`` function: per partition, at most ``k`` counters per column."""
    import pandas as pd

    def cut_back(counts: pd.Series) -> pd.Series:
        """The ``k`` greatest counters, less the greatest one left out."""
        if len(counts) <= k:
            return counts
        counts = counts.sort_values(ascending=False, kind="stable")
        kept = counts.iloc[:k] - counts.iloc[k]
        return kept[kept > 0]

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, pd.Series] = {}
        for batch in batches:
            for col, part in batch.groupby("column_name", sort=False):
                counts = part["value"].value_counts(sort=False)
                prev = totals.get(col)
                totals[col] = cut_back(counts if prev is None else prev.add(counts, fill_value=0))
        for col, counts in totals.items():
            if len(counts):
                yield pd.DataFrame({"column_name": col, "value": counts.index.astype(object),
                                    "est": counts.to_numpy().astype("int64")})

    return summarise


def frequent_values(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]],
                    support: float = 0.01, max_error: float = 0.001) -> DataFrame:
    """Values of the given columns that occur in at least ``support`` of the table's
    rows, with approximate counts.

    Each estimate is a lower bound of the true count, short by at most ``max_error * N``.
    A value is reported when its estimate reaches ``support / 2 * N``: so every value
    at or above ``support`` is reported (its estimate is at least
    ``(support - max_error) * N``) and no value below ``support / 2``.  NULL is not a
    value.
    """
    k = int(math.ceil(1.0 / max_error))
    out = None
    for name, cols in columns.items():
        df = tables[name]
        total = df.select(F.count(F.lit(1))).scalar()
        pairs = (df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in cols])).alias("_p")).select("_p.*").filter(F.col("value").isNotNull()))
        summaries = pairs.mapInPandas(_misra_gries(k), _SUMMARY_SCHEMA)
        merged = summaries.groupBy("column_name", "value").agg(F.sum("est").alias("approx_count"))
        part = merged.filter(F.col("approx_count") >= total * (support / 2.0)).select(
            F.lit(name).alias("table_name"), "column_name", "value",
            F.col("approx_count").cast("bigint").alias("approx_count"))
        out = part if out is None else out.unionByName(part)
    return out
