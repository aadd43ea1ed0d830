"""Exact quantiles against Spark's own ``percentile`` over the same rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkdq.functions.stats import exact_quantiles

QUANTILES = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]


@pytest.mark.parametrize("accuracy", [20, 10_000])
@pytest.mark.parametrize("groups", [[], ["g"]])
def test_equal_to_percentile(spark, groups, accuracy):
    """One group holds most rows, one a single row, one only nulls, and one has a null key."""
    number = F.xxhash64("id") % 5000
    rows = spark.range(0, 20_000, 1, 7).select(
        F.when(F.col("id") % 10 < 7, "hot").when(F.col("id") % 10 < 9, "mid")
        .when(F.col("id") == 9, "one").when(F.col("id") == 19, "nulls").alias("g"),
        F.when(F.col("id") % 50 != 19, F.when(F.col("id") % 3 == 0, 7.5)
               .otherwise(number / 8)).alias("v"))
    found = {tuple(r[:-2]): (r.n, r.quantiles)
             for r in exact_quantiles(rows, "v", QUANTILES, groups, accuracy).collect()}
    expected = (rows.filter("v is not null").groupBy(*groups)
                .agg(F.count("v").alias("n"), F.percentile("v", F.array(*map(F.lit, QUANTILES)))
                     .alias("q")).collect())
    assert len(found) == len(expected)
    for row in expected:
        n, values = found[tuple(row[:-2])]
        assert n == row.n and values == pytest.approx(row.q, rel=1e-12)


def test_groups_of_every_size(spark):
    """Neighbouring ranks of distinct values, in groups from a few rows to thousands."""
    rows = spark.range(1, 20_000, 1, 5).select(
        F.floor(F.log2("id")).alias("g"), (F.xxhash64("id") / 1e9).alias("v"))
    for accuracy in (100, 1000, 10_000):
        found = exact_quantiles(rows, "v", [0.25, 0.75], ["g"], accuracy)
        wrong = (found.join(rows.groupBy("g").agg(F.percentile("v", F.array(F.lit(0.25), F.lit(0.75)))
                                                  .alias("q")), "g")
                 .filter((F.abs(F.col("q")[0] - F.col("quantiles")[0]) > 1e-3)
                         | (F.abs(F.col("q")[1] - F.col("quantiles")[1]) > 1e-3)
                         | F.col("quantiles")[0].isNull() | F.col("quantiles")[1].isNull()))
        assert wrong.count() == 0 and found.count() == 15


def test_without_values(spark):
    rows = spark.createDataFrame([(None,)], "v double")
    assert [tuple(r) for r in exact_quantiles(rows, "v", [0.5]).collect()] == [(0, [None])]
