"""Approximate profiles against exact answers, and streams against batch results across
restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq

from sparkdq.operators import  sketches
from sparkdq.session import new_run_folder
from sparkdq.sources.tables import SCHEMAS


def test_frequent_values_bounds(spark):
    # A skewed column: one value holds a third of the rows, a long tail of rare values.
    values = ["hot"] * 3000 + ["warm"] * 150 + ["cool"] * 40 + [f"r{i}" for i in range(5810)]
    values += [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "c string").repartition(7)
    got = {r.value: r.approx_count
           for r in sketches.frequent_values({"t": df}, {"t": ["c"]}).collect()}
    n = len(values)
    exact = Counter(v for v in values if v is not None)
    assert {"hot", "warm"} <= set(got)
    for v, est in got.items():
        assert exact[v] - 0.001 * n <= est <= exact[v]
        assert exact[v] >= 0.005 * n


def test_approximate_fences_rank_bounds(spark):
    vals = [float(i % 997) for i in range(20000)] + [1e6] * 10
    df = spark.createDataFrame([("g", v) for v in vals] + [(None, 1.0)], "g string, v double")
    rows = {r.g: r for r in sketches.approximate_fences(df, "v", ["g"]).collect()}
    assert rows[None].n == 1
    r = rows["g"]
    ordered = sorted(vals)
    n = len(ordered)
    for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
        ranks = [i + 1 for i, v in enumerate(ordered) if v == q]
        assert any(abs(k - p * n) <= 0.001 * n + 1 for k in ranks)
    assert r.upper_fence == r.q3 + 1.5 * (r.q3 - r.q1)


def _land(table, rows_from, landing, name, parts):
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(landing, f"{name}-{rows_from + i:04d}.parquet"))


def test_frequent_value_summary_keeps_few_counters_and_its_error_bound():
    import pandas as pd

    from sparkdq.operators.sketches import _misra_gries

    batches = [pd.DataFrame({"column_name": "c", "value": ["hot"] * 40 + [f"v{b}-{i}" for i in range(60)]})
               for b in range(20)]
    found = pd.concat(_misra_gries(9)(iter(batches)))
    assert len(found) <= 9
    estimate = found.set_index("value")["est"]["hot"]
    assert 800 - 2000 / 10 <= estimate <= 800


def _folder_tables(spark, **tables):
    """A landing folder in which every table is a folder of several files."""
    landing = new_run_folder(spark, "landing")
    for name, rows in tables.items():
        (spark.createDataFrame(rows, SCHEMAS[name]).repartition(2)
         .write.parquet(f"{landing}/{name}.parquet"))
    return landing


def _partitioned_table(spark, name, rows):
    """A landing folder whose table ``name`` has a ``copy=value`` subfolder for each of two loads."""
    landing = new_run_folder(spark, "landing")
    for load in (0, 1):
        (spark.createDataFrame(rows, SCHEMAS[name]).repartition(1)
         .write.parquet(f"{landing}/{name}.parquet/copy={load}"))
    return landing
