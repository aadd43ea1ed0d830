"""Reruns in the same warehouse, checks that cannot run, odd landed documents, hot keys."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from sparkdq.functions.stats import percent
from sparkdq.operators import incremental
from sparkdq.plans import loads
from sparkdq.plans.monitoring import merge_report
from sparkdq.session import new_run_folder
from sparkdq.sources import sinks

AT = dt.datetime(2026, 11, 30, 6)


@pytest.fixture
def folder(spark):
    return f"{new_run_folder(spark, 'tests')}/{uuid.uuid4().hex}"


def landed(spark, *lines):
    return spark.createDataFrame([(x, AT) for x in lines], "line string, load_ts timestamp_ntz")


def test_percentages_are_rounded_once(spark):
    rows = spark.createDataFrame([(10939, 12501), (2469, 20000), (1, 0), (0, 5)], "a long, b long")
    found = [r[0] for r in rows.select(percent(F.col("a"), F.col("b"), 2)).collect()]
    assert found == [87.5, 12.35, None, 0.0]


def test_a_repeated_run_replaces_its_rows(spark, folder):
    rows = spark.range(3)
    for _ in range(2):
        assert sinks.append_history(rows, f"{folder}/h", AT).count() == 3
        assert sinks.audit_log(spark, ["a", "b"], AT, f"{folder}/a").count() == 2
    assert sinks.append_history(rows, f"{folder}/h", AT + dt.timedelta(days=1)).count() == 3
    assert spark.read.parquet(f"{folder}/h").count() == 6
    assert sinks.audit_log(spark, [], AT, f"{folder}/none").count() == 0


def test_a_source_without_snapshot_time_stays_in_the_report(spark, folder):
    report = spark.createDataFrame([("a", AT, "green"), ("b", None, "red")],
                                   "source_name string, snapshotted_at timestamp_ntz, color string")
    for _ in range(2):
        assert {r.source_name for r in merge_report(spark, report, folder).collect()} == {"a", "b"}


def test_merge_refuses_a_batch_with_another_schema(spark, folder):
    first = spark.createDataFrame([(1, 1, "v"), (2, 1, "w")], "k long, loaded long, v string")
    loads.merge_into(spark, first, ["k"], ["loaded"], folder)
    with pytest.raises(incremental.SchemaDriftError):
        loads.merge_into(spark, first.drop("v"), ["k"], ["loaded"], folder)
    assert spark.read.parquet(folder).filter("v is not null").count() == 2
