"""Accounts, golden records, quarantine, sentiment and run documents on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest

from sparkdq.operators import  quarantine, sentiment
from sparkdq.plans import DEFAULT_AS_OF as AS_OF
from sparkdq.plans import loads, run_documents, suite
from sparkdq.session import new_run_folder


def test_learning_sentiment_costs_the_driver_little(spark):
    # Made-up reviews; the driver only turns the slot counts into a model.
    rows = spark.createDataFrame([("Lovely stay", "positive"), ("It was a stay", "neutral"),
                                  ("Awful, loud stay", "negative"), ("lovely", None)], "t string, s string")
    start = time.process_time()
    filled = sentiment.fill_sentiment(rows, "t", "s")
    assert time.process_time() - start < 10
    assert [r.s for r in filled.filter("is_predicted").collect()] == ["positive"]


def test_blank_texts_and_unlabelled_reviews_have_no_sentiment(spark):
    rows = spark.createDataFrame([("  ", None), ("good", None), ("", "bad")], "t string, s string")
    assert [r.s for r in sentiment.fill_sentiment(rows, "t", "s").collect()] == [None] * 3


def document(run, results, **extra):
    return json.dumps({"metadata": {"invocation_id": run}, "results": [
        {"unique_id": f"test.{name}", "status": status, "failures": failures, "timing": [
            {"name": "execute", "completed_at": f"2026-01-0{int(run[1])}T00:00:00Z"}]}
        for name, status, failures in results]} | extra)


def landed(spark, *lines):
    return spark.createDataFrame([(line, dt.datetime(2026, 1, day, hour)) for line, day, hour in lines],
                                 "line string, load_ts timestamp_ntz")


def test_a_stopped_merge_changes_nothing_and_replays(spark, monkeypatch):
    root = os.path.join(new_run_folder(spark, "tests"), "t")
    schema = "k long, v string, loaded long"
    first = spark.createDataFrame([(k, "a", 1) for k in range(50)] + [(None, "x", 1)], schema)
    second = spark.createDataFrame([(1, "b", 2), (99, "b", 2), (None, "y", 2)], schema)
    loads.merge_batches(spark, [first], ["k"], ["loaded"], root, 8)

    with monkeypatch.context() as patched:
        def stop(*_):
            raise RuntimeError("stopped before the switch")
        patched.setattr(loads.VersionedTable, "commit", stop)
        with pytest.raises(RuntimeError):
            loads.merge_batches(spark, [second], ["k"], ["loaded"], root, 8)
    assert loads.BucketedTable(spark, root).rows().filter("v = 'a'").count() == 50
    for _ in range(2):
        merged = loads.merge_batches(spark, [second], ["k"], ["loaded"], root, 8)
        assert merged.count() == 51 and merged.filter("v = 'b'").count() == 2
    assert spark.read.parquet(f"{root}_rejected").count() == 2


def test_a_repeated_run_reports_its_failures_once(spark, sf_dir):
    folder = new_run_folder(spark, "tests")
    results = suite.check_suite_results(spark, sf_dir, folder)
    counts = [suite.store_failures(spark, sf_dir, folder, results, AS_OF).count() for _ in range(2)]
    assert counts[0] == counts[1] > 0
