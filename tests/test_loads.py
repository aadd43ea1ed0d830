"""Keyed merges into a bucketed table: idempotent replays, untouched buckets left alone."""

from __future__ import annotations

import os
import tempfile

from sparkdq.plans import loads


def _files(root):
    out = {}
    for d, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(d, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_merge_into_rewrites_only_touched_buckets(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="merge-", dir="/tmp"), "t")
    schema = "k long, v string, loaded long"
    first = spark.createDataFrame([(k, "a", 1) for k in range(200)], schema)
    loads.merge_into(spark, first, ["k"], ["loaded"], root, buckets=16)
    before = _files(root)
    batch = spark.createDataFrame([(7, "b", 2), (7, "old", 1), (500, "new", 2), (None, "x", 3)],
                                  schema)
    state = loads.merge_into(spark, batch, ["k"], ["loaded"], root, buckets=16)
    rows = {r.k: (r.v, r.loaded) for r in state.collect()}
    assert len(rows) == 201 and rows[7] == ("b", 2) and rows[500] == ("new", 2)
    after = _files(root)
    touched = {os.path.dirname(p) for p in set(after) ^ set(before)}
    assert 1 <= len(touched) <= 2
    unchanged = [p for p in before if os.path.dirname(p) not in touched]
    assert unchanged and all(after.get(p) == before[p] for p in unchanged)
    merged_rows = sorted(tuple(r) for r in state.collect())
    replay = loads.merge_into(spark, batch, ["k"], ["loaded"], root, buckets=16)
    assert sorted(tuple(r) for r in replay.collect()) == merged_rows
