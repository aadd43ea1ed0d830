"""Reading lookups and sources, publishing and appending results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import types as T

from sparkdq.sources import sinks, tables

TEXT = T.StringType()


def test_seed_load_keeps_codes_as_text(spark):
    folder = tempfile.mkdtemp(prefix="seed-", dir="/tmp")
    path = os.path.join(folder, "codes.csv")
    # Made-up lookup rows for the test: a leading plus, leading zeros, a quoted comma,
    # Namibia's code NA and an empty field.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('name,alpha_2,numeric_code,phone_prefix\n')
        fh.write('Andorra,AD,020,+376\n')
        fh.write('"Korea, Republic of",KR,410,+82\n')
        fh.write('Namibia,NA,516,+264\n')
        fh.write('Åland Islands,AX,248,\n')
    schema = T.StructType([T.StructField(n, TEXT) for n in
                           ("name", "alpha_2", "numeric_code", "phone_prefix")])
    rows = {r.alpha_2: r for r in tables.seed_load(spark, path, schema).collect()}
    assert rows["AD"].numeric_code == "020" and rows["AD"].phone_prefix == "+376"
    assert rows["KR"].name == "Korea, Republic of"
    assert rows["NA"].name == "Namibia"
    assert rows["AX"].phone_prefix is None and rows["AX"].name == "Åland Islands"


def test_source_scan_by_logical_name(spark, sf_dir):
    df = tables.source_scan(spark, "shop_orders",
                            {"shop_orders": tables.table_path(sf_dir, "shop_orders")})
    assert df.schema == tables.SCHEMAS["shop_orders"]


def test_publish_view_and_audit_rows(spark):
    df = spark.createDataFrame([(1,)], "x long")
    assert sinks.publish(df, "sparkdq_test_view", kind="view").count() == 1
    folder = tempfile.mkdtemp(prefix="audit-", dir="/tmp")
    at = dt.datetime(2026, 12, 1)
    sinks.audit_log(spark, ["a", "b"], dt.datetime(2026, 11, 30), f"{folder}/audit")
    rows = sinks.audit_log(spark, ["c"], at, f"{folder}/audit").collect()
    assert [(r.model_name, r.run_timestamp) for r in rows] == [("c", at)]
    assert spark.read.parquet(f"{folder}/audit").count() == 3


def test_append_history_returns_this_run(spark):
    folder = tempfile.mkdtemp(prefix="history-", dir="/tmp")
    df = spark.createDataFrame([(1,), (2,)], "x long")
    sinks.append_history(df, f"{folder}/h", dt.datetime(2026, 11, 30))
    run = sinks.append_history(df.limit(1), f"{folder}/h", dt.datetime(2026, 12, 1))
    assert run.count() == 1 and spark.read.parquet(f"{folder}/h").count() == 3


def test_versioned_table_commits_new_versions(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="versions-", dir="/tmp"), "t")
    table = sinks.VersionedTable(spark, root)
    assert table.current() is None
    table.commit(spark.createDataFrame([(1,)], "x long"))
    table.commit(table.current().union(spark.createDataFrame([(2,)], "x long")))
    again = sinks.VersionedTable(spark, root)
    assert again.version() == 2 and sorted(r.x for r in again.current().collect()) == [1, 2]


def test_empty_version_counts_and_unfinished_one_does_not(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="versions-", dir="/tmp"), "t")
    table = sinks.VersionedTable(spark, root)
    row = spark.createDataFrame([(1,)], "x long")
    table.commit(row)
    table.commit(row.filter("x > 1"))
    row.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{root}/version=3")
    again = sinks.VersionedTable(spark, root)
    assert again.version() == 2 and again.current().count() == 0
    again.commit(row.union(row))
    assert sinks.VersionedTable(spark, root).current().count() == 2
