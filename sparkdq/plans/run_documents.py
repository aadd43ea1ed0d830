"""Incremental load of landed run documents into the check results.

A load covers calendar days of landing.  Its rows are written under a new load id, and only
then does the load log point each day to that id.  Rows of a load that stopped half-way are
never pointed to, so a repeated load starts over and ends the same.  The log also tells which
days are done: they are not parsed again until more lines have landed on them.

Tables under the root folder: ``check_results`` (enriched results of every load),
``loaded_runs`` (the runs in each load) and ``document_loads`` (the log, versioned).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkdq.functions.times import ntz_lit
from sparkdq.operators import monitoring
from sparkdq.plans import DEFAULT_AS_OF
from sparkdq.session import new_run_folder
from sparkdq.sources.sinks import VersionedTable
from sparkdq.sources.storage import stored
from sparkdq.sources.tables import Sources

LOAD = ["load_date", "load_id"]


def load_run_documents(spark: SparkSession, documents: DataFrame, manifests: DataFrame, root: str,
                       as_of: _dt.datetime = DEFAULT_AS_OF) -> None:
    """Load the days of ``documents`` on which lines landed since the last load.

    A backlog of days is parsed and written together; the log keeps an entry for each.
    """
    log = VersionedTable(spark, f"{root}/document_loads")
    done = log.current()
    day = F.to_date("load_ts")
    landed = documents.groupBy(day.alias("load_date")).agg(F.count(F.lit(1)).alias("lines_read"))
    if done is not None:
        landed = landed.join(done, ["load_date", "lines_read"], "left_anti")
    days = sorted(row.load_date for row in landed.select("load_date").collect())  # one row a day
    if not days:
        return
    new = documents.filter((F.col("load_ts") >= ntz_lit(days[0]))
                           & (F.col("load_ts") < ntz_lit(days[-1] + _dt.timedelta(days=1)))
                           & day.isin(days))
    newest = F.max_by("results", F.struct("load_ts", "line"))
    runs = stored(monitoring.run_documents(new).groupBy(day.alias("load_date"), "invocation_id")
                  .agg(F.count(F.lit(1)).alias("lines"), newest.alias("results")), "landed-runs")
    load_id = F.lit(uuid.uuid4().hex).alias("load_id")
    results = runs.select("load_date", load_id, "invocation_id", F.explode("results").alias("r"))
    monitoring.enrich_check_results(
        results, monitoring.manifest_nodes(manifests), ntz_lit(as_of), LOAD,
    ).write.mode("append").parquet(f"{root}/check_results")
    tests = F.size(F.filter("results", lambda r: r["unique_id"].startswith("test")))
    (runs.filter(F.col("invocation_id").isNotNull())
     .select("load_date", load_id, "invocation_id", tests.cast("long").alias("n_results"))
     .write.mode("append").parquet(f"{root}/loaded_runs"))
    entries = runs.groupBy("load_date").agg(
        F.first(load_id).alias("load_id"), F.sum("lines").alias("lines_read"),
        F.coalesce(F.sum(F.when(F.col("invocation_id").isNull(), F.col("lines"))), F.lit(0))
        .alias("invalid_lines"))
    if done is not None:
        entries = done.join(entries, "load_date", "left_anti").unionByName(entries)
    log.commit(entries)


def loaded_check_results(spark: SparkSession, root: str) -> DataFrame:
    """The check results table: of every run the rows of its latest load."""
    log = VersionedTable(spark, f"{root}/document_loads").current()
    runs = spark.read.parquet(f"{root}/loaded_runs").join(log.select(*LOAD), LOAD)
    latest = (runs.groupBy("invocation_id").agg(F.max(F.struct(*LOAD)).alias("last"))
              .select("invocation_id", "last.*"))
    return (spark.read.parquet(f"{root}/check_results").join(latest, ["invocation_id", *LOAD], "left_semi")
            .select(*monitoring.CHECK_RESULT_COLUMNS))


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """What each day's load did: lines read and skipped, runs seen for the first time or again,
    and the size of the results table afterwards."""
    log = VersionedTable(spark, f"{root}/document_loads").current()
    earlier = Window.partitionBy("invocation_id").orderBy("load_date")
    runs = (spark.read.parquet(f"{root}/loaded_runs").join(log.select(*LOAD), LOAD)
            .withColumn("replaced", F.lag("n_results").over(earlier)))
    by_day = runs.groupBy("load_date").agg(
        F.count_if(F.col("replaced").isNull()).alias("new_runs"),
        F.count_if(F.col("replaced").isNotNull()).alias("reloaded_runs"),
        F.sum(F.col("n_results") - F.coalesce("replaced", F.lit(0))).alias("added"))
    so_far = Window.orderBy("load_date")  # one row a day
    return log.join(by_day, "load_date", "left").select(
        "load_date", "lines_read", "invalid_lines",
        F.coalesce("new_runs", F.lit(0)).alias("new_runs"),
        F.coalesce("reloaded_runs", F.lit(0)).alias("reloaded_runs"),
        F.coalesce(F.sum("added").over(so_far), F.lit(0)).alias("total_results"))


def incremental_run_document_load(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                                  as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Load newly landed run documents into the check results and report every day's load."""
    root = f"{warehouse or new_run_folder(spark, 'run_documents')}/run_documents"
    src = Sources(spark, base_dir)
    load_run_documents(spark, src.run_results_raw, src.manifests_raw, root, as_of)
    return load_report(spark, root)


# ------------------------------------------------------------------ reference SQL

INCREMENTAL_RUN_DOCUMENT_LOAD_SQL = """
WITH lines AS (
  SELECT CAST(load_ts AS DATE) AS d, load_ts, line,
    CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
          AND json_type(line, '$.results') = 'ARRAY' THEN line ->> '$.metadata.invocation_id' END AS i
  FROM run_results_raw
), runs AS (
  SELECT d, i, len(list_filter(json_extract_string(
    arg_max(line, (load_ts, line)), '$.results[*].unique_id'), lambda u: starts_with(u, 'test'))) AS n
  FROM lines WHERE i IS NOT NULL GROUP BY d, i
), steps AS (
  SELECT d, n, lag(n) OVER (PARTITION BY i ORDER BY d) AS before FROM runs
), days AS (SELECT d, count(*) AS lines, count(*) FILTER (WHERE i IS NULL) AS invalid FROM lines GROUP BY d)
SELECT d, any_value(lines), any_value(invalid), count(n) FILTER (WHERE before IS NULL),
  count(before), CAST(sum(coalesce(sum(n - coalesce(before, 0)), 0)) OVER (ORDER BY d) AS BIGINT)
FROM days LEFT JOIN steps USING (d) GROUP BY d
"""
