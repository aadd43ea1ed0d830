"""Monitoring jobs: landed run documents, check results, source freshness, the quality
score and the dashboard report.

Tables written here: the check results (``sparkdq.plans.run_documents``) and
``source_freshness_history`` (a run loaded again replaces its rows), ``source_freshness``
(report merged on source and snapshot time) and ``data_quality_score`` (merged on invocation
id, new columns added).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdq.functions.times import ntz_lit
from sparkdq.operators import incremental, monitoring
from sparkdq.plans import DEFAULT_AS_OF, catalog, run_documents
from sparkdq.session import new_run_folder
from sparkdq.sources.sinks import VersionedTable
from sparkdq.sources.tables import Sources


def _folder(spark: SparkSession, warehouse: str | None, label: str) -> str:
    return warehouse or new_run_folder(spark, label)


def flatten_latest_run_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check results of the newest landed run document, with timings."""
    return monitoring.flatten_run_results(Sources(spark, base_dir).run_results_raw)


def load_check_results(spark: SparkSession, base_dir: str, root: str,
                       as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Load the run documents that landed since the last load; returns the check results table."""
    src = Sources(spark, base_dir)
    run_documents.load_run_documents(spark, src.run_results_raw, src.manifests_raw, root, as_of)
    return run_documents.loaded_check_results(spark, root)


def ingest_check_results(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                         as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Load every landed run document, enriched from its manifest, into the check results; a
    later document of a run replaces its rows.  Returns the table."""
    folder = _folder(spark, warehouse, "check_results")
    return load_check_results(spark, base_dir, f"{folder}/run_documents", as_of)


def replace_executions(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Put the rows of freshness runs in place of those that the versioned history has for the
    same runs; returns the history."""
    table = VersionedTable(spark, root)
    history = table.current()
    if history is not None:
        rows = history.join(rows.select("execution_id").distinct(), "execution_id",
                            "left_anti").unionByName(rows)
    return table.commit(rows)


def load_freshness_history(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Ingest all landed freshness documents into the history table at ``root``."""
    return replace_executions(
        spark, monitoring.ingest_freshness_results(Sources(spark, base_dir).freshness_raw), root)


def ingest_freshness_results(spark: SparkSession, base_dir: str,
                             warehouse: str | None = None) -> DataFrame:
    """Load every landed freshness document into ``source_freshness_history``."""
    folder = _folder(spark, warehouse, "source_freshness_history")
    return load_freshness_history(spark, base_dir, f"{folder}/source_freshness_history")


def merge_report(spark: SparkSession, report: DataFrame, root: str) -> DataFrame:
    """Merge report rows into the versioned ``source_freshness`` table on
    (source_name, snapshotted_at); returns the merged table.

    A source without a snapshot time keeps one row of its own."""
    table = VersionedTable(spark, root)
    at = F.coalesce("snapshotted_at", ntz_lit(_dt.datetime(1, 1, 1))).alias("_at")
    current = table.current()
    merged = incremental.merge_upsert(None if current is None else current.select("*", at),
                                      report.select("*", at), ["source_name", "_at"])
    return table.commit(merged.drop("_at"))


def freshness_report_upsert(spark: SparkSession, base_dir: str,
                            warehouse: str | None = None) -> DataFrame:
    """Latest freshness per source, coloured, merged into the ``source_freshness``
    report."""
    folder = _folder(spark, warehouse, "source_freshness")
    history = load_freshness_history(spark, base_dir, f"{folder}/source_freshness_history")
    return merge_report(spark, monitoring.freshness_report(history), f"{folder}/source_freshness")


def measure_freshness(spark: SparkSession, base_dir: str,
                      as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Age of the newest row of each source, graded by the declared limits."""
    src = Sources(spark, base_dir)
    tables = {t: src[t] for t, _, _, _ in catalog.FRESHNESS_RULES}
    return monitoring.source_freshness(tables, catalog.FRESHNESS_RULES, as_of)


def source_freshness_check(spark: SparkSession, base_dir: str,
                           as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Freshness of raw_reviews, shop_orders and shop_customers at ``as_of``."""
    return measure_freshness(spark, base_dir, as_of)


def source_freshness_run(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                         as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Measure freshness, append it to the history and refresh the colour-coded report;
    returns the report rows of this run."""
    folder = _folder(spark, warehouse, "source_freshness_run")
    measured = measure_freshness(spark, base_dir, as_of).select(
        F.lit(f"freshness-{as_of:%Y%m%dT%H%M%S}").alias("execution_id"), "unique_id",
        "max_loaded_at", "snapshotted_at", F.col("age_seconds").alias("since_last_update"),
        F.col("status").alias("freshness_status"))
    history = replace_executions(spark, measured, f"{folder}/source_freshness_history")
    report = merge_report(spark, monitoring.freshness_report(history),
                          f"{folder}/source_freshness")
    at = ntz_lit(as_of)
    return report.filter(F.col("snapshotted_at") == at)


def merge_score(spark: SparkSession, score: DataFrame, root: str) -> DataFrame:
    """Merge score rows into the versioned ``data_quality_score`` table on invocation id,
    adding new columns when the score's schema grows."""
    table = VersionedTable(spark, root)
    current = table.current()
    if current is not None:
        current = incremental.align_schema(current, score, "sync_all_columns")
    return table.commit(incremental.merge_upsert(current, score, ["invocation_id"]))


def quality_score_upsert(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                         as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Score the latest ingested check run and merge it into ``data_quality_score``."""
    folder = _folder(spark, warehouse, "data_quality_score")
    results = load_check_results(spark, base_dir, f"{folder}/run_documents", as_of)
    return merge_score(spark, monitoring.quality_score(results), f"{folder}/data_quality_score")


def check_failure_trend(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                        as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Failures of every check in every ingested run, with the change since the check's
    previous run: which checks regress from night to night."""
    folder = _folder(spark, warehouse, "check_failure_trend")
    results = load_check_results(spark, base_dir, f"{folder}/run_documents", as_of)
    return monitoring.failure_trend(results)


def results_report(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                   as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The latest ingested check run, one row per check, for dashboards."""
    folder = _folder(spark, warehouse, "results_report")
    results = load_check_results(spark, base_dir, f"{folder}/run_documents", as_of)
    return monitoring.results_report(results)


def check_incidents(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                    as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """When each check broke, how long it stayed broken, and how badly."""
    return monitoring.incidents(ingest_check_results(spark, base_dir, warehouse, as_of))


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the same tables (views named after them) that state what the
# jobs above return; the tests compare each job with its statement.

SOURCE_FRESHNESS_CHECK_SQL = """
WITH m AS (
  SELECT 'raw_reviews' AS unique_id, max(date) AS max_loaded_at, 3600 AS warn_s, 86400 AS error_s
  FROM raw_reviews
  UNION ALL SELECT 'shop_orders', max(loaded_at), 864000, 1728000 FROM shop_orders
  UNION ALL SELECT 'shop_customers', max(loaded_at), 864000, 1728000 FROM shop_customers
), a AS (
  SELECT *, epoch_us(TIMESTAMP '2026-12-01 00:00:00' - max_loaded_at) / 1e6 AS age_seconds FROM m)
SELECT unique_id, max_loaded_at, TIMESTAMP '2026-12-01 00:00:00' AS snapshotted_at, age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > error_s THEN 'error'
            WHEN age_seconds > warn_s THEN 'warn' ELSE 'pass' END AS status
FROM a
"""

_VALID_DOCS_SQL = """
  SELECT line, load_ts, CAST(line AS JSON) AS j FROM {table}
  WHERE json_valid(line) AND ltrim(line) LIKE '{{%'"""

FLATTEN_LATEST_RUN_RESULTS_SQL = f"""
WITH docs AS ({_VALID_DOCS_SQL.format(table='run_results_raw')}),
newest AS (
  SELECT j FROM docs WHERE json_type(j, '$.results') = 'ARRAY'
  ORDER BY load_ts DESC, line DESC LIMIT 1),
r AS (SELECT unnest(from_json(j -> '$.results', '["JSON"]')) AS r FROM newest)
SELECT r ->> 'unique_id', r ->> 'status', CAST(r ->> 'execution_time' AS DOUBLE),
       CAST(replace(r -> '$.timing' -> 0 ->> 'started_at', 'Z', '') AS TIMESTAMP),
       CAST(replace(r -> '$.timing' -> -1 ->> 'completed_at', 'Z', '') AS TIMESTAMP)
FROM r WHERE starts_with(r ->> 'unique_id', 'test.')
"""

INGEST_FRESHNESS_RESULTS_SQL = f"""
WITH docs AS ({_VALID_DOCS_SQL.format(table='freshness_raw')}),
latest AS (
  SELECT j FROM (SELECT j, row_number() OVER (PARTITION BY j ->> '$.metadata.invocation_id'
                                               ORDER BY load_ts DESC, line DESC) AS rn FROM docs)
  WHERE rn = 1),
r AS (SELECT j ->> '$.metadata.invocation_id' AS execution_id,
             unnest(from_json(j -> '$.results', '["JSON"]')) AS r FROM latest)
SELECT execution_id, r ->> 'unique_id' AS unique_id,
       CAST(replace(r ->> 'max_loaded_at', 'Z', '') AS TIMESTAMP) AS max_loaded_at,
       CAST(replace(r ->> 'snapshotted_at', 'Z', '') AS TIMESTAMP) AS snapshotted_at,
       CAST(r ->> 'max_loaded_at_time_ago_in_s' AS DOUBLE) AS since_last_update,
       r ->> 'status' AS status
FROM r
"""

_LATEST_DOCS_SQL = """
  SELECT j, load_ts FROM (
    SELECT j, load_ts, row_number() OVER (PARTITION BY j ->> '$.metadata.invocation_id'
                                          ORDER BY load_ts DESC, line DESC) AS rn
    FROM ({valid})) WHERE rn = 1"""

INGEST_CHECK_RESULTS_SQL = f"""
WITH runs AS ({_LATEST_DOCS_SQL.format(valid=_VALID_DOCS_SQL.format(table='run_results_raw'))}),
manifests AS ({_LATEST_DOCS_SQL.format(valid=_VALID_DOCS_SQL.format(table='manifests_raw'))}),
res AS (
  SELECT j ->> '$.metadata.invocation_id' AS inv,
         unnest(from_json(j -> '$.results', '["JSON"]')) AS r FROM runs),
nodes AS (
  SELECT j ->> '$.metadata.invocation_id' AS inv, unnest(json_keys(j -> '$.nodes')) AS uid,
         j -> '$.nodes' AS all_nodes FROM manifests),
node AS (SELECT inv, uid, json_extract(all_nodes, '$."' || uid || '"') AS n FROM nodes),
joined AS (
  SELECT res.inv, r, n, n -> '$.test_metadata' -> '$.kwargs' ->> '$.model' AS model_raw,
         r ->> 'unique_id' AS uid
  FROM res LEFT JOIN node ON res.inv = node.inv AND r ->> 'unique_id' = node.uid
  WHERE starts_with(r ->> 'unique_id', 'test')),
shaped AS (
  SELECT inv, uid, n, r, model_raw,
         CASE WHEN model_raw IS NOT NULL
              THEN array_to_string(regexp_extract_all(model_raw, '''([^'']*)''', 1), '.') END
           AS model,
         coalesce(n ->> '$.attached_node', n -> '$.config' -> '$.meta' ->> '$.model',
                  array_to_string(from_json(n -> '$.depends_on' -> '$.nodes', '["VARCHAR"]'), ', '))
           AS table_name,
         list_filter(from_json(r -> '$.timing',
                     '[{{"name": "VARCHAR", "started_at": "VARCHAR", "completed_at": "VARCHAR"}}]'),
                     lambda t: t.name = 'execute') AS executes
  FROM joined)
SELECT inv AS invocation_id, TIMESTAMP '2026-12-01 00:00:00' AS generated_at,
       uid AS test_unique_id, n ->> '$.name' AS test_name, model, model_raw, table_name,
       CASE WHEN n IS NOT NULL THEN string_split(
         CASE WHEN model_raw IS NOT NULL THEN model ELSE table_name END, '.')[-1] END
         AS table_name_for_bi,
       n ->> '$.column_name' AS column_name, from_json(n -> '$.tags', '["VARCHAR"]') AS dimension,
       n -> '$.meta' ->> '$.description' AS description, n -> '$.meta' ->> '$.impact' AS impact,
       r ->> 'status' AS test_result, CAST(r ->> 'failures' AS BIGINT) AS failure_count,
       CAST(replace(executes[1].completed_at, 'Z', '') AS TIMESTAMP) AS detected_at,
       CAST(r ->> 'execution_time' AS DOUBLE) AS execution_time
FROM shaped
"""

_LATEST_RUN_SQL = """
latest AS (
  SELECT invocation_id, max(detected_at) AS last_detected_at FROM results
  GROUP BY invocation_id HAVING max(detected_at) IS NOT NULL
  ORDER BY last_detected_at DESC, invocation_id DESC LIMIT 1)"""

QUALITY_SCORE_SQL = f"""
WITH results AS ({INGEST_CHECK_RESULTS_SQL}), {_LATEST_RUN_SQL}
SELECT l.invocation_id, l.last_detected_at,
       round(100.0 * count(*) FILTER (WHERE test_result = 'pass') / count(*), 1),
       count(*), count(*) FILTER (WHERE test_result = 'pass'),
       count(*) FILTER (WHERE test_result IS NOT NULL AND test_result <> 'pass')
FROM results r JOIN latest l USING (invocation_id)
GROUP BY l.invocation_id, l.last_detected_at
"""

RESULTS_REPORT_SQL = f"""
WITH results AS ({INGEST_CHECK_RESULTS_SQL}), {_LATEST_RUN_SQL}
SELECT invocation_id, test_name, table_name_for_bi, column_name, dimension, description,
       impact, test_result, failure_count, detected_at, execution_time
FROM results WHERE invocation_id IN (SELECT invocation_id FROM latest)
"""

_COLOUR_SQL = """CASE WHEN hours_since_update <= 12 THEN 'green'
            WHEN hours_since_update <= 24 THEN 'yellow' ELSE 'red' END"""

FRESHNESS_REPORT_SQL = f"""
WITH history AS ({INGEST_FRESHNESS_RESULTS_SQL}),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (
    PARTITION BY unique_id
    ORDER BY snapshotted_at DESC NULLS LAST, max_loaded_at DESC NULLS LAST,
             execution_id DESC NULLS LAST) AS rn FROM history) WHERE rn = 1),
hours AS (
  SELECT *, date_diff('hour', date_trunc('hour', max_loaded_at),
                      date_trunc('hour', snapshotted_at)) AS hours_since_update FROM latest)
SELECT unique_id, max_loaded_at, hours_since_update, status, snapshotted_at, {_COLOUR_SQL}
FROM hours
"""

SOURCE_FRESHNESS_RUN_SQL = f"""
WITH m AS ({SOURCE_FRESHNESS_CHECK_SQL}),
hours AS (
  SELECT *, date_diff('hour', date_trunc('hour', max_loaded_at),
                      date_trunc('hour', snapshotted_at)) AS hours_since_update FROM m)
SELECT unique_id, max_loaded_at, hours_since_update, status, snapshotted_at, {_COLOUR_SQL}
FROM hours
"""

CHECK_FAILURE_TREND_SQL = f"""
WITH results AS ({INGEST_CHECK_RESULTS_SQL}),
run_at AS (SELECT invocation_id, max(detected_at) AS run_at FROM results GROUP BY invocation_id)
SELECT test_unique_id, test_name, invocation_id, run_at, test_result, failure_count,
       lag(failure_count) OVER w AS previous_failure_count,
       failure_count - lag(failure_count) OVER w AS failure_change
FROM results JOIN run_at USING (invocation_id)
WINDOW w AS (PARTITION BY test_unique_id ORDER BY run_at ASC NULLS FIRST, invocation_id)
"""

CHECK_INCIDENTS_SQL = f"""
WITH results AS ({INGEST_CHECK_RESULTS_SQL}),
runs AS (SELECT invocation_id, max(detected_at) AS t FROM results GROUP BY ALL HAVING t IS NOT NULL),
graded AS (
  SELECT test_unique_id AS u, invocation_id AS i, t, failure_count AS f, test_result = 'pass' AS ok
  FROM results JOIN runs USING (invocation_id) WHERE test_result IN ('pass', 'fail', 'warn', 'error')
), starts AS (
  SELECT *, NOT ok AND coalesce(lag(ok) OVER (PARTITION BY u ORDER BY t, i), true) AS opens FROM graded
), numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY u ORDER BY t, i) AS k FROM starts)
SELECT u, arg_min(i, (t, i)) FILTER (WHERE NOT ok), min(t) FILTER (WHERE NOT ok), min(t) FILTER (WHERE ok),
  count(*) FILTER (WHERE NOT ok), max(f) FILTER (WHERE NOT ok)
FROM numbered WHERE k > 0 GROUP BY u, k
"""
