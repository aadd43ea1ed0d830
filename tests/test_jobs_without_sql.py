"""Jobs whose results have no SQL statement: approximate profiles against exact answers,
and the nightly build, stored failures and profiling run against their own parts."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

from sparkdq.plans import profiles, rentals, suite


def _duck(sf_dir, sql):
    con = duckdb.connect()
    for t in ("shop_orders", "shop_customers"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_approximate_uniqueness_within_five_percent(spark, sf_dir):
    approx = {(r.table_name, r.column_name): r
              for r in profiles.approximate_uniqueness_profile(spark, sf_dir).collect()}
    exact = {(r.table_name, r.column_name): r
             for r in profiles.uniqueness_profile(spark, sf_dir).collect()}
    assert set(approx) == set(exact)
    for key, e in exact.items():
        a = approx[key]
        assert a.total_records == e.total_records
        assert a.non_null_records == e.unique_records + e.duplicates
        assert abs(a.approx_unique - e.unique_records) <= 0.05 * e.unique_records
        assert a.approx_unique <= a.non_null_records


def test_approximate_fences_rank_within_bound(spark, sf_dir):
    for r in profiles.approximate_amount_fences(spark, sf_dir).collect():
        cond = "currency IS NULL" if r.currency is None else "currency = ?"
        params = [] if r.currency is None else [r.currency]
        con = duckdb.connect()
        con.execute(f"CREATE VIEW o AS SELECT * FROM read_parquet('{sf_dir}/shop_orders.parquet')")
        values = [v for (v,) in con.execute(
            f"SELECT amount::DOUBLE FROM o WHERE amount IS NOT NULL AND {cond} ORDER BY 1",
            params).fetchall()]
        n = len(values)
        assert r.n == n
        for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert any(abs(k - p * n) <= 0.001 * n + 1 for k in ranks)


def test_approximate_top_values_bounds(spark, sf_dir):
    got = {(r.table_name, r.column_name, r.value): r.approx_count
           for r in profiles.approximate_top_values(spark, sf_dir).collect()}
    for table, column in (("shop_orders", "status"), ("shop_orders", "currency"),
                          ("shop_customers", "country")):
        n = _duck(sf_dir, f"SELECT count(*) FROM {table}")[0][0]
        exact = dict(_duck(sf_dir, f"SELECT {column}, count(*) FROM {table} "
                                   f"WHERE {column} IS NOT NULL GROUP BY 1"))
        for value, count in exact.items():
            est = got.get((table, column, value))
            if count >= 0.01 * n:
                assert est is not None
            if est is not None:
                assert count - 0.001 * n <= est <= count and count >= 0.005 * n


def test_nightly_build_writes_models_and_audit(spark, sf_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("nightly"))
    rows = rentals.nightly_model_build_audit(spark, sf_dir, folder).collect()
    assert sorted(r.model_name for r in rows) == sorted(rentals.MODEL_ORDER)
    assert {r.run_timestamp for r in rows} == {dt.datetime(2026, 12, 1)}
    for model in rentals.MODEL_ORDER:
        assert spark.read.parquet(f"{folder}/{model}").count() > 0
    assert spark.read.parquet(f"{folder}/fct_reviews").count() == \
        spark.read.parquet(f"{folder}/mart_fullmoon_reviews").count()


def test_stored_failures_match_graded_counts(spark, sf_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("failures"))
    stored = {r.check_name: (r.failures, r.path)
              for r in suite.store_check_failures(spark, sf_dir, folder).collect()}
    graded = {r.test_name: (r.failure_count, r.test_result)
              for r in spark.read.parquet(f"{folder}/check_results").collect()}
    assert set(stored) == {n for n, (_, res) in graded.items() if res != "pass"}
    for name, (failures, path) in stored.items():
        assert os.path.isdir(path)
        check = next(c for c in suite.declared_checks() if c.name == name)
        if check.predicate is not None:
            assert spark.read.parquet(path).count() == failures


def test_profiling_run_appends_every_profile(spark, sf_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("profiling"))
    summary = {r.history_table: r.rows_appended
               for r in profiles.profiling_run(spark, sf_dir, folder).collect()}
    assert summary["profile_column_stats"] == 18
    assert summary["profile_table_overview"] == 2
    assert summary["profile_pattern_analysis"] == 6
    stats = Counter(r.table_name for r in
                    spark.read.parquet(f"{folder}/profile_completeness").collect())
    assert stats == Counter({"shop_orders": 8, "shop_customers": 10})
