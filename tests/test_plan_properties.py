"""Plan properties: no Python in the hot paths, pruned scans, shared scans, and the
graded suite agreeing with each check's own violations."""

from __future__ import annotations

import re

import pytest

from sparkdq.plans import geo, profiles, rentals, shop, suite

from .plans import plan_text, plan_tree

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF")

JOBS = [shop.not_null_checks, shop.relationship_checks, shop.range_checks,
        shop.currency_country_check, shop.amount_outliers_by_currency,
        shop.daily_revenue_anomalies, profiles.completeness_profile,
        profiles.validity_profile, profiles.uniqueness_profile, profiles.pattern_analysis,
        geo.city_country_mismatches, rentals.reviews_before_listing_check,
        rentals.full_moon_sentiment_counts]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf_dir, job):
    text = plan_text(job(spark, sf_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, sf_dir):
    text = plan_text(shop.relationship_checks(spark, sf_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all(s.count(":") == 1 for s in schemas)
    assert "PushedFilters: [IsNotNull(" in text


def test_validity_profile_scans_each_table_once(spark, sf_dir):
    tree = plan_tree(profiles.validity_profile(spark, sf_dir))
    assert tree.count("Scan parquet") == 2


def test_suite_counts_equal_each_checks_violations(spark, sf_dir):
    tables = suite.suite_tables(spark, sf_dir)
    graded = {r.test_name: r.failure_count
              for r in suite.graded_checks(spark, sf_dir).collect()}
    for check in suite.declared_checks():
        if check.predicate is not None or check.value_rule is not None:
            assert graded[check.name] == check.violations(tables).count(), check.name
    assert len(graded) == len(suite.declared_checks())
