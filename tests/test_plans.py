"""Physical-plan checks: no cartesian products, Python only where intended,
filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import pytest

from conftest import data_dir
from logtables.plans import cookies, impressions, pairs, profiles, words

NO_PYTHON = [
    cookies.daily_active_cookies, cookies.cookie_retention_cohorts, cookies.top_cookies,
    impressions.impressions_per_media_day, impressions.cookie_sessions, impressions.burst_cookies,
    impressions.impression_duplicate_lines, pairs.pair_median_per_key, pairs.pair_values_by_key,
    words.top_words, words.word_bigram_counts, profiles.profile_row_lookup, profiles.profile_snapshot_diff,
]
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", NO_PYTHON, ids=lambda f: f.__name__)
def test_plans_stay_in_the_jvm(spark, query):
    plan = plan_of(query(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_segment_lookup_pushes_filters_to_the_scan(spark):
    plan = plan_of(impressions.impressions_by_profile_segment(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(family), IsNotNull(qualifier), EqualTo(family,info), EqualTo(qualifier,segment)" in plan


def test_cookie_reports_read_only_the_line(spark):
    plan = plan_of(cookies.daily_active_cookies(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<line:string>" in plan


def test_partial_aggregation_before_the_cookie_shuffle(spark):
    plan = plan_of(impressions.media_reach_frequency(spark, data_dir("sf0.001")))
    assert plan.count("partial_count") >= 1


def test_small_cases_of_reach_lateness_and_white_space(spark):
    import datetime as dt

    from logtables.plans import impressions, sketches, words

    # Made-up impression lines: an empty cookie, an event half a second over a day old.
    line = ",".join(["", *["x"] * 11, "20260301000000", "imp", *["x"] * 8, "m1", "x", "x", "p"])
    received = dt.datetime(2026, 3, 2, 0, 0, 0, 500_000, tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame([(1, "f", received, line)], "line_id long, file string, received timestamp, line string")
    assert [r.reach_est for r in sketches.approx_media_reach_of(lines).collect()] == [1.0]
    assert [r.n_late for r in impressions.late_impression_report_of(lines).collect()] == [1]
    text = spark.createDataFrame([("a\u001cb c\u2003d",)], "line string")
    assert sorted(r[0] for r in words.normalized_word_count_of(text).collect()) == ["a\u001cb", "c", "d"]
