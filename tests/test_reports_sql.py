"""Every report with a plain-SQL statement gives the same rows as that SQL."""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import data_dir
from logtables.plans import catalog as K
from logtables.plans import cookies as C
from logtables.plans import impressions as I
from logtables.plans import jobs as J
from logtables.plans import pairs as P
from logtables.plans import profiles as R
from logtables.plans import words as W

CASES = {
    "daily_active_cookies": (C.daily_active_cookies, C.DAILY_ACTIVE_COOKIES_SQL),
    "new_cookies_per_day": (C.new_cookies_per_day, C.NEW_COOKIES_PER_DAY_SQL),
    "cookie_retention_cohorts": (C.cookie_retention_cohorts, C.COOKIE_RETENTION_COHORTS_SQL),
    "cookie_activity_histogram": (C.cookie_activity_histogram, C.COOKIE_ACTIVITY_HISTOGRAM_SQL),
    "top_cookies": (C.top_cookies, C.TOP_COOKIES_SQL),
    "cookie_lifespans": (C.cookie_lifespans, C.COOKIE_LIFESPANS_SQL),
    "dormant_cookies": (C.dormant_cookies, C.DORMANT_COOKIES_SQL),
    "returning_cookies_per_day": (C.returning_cookies_per_day, C.RETURNING_COOKIES_PER_DAY_SQL),
    "cookie_line_quarantine": (C.cookie_line_quarantine, C.COOKIE_LINE_QUARANTINE_SQL),
    "latest_day_per_cookie": (C.latest_day_per_cookie, C.LATEST_DAY_PER_COOKIE_SQL),
    "placement_click_rate_by_hour": (I.placement_click_rate_by_hour, I.PLACEMENT_CLICK_RATE_BY_HOUR_SQL),
    "busy_ips": (I.busy_ips, I.BUSY_IPS_SQL),
    "robot_cookie_flags": (I.robot_cookie_flags, I.ROBOT_COOKIE_FLAGS_SQL),
    "cookie_log_impression_overlap": (C.cookie_log_impression_overlap, C.COOKIE_LOG_IMPRESSION_OVERLAP_SQL),
    "impressions_per_media_day": (I.impressions_per_media_day, I.IMPRESSIONS_PER_MEDIA_DAY_SQL),
    "impressions_per_place_day": (I.impressions_per_place_day, I.IMPRESSIONS_PER_PLACE_DAY_SQL),
    "media_reach_frequency": (I.media_reach_frequency, I.MEDIA_REACH_FREQUENCY_SQL),
    "frequency_cap_violations": (I.frequency_cap_violations, I.FREQUENCY_CAP_VIOLATIONS_SQL),
    "hourly_impressions": (I.hourly_impressions, I.HOURLY_IMPRESSIONS_SQL),
    "media_audience_overlap": (I.media_audience_overlap, I.MEDIA_AUDIENCE_OVERLAP_SQL),
    "campaign_spend_per_day": (I.campaign_spend_per_day, I.CAMPAIGN_SPEND_PER_DAY_SQL),
    "burst_cookies": (I.burst_cookies, I.BURST_COOKIES_SQL),
    "impression_distinct_records": (I.impression_distinct_records, I.IMPRESSION_DISTINCT_RECORDS_SQL),
    "impression_line_quarantine": (I.impression_line_quarantine, I.IMPRESSION_LINE_QUARANTINE_SQL),
    "impression_row_key_collisions": (I.impression_row_key_collisions, I.IMPRESSION_ROW_KEY_COLLISIONS_SQL),
    "impression_row_key_conflicts": (I.impression_row_key_conflicts, I.IMPRESSION_ROW_KEY_CONFLICTS_SQL),
    "impression_duplicate_lines": (I.impression_duplicate_lines, I.IMPRESSION_DUPLICATE_LINES_SQL),
    "impression_field_profile": (I.impression_field_profile, I.IMPRESSION_FIELD_PROFILE_SQL),
    "late_impression_report": (I.late_impression_report, I.LATE_IMPRESSION_REPORT_SQL),
    "cookie_sessions": (I.cookie_sessions, I.COOKIE_SESSIONS_SQL),
    "session_stats_per_day": (I.session_stats_per_day, I.SESSION_STATS_PER_DAY_SQL),
    "impressions_by_profile_segment": (I.impressions_by_profile_segment, I.IMPRESSIONS_BY_PROFILE_SEGMENT_SQL),
    "pair_values_by_key": (P.pair_values_by_key, P.PAIR_VALUES_BY_KEY_SQL),
    "pair_value_pages": (P.pair_value_pages, P.PAIR_VALUE_PAGES_SQL),
    "pair_key_stats": (P.pair_key_stats, P.PAIR_KEY_STATS_SQL),
    "pair_median_per_key": (P.pair_median_per_key, P.PAIR_MEDIAN_PER_KEY_SQL),
    "pair_top_values_per_key": (P.pair_top_values_per_key, P.PAIR_TOP_VALUES_PER_KEY_SQL),
    "pair_line_quarantine": (P.pair_line_quarantine, P.PAIR_LINE_QUARANTINE_SQL),
    "top_words": (W.top_words, W.TOP_WORDS_SQL),
    "word_document_frequency": (W.word_document_frequency, W.WORD_DOCUMENT_FREQUENCY_SQL),
    "word_bigram_counts": (W.word_bigram_counts, W.WORD_BIGRAM_COUNTS_SQL),
    "word_length_distribution": (W.word_length_distribution, W.WORD_LENGTH_DISTRIBUTION_SQL),
    "text_file_stats": (W.text_file_stats, W.TEXT_FILE_STATS_SQL),
    "profile_scan": (R.profile_scan, R.PROFILE_SCAN_SQL),
    "profile_row_lookup": (R.profile_row_lookup, R.PROFILE_ROW_LOOKUP_SQL),
    "profile_table_stats": (R.profile_table_stats, R.PROFILE_TABLE_STATS_SQL),
    "profile_wide_rows": (R.profile_wide_rows, R.PROFILE_WIDE_ROWS_SQL),
    "profile_family_validation": (R.profile_family_validation, R.PROFILE_FAMILY_VALIDATION_SQL),
    "profile_snapshot_diff": (R.profile_snapshot_diff, R.PROFILE_SNAPSHOT_DIFF_SQL),
    "profile_cell_export": (R.profile_cell_export, R.PROFILE_CELL_EXPORT_SQL),
    "keyed_table_create": (K.keyed_table_create, K.KEYED_TABLE_CREATE_SQL),
    "keyed_table_drop": (K.keyed_table_drop, K.KEYED_TABLE_DROP_SQL),
    "cookie_count_job": (J.cookie_count_run, C.COOKIE_COUNTS_SQL),
    "last_seen_day_job": (J.last_seen_day_run, C.LAST_SEEN_DAY_COUNTS_SQL),
    "pair_group_report_job": (J.pair_group_report_run, P.PAIR_GROUP_REPORT_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, tables):
    base = data_dir(tables)
    run, sql = CASES[name]
    assert_same(run(spark, base), sql, base)


TIME_BASED = ["hourly_impressions", "cookie_sessions", "session_stats_per_day", "late_impression_report",
              "impressions_per_media_day", "daily_active_cookies", "campaign_spend_per_day"]


@pytest.mark.parametrize("name", TIME_BASED)
def test_results_do_not_depend_on_session_time_zone(spark, name):
    base = data_dir("sf0.01")
    run, sql = CASES[name]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same(run(spark, base), sql, base)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


LOADS = {
    "impression_table_load_job": (J.impression_table_load_run, J.IMPRESSION_TABLE_CELLS_SQL),
    "word_count_table_load_job": (J.word_count_table_load_run, J.WORD_COUNT_CELLS_SQL),
    "word_index_table_load_job": (J.word_index_table_load_run, J.WORD_INDEX_CELLS_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(LOADS))
def test_table_loads_match_sql_except_clock(spark, name, tables):
    base = data_dir(tables)
    run, sql = LOADS[name]
    df = run(spark, base)
    assert df.select("ts").distinct().count() == 1
    assert_same(df, sql, base, ["row_key", "family", "qualifier", "value"])


PARTITION_SENSITIVE = ["pair_group_report_job", "profile_scan", "pair_median_per_key", "cookie_sessions",
                       "media_audience_overlap", "top_cookies", "impression_duplicate_lines"]


@pytest.mark.parametrize("partitions", ["1", "37"])
@pytest.mark.parametrize("name", PARTITION_SENSITIVE)
def test_results_do_not_depend_on_partition_count(spark, name, partitions):
    base = data_dir("sf0.01")
    run, sql = CASES[name]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_same(run(spark, base), sql, base)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
