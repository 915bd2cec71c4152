"""Command line: run a report over a folder of tables, or a job on its own inputs.

    python -m logtables list
    python -m logtables run daily_active_cookies /data/logs --show 20
    python -m logtables run top_cookies /data/logs --out /out/top_cookies
    python -m logtables job cookie_count_job lines=text:/logs/2026-03/*.log out=/out/counts
    python -m logtables job impression_table_load_job lines=text:/logs/ads table=test quarantine_out=/out/bad
    python -m logtables job streaming_word_counts source=/landing checkpoint=/state/words out=/out/words

``--out`` writes the result as Parquet (refusing an existing folder);
otherwise the first rows are printed. A job takes ``name=value`` for each of
its parameters; an input is ``text:`` or ``parquet:`` and a path. The session
takes its settings from ``spark-submit``/``spark-defaults``;
``spark.checkpoint.dir`` must name shared storage for whatever checkpoints.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logtables.plans import campaigns, catalog, connections, cookies, erasure, households, impressions, intake, inventory, jobs, models, pairs, profiles, sketches, words
from logtables.sources.tables import read_lines
from logtables.streaming import jobs as streaming

REPORTS = {
    name: getattr(module, name)
    for module, names in [
        (cookies, ["daily_active_cookies", "new_cookies_per_day", "cookie_retention_cohorts",
                   "cookie_activity_histogram", "top_cookies", "cookie_lifespans", "dormant_cookies",
                   "returning_cookies_per_day", "cookie_log_impression_overlap", "cookie_line_quarantine",
                   "latest_day_per_cookie"]),
        (impressions, ["impressions_by_profile_segment", "impressions_per_media_day", "impressions_per_place_day",
                       "media_reach_frequency", "frequency_cap_violations", "hourly_impressions",
                       "media_audience_overlap", "cookie_sessions", "session_stats_per_day",
                       "campaign_spend_per_day", "burst_cookies", "sampled_impressions",
                       "impression_distinct_records", "impression_line_quarantine",
                       "impression_row_key_collisions", "impression_row_key_conflicts",
                       "impression_duplicate_lines", "impression_field_profile", "late_impression_report",
                       "placement_click_rate_by_hour", "busy_ips", "robot_cookie_flags"]),
        (pairs, ["pair_values_by_key", "pair_value_pages", "pair_key_stats", "pair_median_per_key", "pair_top_values_per_key",
                 "pair_line_quarantine"]),
        (words, ["top_words", "word_document_frequency", "word_bigram_counts", "normalized_word_count",
                 "word_length_distribution", "text_file_stats", "approx_top_words", "file_keywords"]),
        (sketches, ["approx_daily_active_cookies", "approx_media_reach", "approx_cookie_count_quantiles"]),
        (households, ["cookie_household_components"]),
        (connections, ["cookie_ip_churn"]),
        (inventory, ["media_inventory_forecast"]),
        (campaigns, ["advertiser_delivery_statement", "click_rate_by_exposure", "visit_campaign_attribution",
                     "impression_segment_at_event_time"]),
        (models, ["cookie_segments_kmeans", "cookie_return_model", "click_probability_model"]),
        (profiles, ["profile_scan", "profile_row_lookup", "profile_cell_export", "profile_family_validation",
                    "profile_table_stats", "profile_snapshot_diff", "profile_wide_rows"]),
        (catalog, ["keyed_table_create", "keyed_table_drop"]),
    ]
    for name in names
}
REPORTS.update({
    "cookie_count_job": jobs.cookie_count_run,
    "last_seen_day_job": jobs.last_seen_day_run,
    "pair_group_report_job": jobs.pair_group_report_run,
    "impression_table_load_job": jobs.impression_table_load_run,
    "word_count_table_load_job": jobs.word_count_table_load_run,
    "word_index_table_load_job": jobs.word_index_table_load_run,
    "impression_typed_table_job": campaigns.impression_typed_table_run,
})

JOBS = {
    job.__name__: job
    for job in (
        jobs.cookie_count_job, jobs.last_seen_day_job, jobs.pair_group_report_job, jobs.impression_table_load_job,
        jobs.word_count_table_load_job, jobs.word_index_table_load_job, campaigns.impression_typed_table_job,
        profiles.apply_changes_job, profiles.activity_upsert_job, profiles.address_upsert_job, profiles.delete_rows_job, profiles.retain_versions_job,
        erasure.cookie_erasure_job,
        intake.log_folder_intake_job,
        streaming.cookie_count_incremental_job, streaming.last_seen_incremental_job,
        streaming.streaming_daily_active_cookies, streaming.streaming_first_seen_cookies, streaming.streaming_word_counts,
        streaming.streaming_media_hourly_counts, streaming.streaming_cookie_sessions, streaming.streaming_impression_dedup,
        streaming.impression_table_stream_load_job, streaming.streaming_profile_changes_apply,
    )
}


def read_input(spark: SparkSession, value: str) -> DataFrame:
    """Lines of ``text:PATH`` or rows of ``parquet:PATH``."""
    kind, _, path = value.partition(":")
    if kind not in ("text", "parquet"):
        raise ValueError(f"an input starts with text: or parquet:, not {value}")
    return read_lines(spark, path) if kind == "text" else spark.read.parquet(path)


def run_job(spark: SparkSession, job: Callable[..., DataFrame], settings: list[str]) -> DataFrame:
    """Call a job with ``name=value`` settings, each read as its parameter's type."""
    types = {name: str(p.annotation) for name, p in inspect.signature(job).parameters.items()}
    given = {"spark": spark} if "spark" in types else {}
    for setting in settings:
        name, _, value = setting.partition("=")
        kind = types.get(name, "")
        given[name] = read_input(spark, value) if kind.startswith("DataFrame") else int(value) if kind.startswith("int") else value
    return job(**given)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="logtables")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report", choices=sorted(REPORTS))
    run.add_argument("tables", help="folder holding one <table>.parquet per table")
    job = sub.add_parser("job", help="run one job on its own inputs and outputs")
    job.add_argument("job", choices=sorted(JOBS))
    job.add_argument("settings", nargs="*", metavar="name=value")
    for command in (run, job):
        command.add_argument("--out", help="write the result here as Parquet")
        command.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    if args.command == "list":
        described = JOBS | REPORTS
        for name in sorted(described):
            doc = (described[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    from logtables.session import build_session

    spark = build_session()
    result = run_job(spark, JOBS[args.job], args.settings) if args.command == "job" else REPORTS[args.report](spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
