"""Sessionisation of event streams by an inactivity gap.

A new session starts at a key's first event and wherever the gap from the
previous event exceeds ``gap_seconds``; events at most ``gap_seconds`` apart
share a session.

The plan never sends all events of one key to one task. Events are first
folded into time buckets one gap wide, per key, with an ordinary (partially
pre-aggregated) ``groupBy``: all events of one bucket are at most a gap apart,
so they always share a session. Only the bucket summaries - at most one per
key and gap-length of time - are ordered per key with a window that links a
bucket to the previous one when the gap between them is small enough. A key
holding a third of all events therefore costs a window over its active
buckets, not over its events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtables.functions.text import utc_day

SESSION_GAP_SECONDS = 30 * 60


def utc_date(ts_col):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return utc_day(ts_col)


def bucket_summaries(events: DataFrame, key: str, ts_col: str, gap_seconds: int = SESSION_GAP_SECONDS, weight_col: str | None = None) -> DataFrame:
    """(key, bucket) -> first, last event time and events, one bucket per gap of time."""
    secs = F.unix_micros(ts_col)
    bucket = F.floor(secs / F.lit(gap_seconds * 1_000_000)).alias("_bucket")
    weight = F.col(weight_col) if weight_col else F.lit(1)
    return events.groupBy(key, bucket).agg(
        F.min(ts_col).alias("_first"), F.max(ts_col).alias("_last"), F.sum(weight).alias("_n")
    )


def link_buckets(buckets: DataFrame, key: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge a key's bucket summaries into sessions.

    Output: key, session_start, session_end, n_impressions.
    """
    w = Window.partitionBy(key).orderBy("_first")
    prev_last = F.lag("_last").over(w)
    gap = F.unix_micros("_first") - F.unix_micros(prev_last)
    starts = F.when(prev_last.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0)
    numbered = buckets.withColumn("_new", starts).withColumn(
        "_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(key, "_sid").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_n").cast("long").alias("n_impressions"),
    ).drop("_sid")


def sessionize(events: DataFrame, key: str = "cookie", ts_col: str = "event_ts", gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session: key, session_start, session_end, n_impressions."""
    return link_buckets(bucket_summaries(events, key, ts_col, gap_seconds), key, gap_seconds)


def session_stats_per_day(sessions: DataFrame) -> DataFrame:
    """Per UTC date of session start: sessions, mean length in seconds, mean events."""
    length = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1_000_000.0)
    return sessions.groupBy(utc_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.avg(length).alias("mean_seconds"),
        F.avg("n_impressions").cast("double").alias("mean_impressions"),
    )
