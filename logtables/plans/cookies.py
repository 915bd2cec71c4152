"""Activity reports over the cookie access log.

Each report has a DataFrame-level form (``*_of``) that takes the raw log
lines, and a table-level form that reads ``cookie_lines`` from a folder of
Parquet tables. Visits are lines with a non-empty cookie and a valid
``yyyy-MM-dd`` day (see ``sources.logs.cookie_visits``).

Skew: the all-zero cookie may hold a large share of the log. Every report
first reduces to distinct (cookie, day) pairs with a partial aggregation, so
a hot cookie contributes at most one row per day to any later shuffle,
window or join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtables.operators.aggregates import count_by_key, latest_by_key
from logtables.operators.ordering import top_n
from logtables.sources.logs import cookie_days, cookie_keys, cookie_visits, impressions, parse_cookie_lines
from logtables.sources.log_sql import COOKIE_CTES, IMPRESSION_CTES, with_ctes
from logtables.sources.tables import read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cookie_lines")


def visit_days(lines: DataFrame) -> DataFrame:
    """Distinct (cookie, day) visits with the visits of each, ``n_visits``."""
    return (
        cookie_visits(lines)
        .groupBy("cookie", "day")
        .agg(F.count(F.lit(1)).alias("n_visits"))
    )


# ------------------------------------------------------------ daily activity

def daily_active_cookies_of(lines: DataFrame) -> DataFrame:
    return (
        visit_days(lines)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_cookies"), F.sum("n_visits").alias("n_visits"))
    )


def daily_active_cookies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: distinct cookies with a visit and the visits, repeats included."""
    return daily_active_cookies_of(_lines(spark, base_dir))


def new_cookies_per_day_of(lines: DataFrame) -> DataFrame:
    first = visit_days(lines).groupBy("cookie").agg(F.min("day").alias("day"))
    return first.groupBy("day").agg(F.count(F.lit(1)).alias("n_new"))


def new_cookies_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: cookies whose earliest visit over the whole log falls on it."""
    return new_cookies_per_day_of(_lines(spark, base_dir))


def cookie_retention_cohorts_of(lines: DataFrame) -> DataFrame:
    per_cookie = Window.partitionBy("cookie")
    active = visit_days(lines).select(
        "cookie", "day", F.min("day").over(per_cookie).alias("cohort")
    )
    cells = active.groupBy("cohort", F.datediff("day", "cohort").alias("offset")).agg(
        F.count(F.lit(1)).alias("n_active")
    )
    per_cohort = Window.partitionBy("cohort")
    size = F.max(F.when(F.col("offset") == 0, F.col("n_active"))).over(per_cohort)
    return cells.select(
        "cohort", F.col("offset").cast("int").alias("offset"), size.alias("cohort_size"), "n_active"
    )


def cookie_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohorts by first visit day, with the members active on each later day."""
    return cookie_retention_cohorts_of(_lines(spark, base_dir))


def returning_cookies_per_day_of(lines: DataFrame) -> DataFrame:
    by_cookie = Window.partitionBy("cookie").orderBy("day")
    prev = F.lag("day").over(by_cookie)
    flagged = visit_days(lines).select(
        "day", (F.coalesce(F.datediff("day", prev) == 1, F.lit(False))).alias("returning")
    )
    return flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_cookies"), F.count_if("returning").alias("n_returning")
    )


def returning_cookies_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: active cookies and those also active the calendar day before."""
    return returning_cookies_per_day_of(_lines(spark, base_dir))


# ------------------------------------------------------------ per cookie

def cookie_lifespans_of(lines: DataFrame) -> DataFrame:
    return visit_days(lines).groupBy("cookie").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("active_days"),
        F.sum("n_visits").alias("n_visits"),
    )


def cookie_lifespans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cookie: first and last visit day, distinct active days and visits."""
    return cookie_lifespans_of(_lines(spark, base_dir))


DORMANT_AS_OF = dt.date(2026, 3, 14)


def dormant_cookies_of(lines: DataFrame, as_of: dt.date = DORMANT_AS_OF, quiet_days: int = 7) -> DataFrame:
    as_of_col = F.lit(as_of)
    last = (
        visit_days(lines)
        .where(F.col("day") <= as_of_col)
        .groupBy("cookie")
        .agg(F.max("day").alias("last_day"))
    )
    since = F.datediff(as_of_col, "last_day")
    return last.where(since > quiet_days).select(
        "cookie", "last_day", since.cast("int").alias("days_since")
    )


def dormant_cookies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cookies without a visit in the 7 days up to 2026-03-14, with their last day."""
    return dormant_cookies_of(_lines(spark, base_dir))


def cookie_counts_of(lines: DataFrame) -> DataFrame:
    """Lines per cookie over lines with at least one field (the per-cookie count)."""
    return count_by_key(cookie_keys(lines).select("cookie"), "cookie")


def cookie_activity_histogram_of(lines: DataFrame) -> DataFrame:
    counts = cookie_counts_of(lines)
    return counts.groupBy(F.col("n").alias("lines_per_cookie")).agg(
        F.count(F.lit(1)).alias("n_cookies")
    )


def cookie_activity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many cookies have exactly n log lines, for each n present."""
    return cookie_activity_histogram_of(_lines(spark, base_dir))


def top_cookies_of(lines: DataFrame, n: int = 100) -> DataFrame:
    ranked = top_n(cookie_counts_of(lines), [F.col("n").desc(), F.col("cookie").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "cookie", "n")


def top_cookies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 cookies with the most lines, ties broken by cookie bytes."""
    return top_cookies_of(_lines(spark, base_dir))


def cookie_line_quarantine_of(lines: DataFrame) -> DataFrame:
    return (
        parse_cookie_lines(lines)
        .where(F.col("n_fields") < 2)
        .select("line_id", "file", F.col("n_fields").cast("int"))
    )


def cookie_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines the last-seen job cannot use: fewer than two tab-separated fields."""
    return cookie_line_quarantine_of(_lines(spark, base_dir))


# ------------------------------------------------------------ both logs

def cookie_log_impression_overlap_of(cookie_lines: DataFrame, impression_lines: DataFrame) -> DataFrame:
    log_side = cookie_visits(cookie_lines).select(
        "day", "cookie", F.lit(1).alias("in_log"), F.lit(0).alias("in_imp")
    )
    imp_side = (
        impressions(impression_lines, "day", "cookie", repeats=True)
        .where(F.col("cookie") != "")
        .select("day", "cookie", F.lit(0).alias("in_log"), F.lit(1).alias("in_imp"))
    )
    per_cookie = log_side.unionByName(imp_side).groupBy("day", "cookie").agg(
        F.max("in_log").alias("in_log"), F.max("in_imp").alias("in_imp")
    )
    both = (F.col("in_log") == 1) & (F.col("in_imp") == 1)
    return per_cookie.groupBy("day").agg(
        F.count_if(both).alias("n_both"),
        F.count_if((F.col("in_log") == 1) & (F.col("in_imp") == 0)).alias("n_log_only"),
        F.count_if((F.col("in_log") == 0) & (F.col("in_imp") == 1)).alias("n_impression_only"),
    )


def cookie_log_impression_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: cookies seen only in the cookie log, only in impressions, or in both."""
    return cookie_log_impression_overlap_of(
        _lines(spark, base_dir), read_table(spark, base_dir, "impression_lines")
    )


# ------------------------------------------------------------ the same, as SQL
# Plain-SQL statements of the reports above (DuckDB dialect, tables registered
# under their own names); the test suite checks the Spark plans against them.

DAILY_ACTIVE_COOKIES_SQL = with_ctes(COOKIE_CTES) + """
SELECT day, count(DISTINCT cookie) AS n_cookies, count(*) AS n_visits FROM cl_visits GROUP BY day"""

NEW_COOKIES_PER_DAY_SQL = with_ctes(COOKIE_CTES) + """
SELECT day, count(*) AS n_new FROM (SELECT cookie, min(day) AS day FROM cl_visits GROUP BY cookie) GROUP BY day"""

COOKIE_RETENTION_COHORTS_SQL = with_ctes(COOKIE_CTES) + """,
firsts AS (SELECT cookie, min(day) AS cohort FROM cl_visits GROUP BY cookie),
act AS (SELECT DISTINCT v.cookie, f.cohort, (v.day - f.cohort)::INTEGER AS "offset"
        FROM cl_visits v JOIN firsts f USING (cookie)),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT a.cohort, a."offset", s.cohort_size, count(*) AS n_active
FROM act a JOIN sizes s USING (cohort) GROUP BY a.cohort, a."offset", s.cohort_size"""

COOKIE_ACTIVITY_HISTOGRAM_SQL = with_ctes(COOKIE_CTES) + """
SELECT n AS lines_per_cookie, count(*) AS n_cookies
FROM (SELECT cookie, count(*) AS n FROM cl_keys GROUP BY cookie) GROUP BY n"""

TOP_COOKIES_SQL = with_ctes(COOKIE_CTES) + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, cookie) AS INTEGER) AS rank, cookie, n
FROM (SELECT cookie, count(*) AS n FROM cl_keys GROUP BY cookie)
ORDER BY n DESC, cookie LIMIT 100"""

COOKIE_LIFESPANS_SQL = with_ctes(COOKIE_CTES) + """
SELECT cookie, min(day) AS first_day, max(day) AS last_day,
       CAST(count(DISTINCT day) AS INTEGER) AS active_days, count(*) AS n_visits
FROM cl_visits GROUP BY cookie"""

DORMANT_COOKIES_SQL = with_ctes(COOKIE_CTES) + """
SELECT cookie, last_day, CAST(DATE '2026-03-14' - last_day AS INTEGER) AS days_since
FROM (SELECT cookie, max(day) AS last_day FROM cl_visits WHERE day <= DATE '2026-03-14' GROUP BY cookie)
WHERE last_day <= DATE '2026-03-14' - 8"""

RETURNING_COOKIES_PER_DAY_SQL = with_ctes(COOKIE_CTES) + """,
d AS (SELECT DISTINCT cookie, day FROM cl_visits)
SELECT a.day, count(*) AS n_cookies, count(b.cookie) AS n_returning
FROM d a LEFT JOIN d b ON a.cookie = b.cookie AND b.day = a.day - 1
GROUP BY a.day"""

COOKIE_LINE_QUARANTINE_SQL = with_ctes(COOKIE_CTES) + """
SELECT line_id, file, CAST(len(f) AS INTEGER) AS n_fields FROM cl_parsed WHERE len(f) < 2"""

COOKIE_LOG_IMPRESSION_OVERLAP_SQL = with_ctes(COOKIE_CTES, IMPRESSION_CTES) + """,
l AS (SELECT DISTINCT day, cookie FROM cl_visits),
i AS (SELECT DISTINCT day, cookie FROM il_imps WHERE cookie <> ''),
j AS (SELECT coalesce(l.day, i.day) AS day, l.cookie IS NOT NULL AS in_l, i.cookie IS NOT NULL AS in_i
      FROM l FULL OUTER JOIN i ON l.day = i.day AND l.cookie = i.cookie)
SELECT day, count(*) FILTER (WHERE in_l AND in_i) AS n_both,
       count(*) FILTER (WHERE in_l AND NOT in_i) AS n_log_only,
       count(*) FILTER (WHERE in_i AND NOT in_l) AS n_impression_only
FROM j GROUP BY day"""

COOKIE_COUNTS_SQL = with_ctes(COOKIE_CTES) + """
SELECT cookie, count(*) AS n FROM cl_keys GROUP BY cookie"""

LAST_SEEN_DAY_COUNTS_SQL = with_ctes(COOKIE_CTES) + """
SELECT day, count(*) AS n FROM (SELECT cookie, max(day) AS day FROM cl_days GROUP BY cookie) GROUP BY day"""


# ------------------------------------------------------------ last-seen intermediate

def latest_day_per_cookie_of(lines: DataFrame) -> DataFrame:
    return latest_by_key(cookie_days(lines).select("cookie", "day"), "cookie", "day")


def latest_day_per_cookie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cookie's last-seen day (greatest day string), day first: the last-seen job's intermediate."""
    return latest_day_per_cookie_of(_lines(spark, base_dir))


LATEST_DAY_PER_COOKIE_SQL = with_ctes(COOKIE_CTES) + """
SELECT max(day) AS day, cookie FROM cl_days GROUP BY cookie"""
