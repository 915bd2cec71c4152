"""Reports over the ad-server impression log.

Most reports count *impressions*: distinct trimmed lines with at least 26
fields and a valid ``yyyyMMddHHmmss`` event time (``sources.logs.impressions``).
Reports about the log's own quality (quarantine, repeats, field profile,
lateness) work on the raw lines instead.

Skew: the all-zero cookie holds about a tenth of the log and robot cookies
fire bursts at one second. Per-cookie figures are reduced with a partial
aggregation on (group, cookie) before they are shuffled to their group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.functions.text import jtrim, utc_hour_of_day
from logtables.operators.aggregates import count_by_key, distinct_count_by, distinct_records
from logtables.operators.cells import with_row_key
from logtables.operators.sessions import session_stats_per_day as summarise_sessions
from logtables.operators.sessions import sessionize
from logtables.operators.similarity import jaccard_neighbours
from logtables.sources.logs import (
    IMPRESSION_MIN_FIELDS,
    impressions,
    parse_impression_lines,
    wide_impressions,
)
from logtables.sources.log_sql import IMPRESSION_CTES, with_ctes
from logtables.sources.tables import read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "impression_lines")


def _is_click():
    return F.col("event_type") == "click"


# ------------------------------------------------------------ traffic

def impressions_per_media_day_of(lines: DataFrame) -> DataFrame:
    return distinct_count_by(
        impressions(lines, "day", "media_id", "cookie"), ["day", "media_id"], "cookie", "n_cookies", "n_impressions"
    ).select("day", "media_id", "n_impressions", "n_cookies")


def impressions_per_media_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and media: impressions and distinct cookies reached."""
    return impressions_per_media_day_of(_lines(spark, base_dir))


def impressions_per_place_day_of(lines: DataFrame) -> DataFrame:
    return impressions(lines, "day", "place_id", "event_type").groupBy("day", "place_id").agg(
        F.count(F.lit(1)).alias("n_impressions"), F.count_if(_is_click()).alias("n_clicks")
    )


def impressions_per_place_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and placement: impressions and clicks."""
    return impressions_per_place_day_of(_lines(spark, base_dir))


def media_reach_frequency_of(lines: DataFrame) -> DataFrame:
    per = distinct_count_by(impressions(lines, "media_id", "cookie"), ["media_id"], "cookie", "reach", "n_impressions")
    return per.select(
        "media_id", "reach", "n_impressions",
        (F.col("n_impressions") / F.col("reach")).cast("double").alias("frequency"),
    )


def media_reach_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per media: distinct cookies reached, impressions and impressions per cookie."""
    return media_reach_frequency_of(_lines(spark, base_dir))


FREQUENCY_CAP = 20


def frequency_cap_violations_of(lines: DataFrame, cap: int = FREQUENCY_CAP) -> DataFrame:
    counts = impressions(lines, "cookie", "media_id", "day").groupBy("cookie", "media_id", "day").agg(
        F.count(F.lit(1)).alias("n_impressions")
    )
    return counts.where(F.col("n_impressions") > cap)


def frequency_cap_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """(cookie, media, day) combinations served more than 20 impressions."""
    return frequency_cap_violations_of(_lines(spark, base_dir))


def hourly_impressions_of(lines: DataFrame) -> DataFrame:
    per_cookie = impressions(lines, "hour", "cookie", "event_type").groupBy("hour", "cookie").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(_is_click()).alias("_clicks")
    )
    return per_cookie.groupBy("hour").agg(
        F.sum("_n").alias("n_impressions"),
        F.sum("_clicks").alias("n_clicks"),
        F.count(F.lit(1)).alias("n_cookies"),
    )


def hourly_impressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC hour: impressions, clicks and distinct cookies."""
    return hourly_impressions_of(_lines(spark, base_dir))


# Winning prices are plain decimals: an optional sign, digits, an optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def campaign_spend_per_day_of(lines: DataFrame) -> DataFrame:
    served = impressions(lines, "campaign", "day", "event_type", "win_price").where(F.col("event_type") == "imp")
    price = F.when(
        F.col("win_price").rlike(PLAIN_DECIMAL), F.col("win_price").try_cast("decimal(38,12)")
    )
    return served.groupBy("campaign", "day").agg(
        F.count(F.lit(1)).alias("n_impressions"),
        F.coalesce(F.sum(price), F.lit(0)).cast("double").alias("spend"),
    )


def campaign_spend_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign and day: served impressions and the sum of winning prices."""
    return campaign_spend_per_day_of(_lines(spark, base_dir))


BURST_THRESHOLD = 5


def burst_cookies_of(lines: DataFrame, threshold: int = BURST_THRESHOLD) -> DataFrame:
    per_second = impressions(lines, "cookie", "event_ts").groupBy("cookie", "event_ts").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_cookie = per_second.groupBy("cookie").agg(
        F.count_if(F.col("_n") >= threshold).alias("burst_seconds"),
        F.max("_n").alias("max_per_second"),
        F.sum("_n").alias("n_impressions"),
    )
    return per_cookie.where(F.col("burst_seconds") > 0)


def burst_cookies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cookies firing five or more impressions within one second."""
    return burst_cookies_of(_lines(spark, base_dir))


def impressions_by_profile_segment_of(lines: DataFrame, cells: DataFrame) -> DataFrame:
    """Impressions and cookies per profile segment (``info:segment``) and day.

    Impressions are reduced to (cookie, day) counts before the join, so the
    hot cookie joins as a handful of rows; the segment side is one row per
    profile, and adaptive execution broadcasts it only when it is small.
    """
    per_cookie_day = impressions(lines, "cookie", "day").groupBy("cookie", "day").agg(
        F.count(F.lit(1)).alias("_n")
    )
    segments = (
        cells.where((F.col("family") == "info") & (F.col("qualifier") == "segment"))
        .groupBy("row_key")
        .agg(F.max_by("value", "ts").alias("segment"))
    )
    joined = per_cookie_day.join(
        segments, per_cookie_day["cookie"] == segments["row_key"], "left"
    )
    return joined.groupBy("segment", "day").agg(
        F.sum("_n").alias("n_impressions"), F.count(F.lit(1)).alias("n_cookies")
    )


def impressions_by_profile_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per profile segment and day: impressions and distinct cookies."""
    return impressions_by_profile_segment_of(
        _lines(spark, base_dir), read_table(spark, base_dir, "cell_versions")
    )


# ------------------------------------------------------------ log quality

def impression_distinct_records_of(lines: DataFrame) -> DataFrame:
    return distinct_records(wide_impressions(lines), ["cookie", "event_time", "media_id", "place_id"])


def impression_distinct_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (cookie, event_time, media_id, place_id) records of wide lines."""
    return impression_distinct_records_of(_lines(spark, base_dir))


def impression_line_quarantine_of(lines: DataFrame) -> DataFrame:
    parsed = parse_impression_lines(lines)
    reason = F.when(F.col("n_fields") < IMPRESSION_MIN_FIELDS, "short").when(
        F.get("fields", 25) == "", "empty_place"
    )
    return (
        parsed.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("line_id", "file", "reason", F.col("n_fields").cast("int"))
    )


def impression_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines the table load rejects: short (< 26 fields) or with an empty place id."""
    return impression_line_quarantine_of(_lines(spark, base_dir))


def impression_row_key_collisions_of(lines: DataFrame) -> DataFrame:
    pairs = wide_impressions(lines).select("cookie", "event_time").distinct()
    keyed = count_by_key(with_row_key(pairs, ["cookie", "event_time"]), "row_key", "n_pairs")
    return keyed.where(F.col("n_pairs") >= 2)


def impression_row_key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row keys that several distinct (cookie, event_time) pairs concatenate to."""
    return impression_row_key_collisions_of(_lines(spark, base_dir))


def impression_row_key_conflicts_of(lines: DataFrame) -> DataFrame:
    records = (
        wide_impressions(lines)
        .where(F.col("place_id") != "")
        .select(F.concat("cookie", "event_time").alias("row_key"), "media_id", "place_id")
        .distinct()
    )
    per_key = records.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.max(F.struct("media_id", "place_id")).alias("_best"),
    )
    return per_key.where(F.col("n_records") >= 2).select(
        "row_key", "n_records", F.col("_best.media_id").alias("media_id"),
        F.col("_best.place_id").alias("place_id"),
    )


def impression_row_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row keys holding several distinct (media_id, place_id) records, and the kept one."""
    return impression_row_key_conflicts_of(_lines(spark, base_dir))


def impression_duplicate_lines_of(lines: DataFrame) -> DataFrame:
    """Lines per file and repeats of an earlier line (smaller line_id) anywhere.

    The first copy of each distinct line is found with a partial ``min_by``
    aggregation, so a line repeated very often (blank lines) never sends its
    copies to one task; no join on the line text is needed.
    """
    per_file = lines.groupBy("file").agg(F.count(F.lit(1)).alias("n_lines"))
    firsts = (
        lines.groupBy("line")
        .agg(F.min_by("file", "line_id").alias("file"))
        .groupBy("file")
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    return per_file.join(firsts, "file", "left").select(
        "file", "n_lines", (F.col("n_lines") - F.coalesce("_firsts", F.lit(0))).alias("n_repeats")
    )


def impression_duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source file: lines, and lines repeating an earlier line of the log."""
    return impression_duplicate_lines_of(_lines(spark, base_dir))


PROFILED_POSITIONS = 26


def impression_field_profile_of(lines: DataFrame, positions: int = PROFILED_POSITIONS) -> DataFrame:
    wide = parse_impression_lines(lines).where(F.col("n_fields") >= IMPRESSION_MIN_FIELDS)
    cells = wide.select(F.posexplode(F.slice("fields", 1, positions)).alias("position", "value"))
    per_value = cells.groupBy("position", "value").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy(F.col("position").cast("int").alias("position")).agg(
        F.sum("_n").alias("n_lines"),
        F.coalesce(F.sum(F.when(F.col("value") == "", F.col("_n"))), F.lit(0)).alias("n_empty"),
        F.count(F.lit(1)).alias("n_distinct"),
    )


def impression_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per position 0-25: valid lines, empty values and distinct values."""
    return impression_field_profile_of(_lines(spark, base_dir))


LATE_AFTER_SECONDS = 24 * 3600


def late_impression_report_of(lines: DataFrame) -> DataFrame:
    timed = wide_impressions(lines).where(F.col("event_ts").isNotNull())
    late = (F.unix_micros("received") - F.unix_micros("event_ts")) > LATE_AFTER_SECONDS * 1_000_000
    return timed.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(late).alias("n_late")
    )


def late_impression_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event day: lines, and lines that arrived over 24 hours after the event."""
    return late_impression_report_of(_lines(spark, base_dir))


# Sampling rate and seed of the exploration sample.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def sampled_impressions_of(lines: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """A uniform sample of distinct trimmed lines, each kept with ``fraction``.

    The keep decision is a seeded hash of the trimmed line, not a random draw:
    every copy of an item gets the same decision, so the sample is taken
    before the dedup (only the kept share of the log is shuffled) and a retried
    task keeps exactly the same items. The smallest line_id of each kept item
    is still exact, because all of its copies are kept.
    """
    trimmed = lines.select(jtrim("line").alias("line"), "line_id")
    bucket = F.pmod(F.xxhash64(F.lit(seed), "line"), F.lit(1 << 30))
    kept = trimmed.where(bucket < F.lit(int(fraction * (1 << 30))))
    return kept.groupBy("line").agg(F.min("line_id").alias("line_id")).select("line_id", "line")


def sampled_impressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 1% uniform sample of distinct impression lines."""
    return sampled_impressions_of(_lines(spark, base_dir))


# ------------------------------------------------------------ sessions

def cookie_sessions_of(lines: DataFrame) -> DataFrame:
    return sessionize(impressions(lines, "cookie", "event_ts").select("cookie", "event_ts"), "cookie", "event_ts")


def cookie_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cookie's impressions split into sessions at gaps over 30 minutes."""
    return cookie_sessions_of(_lines(spark, base_dir))


def session_stats_per_day_of(lines: DataFrame) -> DataFrame:
    return summarise_sessions(cookie_sessions_of(lines))


def session_stats_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of session start: sessions, mean seconds and mean impressions."""
    return session_stats_per_day_of(_lines(spark, base_dir))


# ------------------------------------------------------------ the same, as SQL
# Plain-SQL statements of the reports above (DuckDB dialect, tables registered
# under their own names); the test suite checks the Spark plans against them.

IMPRESSIONS_PER_MEDIA_DAY_SQL = with_ctes(IMPRESSION_CTES) + """
SELECT day, media_id, count(*) AS n_impressions, count(DISTINCT cookie) AS n_cookies
FROM il_imps GROUP BY day, media_id"""

IMPRESSIONS_PER_PLACE_DAY_SQL = with_ctes(IMPRESSION_CTES) + """
SELECT day, place_id, count(*) AS n_impressions, count(*) FILTER (WHERE event_type = 'click') AS n_clicks
FROM il_imps GROUP BY day, place_id"""

MEDIA_REACH_FREQUENCY_SQL = with_ctes(IMPRESSION_CTES) + """
SELECT media_id, count(DISTINCT cookie) AS reach, count(*) AS n_impressions,
       count(*) / count(DISTINCT cookie) AS frequency
FROM il_imps GROUP BY media_id"""

FREQUENCY_CAP_VIOLATIONS_SQL = with_ctes(IMPRESSION_CTES) + """
SELECT cookie, media_id, day, count(*) AS n_impressions FROM il_imps
GROUP BY cookie, media_id, day HAVING count(*) > 20"""

HOURLY_IMPRESSIONS_SQL = with_ctes(IMPRESSION_CTES) + """
SELECT hour, count(*) AS n_impressions, count(*) FILTER (WHERE event_type = 'click') AS n_clicks,
       count(DISTINCT cookie) AS n_cookies
FROM il_imps GROUP BY hour"""

CAMPAIGN_SPEND_PER_DAY_SQL = with_ctes(IMPRESSION_CTES) + r"""
SELECT campaign, day, count(*) AS n_impressions,
       coalesce(sum(CASE WHEN regexp_full_match(win_price, '[+-]?[0-9]+(\.[0-9]+)?')
                         THEN CAST(win_price AS DECIMAL(38, 12)) END), 0)::DOUBLE AS spend
FROM il_imps WHERE event_type = 'imp' GROUP BY campaign, day"""

BURST_COOKIES_SQL = with_ctes(IMPRESSION_CTES) + """,
s AS (SELECT cookie, ts, count(*) AS n FROM il_imps GROUP BY cookie, ts)
SELECT cookie, count(*) FILTER (WHERE n >= 5) AS burst_seconds, max(n) AS max_per_second,
       sum(n)::BIGINT AS n_impressions
FROM s GROUP BY cookie HAVING count(*) FILTER (WHERE n >= 5) > 0"""

IMPRESSION_DISTINCT_RECORDS_SQL = with_ctes(IMPRESSION_CTES) + """
SELECT DISTINCT cookie, event_time, media_id, place_id FROM il_wide"""

IMPRESSION_LINE_QUARANTINE_SQL = with_ctes(IMPRESSION_CTES) + """
SELECT line_id, file, CASE WHEN len(f) < 26 THEN 'short' ELSE 'empty_place' END AS reason,
       CAST(len(f) AS INTEGER) AS n_fields
FROM il_parsed WHERE len(f) < 26 OR f[26] = ''"""

IMPRESSION_ROW_KEY_COLLISIONS_SQL = with_ctes(IMPRESSION_CTES) + """
SELECT cookie || event_time AS row_key, count(*) AS n_pairs
FROM (SELECT DISTINCT cookie, event_time FROM il_wide) GROUP BY 1 HAVING count(*) >= 2"""

IMPRESSION_ROW_KEY_CONFLICTS_SQL = with_ctes(IMPRESSION_CTES) + """,
r AS (SELECT DISTINCT cookie || event_time AS row_key, media_id, place_id FROM il_wide WHERE place_id <> '')
SELECT row_key, count(*) OVER (PARTITION BY row_key) AS n_records, media_id, place_id FROM r
QUALIFY n_records >= 2
    AND row_number() OVER (PARTITION BY row_key ORDER BY media_id DESC, place_id DESC) = 1"""

IMPRESSION_DUPLICATE_LINES_SQL = """
WITH r AS (SELECT file, line_id > min(line_id) OVER (PARTITION BY line) AS rep FROM impression_lines)
SELECT file, count(*) AS n_lines, count(*) FILTER (WHERE rep) AS n_repeats FROM r GROUP BY file"""

IMPRESSION_FIELD_PROFILE_SQL = with_ctes(IMPRESSION_CTES) + """,
c AS (SELECT unnest(range(26)) AS position, f FROM il_parsed WHERE len(f) >= 26),
v AS (SELECT position, f[position + 1] AS value FROM c)
SELECT CAST(position AS INTEGER) AS position, count(*) AS n_lines,
       count(*) FILTER (WHERE value = '') AS n_empty, count(DISTINCT value) AS n_distinct
FROM v GROUP BY position"""

LATE_IMPRESSION_REPORT_SQL = with_ctes(IMPRESSION_CTES) + """
SELECT ts::DATE AS day, count(*) AS n_lines,
       count(*) FILTER (WHERE epoch(received) - epoch(ts) > 86400) AS n_late
FROM il_wide WHERE ts IS NOT NULL GROUP BY 1"""

COOKIE_SESSIONS_SQL = with_ctes(IMPRESSION_CTES) + """,
o AS (SELECT cookie, ts, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800
                              THEN 1 ELSE 0 END AS s
      FROM il_imps WINDOW w AS (PARTITION BY cookie ORDER BY ts)),
n AS (SELECT cookie, ts, sum(s) OVER (PARTITION BY cookie ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT cookie, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_impressions
FROM n GROUP BY cookie, sid"""

SESSION_STATS_PER_DAY_SQL = "WITH sessions AS (" + COOKIE_SESSIONS_SQL + """)
SELECT session_start::DATE AS day, count(*) AS n_sessions,
       avg(epoch(session_end) - epoch(session_start)) AS mean_seconds,
       avg(n_impressions) AS mean_impressions
FROM sessions GROUP BY 1"""

IMPRESSIONS_BY_PROFILE_SEGMENT_SQL = with_ctes(IMPRESSION_CTES) + """,
seg AS (SELECT row_key, value AS segment FROM cell_versions
        WHERE family = 'info' AND qualifier = 'segment'
        QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY ts DESC) = 1)
SELECT s.segment, i.day, count(*) AS n_impressions, count(DISTINCT i.cookie) AS n_cookies
FROM il_imps i LEFT JOIN seg s ON i.cookie = s.row_key GROUP BY s.segment, i.day"""


# ------------------------------------------------------------ audience overlap

AUDIENCE_NEIGHBOURS = 10


def media_audience_overlap_of(lines: DataFrame, k: int = AUDIENCE_NEIGHBOURS) -> DataFrame:
    ranked = jaccard_neighbours(impressions(lines, "cookie", "media_id", repeats=True), "cookie", "media_id", k)
    return ranked.select(
        F.col("item_a").alias("media_a"), "rank", F.col("item_b").alias("media_b"), "shared", "jaccard"
    )


def media_audience_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each media, the ten media whose cookie audiences overlap most (Jaccard)."""
    return media_audience_overlap_of(_lines(spark, base_dir))


MEDIA_AUDIENCE_OVERLAP_SQL = with_ctes(IMPRESSION_CTES) + """,
a AS (SELECT DISTINCT media_id, cookie FROM il_imps),
s AS (SELECT media_id, count(*) AS n FROM a GROUP BY media_id),
p AS (SELECT x.media_id AS media_a, y.media_id AS media_b, count(*) AS shared
      FROM a x JOIN a y ON x.cookie = y.cookie AND x.media_id <> y.media_id GROUP BY 1, 2),
j AS (SELECT p.media_a, p.media_b, p.shared, p.shared / (sa.n + sb.n - p.shared) AS jaccard
      FROM p JOIN s sa ON sa.media_id = p.media_a JOIN s sb ON sb.media_id = p.media_b)
SELECT media_a, CAST(row_number() OVER (PARTITION BY media_a ORDER BY jaccard DESC, shared DESC, media_b) AS INTEGER) AS rank,
       media_b, shared, jaccard
FROM j QUALIFY rank <= 10"""


# ------------------------------------------------------------ placement quality

def placement_click_rate_by_hour_of(lines: DataFrame) -> DataFrame:
    imps = impressions(lines, "place_id", "event_type", "event_ts").withColumn("hour_of_day", utc_hour_of_day("event_ts"))
    per = imps.groupBy("place_id", "hour_of_day").agg(
        F.count_if(F.col("event_type") == "imp").alias("n_impressions"),
        F.count_if(F.col("event_type") == "click").alias("n_clicks"),
    )
    rate = F.when(F.col("n_impressions") > 0, F.col("n_clicks") / F.col("n_impressions"))
    return per.select("place_id", "hour_of_day", "n_impressions", "n_clicks", rate.cast("double").alias("click_rate"))


def placement_click_rate_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per placement and UTC hour of day: served impressions, clicks and their ratio."""
    return placement_click_rate_by_hour_of(_lines(spark, base_dir))


PLACEMENT_CLICK_RATE_BY_HOUR_SQL = with_ctes(IMPRESSION_CTES) + """,
p AS (SELECT place_id, CAST(hour(ts) AS INTEGER) AS hour_of_day,
             count(*) FILTER (WHERE event_type = 'imp') AS n_impressions,
             count(*) FILTER (WHERE event_type = 'click') AS n_clicks
      FROM il_imps GROUP BY 1, 2)
SELECT place_id, hour_of_day, n_impressions, n_clicks,
       CASE WHEN n_impressions > 0 THEN n_clicks / n_impressions END AS click_rate FROM p"""


def busy_ips_of(lines: DataFrame, max_partners: int = 20) -> DataFrame:
    pairs = (
        wide_impressions(lines)
        .select("ip", "cookie")
        .where((F.col("cookie") != "") & (F.col("ip") != ""))
        .distinct()
    )
    per_ip = pairs.groupBy("ip").agg(F.count(F.lit(1)).alias("n_cookies"))
    return per_ip.where(F.col("n_cookies") > max_partners)


def busy_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    """IP addresses shared by more than 20 cookies (gateways, data centres), with their cookies."""
    return busy_ips_of(_lines(spark, base_dir))


BUSY_IPS_SQL = with_ctes(IMPRESSION_CTES) + """
SELECT f[2] AS ip, count(DISTINCT f[1]) AS n_cookies FROM il_wide
WHERE f[1] <> '' AND f[2] <> '' GROUP BY 1 HAVING count(DISTINCT f[1]) > 20"""


# ------------------------------------------------------------ traffic quality

ROBOT_MAX_IPS = 20


def robot_cookie_flags_of(lines: DataFrame, burst: int = BURST_THRESHOLD, max_ips: int = ROBOT_MAX_IPS) -> DataFrame:
    """Cookies showing automated traffic, with the signals behind each flag.

    Signals per cookie over distinct impressions: seconds holding ``burst`` or
    more impressions, distinct non-empty IPs (more than ``max_ips`` is a
    flag), and how many of its IPs are shared by more than ``max_ips`` cookies.
    Every per-cookie figure is an aggregation keyed by cookie, so the three
    signals join on one key with one row per cookie on each side.
    """
    imps = impressions(lines, "cookie", "ip", "event_ts")
    per_second = imps.groupBy("cookie", "event_ts").agg(F.count(F.lit(1)).alias("_n"))
    bursts = per_second.groupBy("cookie").agg(
        F.sum("_n").alias("n_impressions"), F.count_if(F.col("_n") >= burst).alias("burst_seconds")
    )
    links = imps.where(F.col("ip") != "").select("cookie", "ip").distinct()
    busy = links.groupBy("ip").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > max_ips).select("ip", F.lit(1).alias("_busy"))
    per_ip = links.join(busy, "ip", "left").groupBy("cookie").agg(
        F.count(F.lit(1)).alias("n_ips"), F.coalesce(F.sum("_busy"), F.lit(0)).cast("long").alias("n_busy_ips")
    )
    joined = bursts.join(per_ip, "cookie", "left").select(
        "cookie", "n_impressions", "burst_seconds",
        F.coalesce("n_ips", F.lit(0)).cast("long").alias("n_ips"),
        F.coalesce("n_busy_ips", F.lit(0)).cast("long").alias("n_busy_ips"),
    )
    flagged = (F.col("burst_seconds") > 0) | (F.col("n_ips") > max_ips)
    return joined.where(flagged)


def robot_cookie_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cookies with per-second bursts or more than 20 IPs, with their traffic signals."""
    return robot_cookie_flags_of(_lines(spark, base_dir))


ROBOT_COOKIE_FLAGS_SQL = with_ctes(IMPRESSION_CTES) + """,
s AS (SELECT cookie, ts, count(*) AS n FROM il_imps GROUP BY cookie, ts),
b AS (SELECT cookie, sum(n)::BIGINT AS n_impressions, count(*) FILTER (WHERE n >= 5) AS burst_seconds FROM s GROUP BY cookie),
l AS (SELECT DISTINCT cookie, ip FROM il_imps WHERE ip <> ''),
busy AS (SELECT ip FROM l GROUP BY ip HAVING count(*) > 20),
p AS (SELECT cookie, count(*) AS n_ips, count(busy.ip) AS n_busy_ips FROM l LEFT JOIN busy USING (ip) GROUP BY cookie)
SELECT b.cookie, n_impressions, burst_seconds, coalesce(n_ips, 0) AS n_ips, coalesce(n_busy_ips, 0) AS n_busy_ips
FROM b LEFT JOIN p USING (cookie)
WHERE burst_seconds > 0 OR coalesce(n_ips, 0) > 20"""
