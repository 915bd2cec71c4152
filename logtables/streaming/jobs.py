"""Incremental jobs over arriving log files (Structured Streaming).

Every job reads a folder where log files (Parquet files of lines, or any
file format Spark streams) arrive, keeps its state in the state store under
``checkpoint``, and ends in a table that equals the batch job's result over
everything that has arrived. Stopping a job and starting it again with the
same checkpoint resumes from the last committed micro-batch: no line is
counted twice or missed.

Jobs run with ``trigger(availableNow=True)`` by default: they process what has
arrived and stop, which suits scheduled incremental runs; pass another
trigger for a continuously running job.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtables.functions.text import compact_time_utc, iso_day, jtrim
from logtables.operators.cells import CELL_KEY, apply_changes, current_cells
from logtables.operators.sessions import SESSION_GAP_SECONDS, link_buckets
from logtables.sources import keyed_tables as kt
from logtables.sources.logs import (
    IMPRESSION_MIN_FIELDS,
    impression_columns,
    parse_cookie_lines,
    parse_impression_lines,
    with_parsed,
    words,
)
from logtables.sources.log_sql import COOKIE_CTES, IMPRESSION_CTES, with_ctes
from logtables.sources.log_sql import jtrim as jtrim_sql
from logtables.streaming.sinks import MERGE_EVERY, prepare_table, read_batch, read_current, upsert_batch

LINE_SCHEMA = "line_id BIGINT, file STRING, received TIMESTAMP, line STRING"
TEXT_SCHEMA = "line_id BIGINT, file STRING, line STRING"
CHANGE_SCHEMA = (
    "change_id BIGINT, kind STRING, row_key STRING, family STRING, qualifier STRING, "
    "ts BIGINT, value STRING"
)


def arrivals(spark: SparkSession, source: str, schema: str = LINE_SCHEMA, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``source``, oldest first.

    ``files_per_batch`` caps the files of one micro-batch (``None``: all that
    have arrived); every job below passes its own setting through.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(writer, checkpoint: str, trigger=None):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _ends(trigger) -> bool:
    """Whether a query with this trigger stops once it has read what has arrived."""
    return not trigger or bool({"availableNow", "once"} & trigger.keys())


def _await(*queries) -> None:
    """Wait until all queries have ended; the failure of any of them is raised."""
    running = list(queries)
    while running:
        running = [q for q in running if not q.awaitTermination(1)]


def _keep_current(rows: DataFrame, path: str, keys: list[str], checkpoint: str, trigger=None, added=None):
    """Start a query that keeps the table at ``path`` current with updated ``rows``.

    ``added`` is called with the id of each batch that has been added.
    """
    prepare_table(rows.sparkSession, path, rows.schema)

    def add(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, path, keys)
        if added:
            added(batch_id)

    return _start(rows.writeStream.outputMode("update").foreachBatch(add), checkpoint, trigger)


def _quarantine(df: DataFrame, path: str, checkpoint: str, trigger=None):
    return _start(df.writeStream.format("parquet").option("path", path), checkpoint, trigger)


# ------------------------------------------------------------ cookie log

def cookie_count_incremental_job(spark: SparkSession, source: str, checkpoint: str, out: str, quarantine_out: str, trigger=None, files_per_batch: int | None = None) -> DataFrame:
    """Keep lines-per-cookie counts current as cookie-log files arrive.

    Lines with no field go to ``quarantine_out``; the counts table at ``out``
    is updated in place after each micro-batch. Returns the counts.
    """
    parsed = parse_cookie_lines(arrivals(spark, source, files_per_batch=files_per_batch))
    counts = parsed.where(F.col("n_fields") >= 1).groupBy("cookie").agg(F.count(F.lit(1)).alias("n"))
    q1 = _keep_current(counts, out, ["cookie"], f"{checkpoint}/counts", trigger)
    q2 = _quarantine(
        parsed.where(F.col("n_fields") < 1).select("line_id", "file", "received", "line"),
        quarantine_out, f"{checkpoint}/quarantine", trigger,
    )
    _await(q1, q2)
    return read_current(spark, out, ["cookie"]).select("cookie", "n")


def last_seen_incremental_job(spark: SparkSession, source: str, checkpoint: str, out: str, quarantine_out: str, trigger=None, files_per_batch: int | None = None) -> DataFrame:
    """Maintain each cookie's last-seen day (greatest day string) as lines arrive.

    ``out`` holds one row per cookie; the result counts cookies per last-seen day.
    """
    parsed = parse_cookie_lines(arrivals(spark, source, files_per_batch=files_per_batch))
    latest = parsed.where(F.col("n_fields") >= 2).groupBy("cookie").agg(F.max("day").alias("day"))
    q1 = _keep_current(latest, out, ["cookie"], f"{checkpoint}/latest", trigger)
    q2 = _quarantine(
        parsed.where(F.col("n_fields") < 2).select("line_id", "file", "received", "line"),
        quarantine_out, f"{checkpoint}/quarantine", trigger,
    )
    _await(q1, q2)
    return read_current(spark, out, ["cookie"]).groupBy("day").agg(F.count(F.lit(1)).alias("n"))


def _clock(event_time):
    """The time by which state is closed: a line dated in the future counts as
    of its arrival, so that it closes nothing early."""
    return F.least(event_time, "received")


# Arrival delay after which a visit day no longer changes.
DAY_OPEN_FOR = "5 days"


def streaming_daily_active_cookies(spark: SparkSession, source: str, checkpoint: str, out: str, trigger=None, files_per_batch: int | None = None) -> DataFrame:
    """Distinct cookies and visits per visit day, late lines (within five days) included.

    State is one counter per (day, cookie), dropped once the day is closed.
    """
    parsed = parse_cookie_lines(arrivals(spark, source, files_per_batch=files_per_batch)).where(F.col("n_fields") >= 2)
    visits = (
        parsed.withColumn("day", iso_day("day"))
        .where((F.col("cookie") != "") & F.col("day").isNotNull())
        .withColumn("open_day", F.date_trunc("day", _clock(F.to_timestamp(F.col("day")))))
        .withWatermark("open_day", DAY_OPEN_FOR)
    )
    keys = ["open_day", "day", "cookie"]
    per_cookie = visits.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_visits"))
    _await(_keep_current(per_cookie, out, keys, f"{checkpoint}/days", trigger))
    return (
        read_current(spark, out, keys).groupBy("day", "cookie").agg(F.sum("n_visits").alias("n_visits"))
        .groupBy("day").agg(F.count(F.lit(1)).alias("n_cookies"), F.sum("n_visits").alias("n_visits"))
    )


def streaming_first_seen_cookies(spark: SparkSession, source: str, checkpoint: str, out: str, trigger=None, files_per_batch: int | None = None) -> DataFrame:
    """Each cookie once, with the line_id and arrival time of its first line.

    The state keeps the earliest (received, line_id) per cookie, so a
    re-delivered or late line never replaces an announcement.
    """
    parsed = parse_cookie_lines(arrivals(spark, source, files_per_batch=files_per_batch)).where(
        (F.col("n_fields") >= 1) & (F.col("cookie") != "")
    )
    first = parsed.groupBy("cookie").agg(F.min(F.struct("received", "line_id")).alias("_first"))
    rows = first.select("cookie", F.col("_first.line_id").alias("line_id"), F.col("_first.received").alias("received"))
    q = _keep_current(rows, out, ["cookie"], f"{checkpoint}/first", trigger)
    _await(q)
    return read_current(spark, out, ["cookie"]).select("cookie", "line_id", "received")


# ------------------------------------------------------------ text corpus

def streaming_word_counts(spark: SparkSession, source: str, checkpoint: str, out: str, trigger=None, files_per_batch: int | None = None) -> DataFrame:
    """Running counts of non-empty space-separated words; the table is updated in place."""
    tokens = words(arrivals(spark, source, TEXT_SCHEMA, files_per_batch)).select("word")
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    q = _keep_current(counts, out, ["word"], f"{checkpoint}/words", trigger)
    _await(q)
    return read_current(spark, out, ["word"]).select("word", "n")


# ------------------------------------------------------------ impression log

def _stream_impressions(lines: DataFrame) -> DataFrame:
    parsed = parse_impression_lines(lines).where(F.col("n_fields") >= IMPRESSION_MIN_FIELDS)
    timed = with_parsed(impression_columns(parsed), event_ts=compact_time_utc("event_time"))
    return timed.where(F.col("event_ts").isNotNull())


def _without_repeats(imps: DataFrame, open_for: str) -> DataFrame:
    """Drop re-delivered copies; the state holds a digest of each line."""
    return (
        imps.withColumn("clock", _clock("event_ts")).withColumn("digest", F.unhex(F.sha2("tline", 256)))
        .withWatermark("clock", open_for).dropDuplicatesWithinWatermark(["digest"])
    )


# Lines arriving later than this after their event are set aside.
LATE_AFTER = "24 hours"
LATE_AFTER_SECONDS = 24 * 3600


def streaming_media_hourly_counts(spark: SparkSession, source: str, checkpoint: str, out: str, late_out: str, dedup_out: str, trigger=None, files_per_batch: int | None = None) -> DataFrame:
    """Hourly impressions per media from arriving lines; late lines go to ``late_out``.

    Two chained queries: the first drops re-delivered copies (state per line,
    kept until its event hour is closed) and writes counted impressions to
    ``dedup_out``; the second counts them per (hour, media), closing each hour
    24 hours after it ends.
    """
    imps = _stream_impressions(arrivals(spark, source, files_per_batch=files_per_batch))
    late = (F.unix_micros("received") - F.unix_micros("event_ts")) > LATE_AFTER_SECONDS * 1_000_000
    q_late = _quarantine(
        imps.where(late).select("line_id", "file", "received", "tline", "event_ts", "media_id"),
        late_out, f"{checkpoint}/late", trigger,
    )
    counted = _without_repeats(imps.where(~late), LATE_AFTER).select("event_ts", "media_id", "clock")
    q_dedup = _start(
        counted.writeStream.format("parquet").option("path", dedup_out), f"{checkpoint}/dedup", trigger
    )
    if _ends(trigger):
        _await(q_late, q_dedup)
    deduped = spark.readStream.schema("event_ts TIMESTAMP, media_id STRING, clock TIMESTAMP").parquet(dedup_out)
    keys = ["hour", "media_id", "open_hour"]
    hourly = (
        deduped.withColumn("open_hour", F.date_trunc("hour", "clock")).withWatermark("open_hour", "25 hours")
        .groupBy(F.date_trunc("hour", "event_ts").alias("hour"), "media_id", "open_hour")
        .agg(F.count(F.lit(1)).alias("n_impressions"))
    )
    _await(q_late, q_dedup, _keep_current(hourly, out, keys, f"{checkpoint}/hourly", trigger))
    return read_current(spark, out, keys).groupBy("hour", "media_id").agg(F.sum("n_impressions").alias("n_impressions"))


# How long a session stays open for late lines.
SESSION_OPEN_FOR = "3 days"


def streaming_cookie_sessions(spark: SparkSession, source: str, checkpoint: str, out: str, dedup_out: str, trigger=None, files_per_batch: int | None = None) -> DataFrame:
    """Sessions (30-minute gap) of each cookie's impressions as lines arrive.

    Distinct impressions are folded into per-cookie buckets one gap wide
    (min, max, count), kept open three days for late lines; the sessions are
    the linked buckets, as in the batch sessionisation, so late lines can
    join or bridge sessions.
    """
    imps = _stream_impressions(arrivals(spark, source, files_per_batch=files_per_batch))
    distinct = _without_repeats(imps, SESSION_OPEN_FOR).select("cookie", "event_ts", "clock")
    q_dedup = _start(
        distinct.writeStream.format("parquet").option("path", dedup_out), f"{checkpoint}/dedup", trigger
    )
    if _ends(trigger):
        _await(q_dedup)
    deduped = spark.readStream.schema("cookie STRING, event_ts TIMESTAMP, clock TIMESTAMP").parquet(dedup_out)
    keys = ["cookie", "_bucket", "open_hour"]
    buckets = (
        deduped.withColumn("open_hour", F.date_trunc("hour", "clock")).withWatermark("open_hour", "73 hours")
        .groupBy("cookie", F.window("event_ts", f"{SESSION_GAP_SECONDS} seconds"), "open_hour")
        .agg(
            F.min("event_ts").alias("_first"),
            F.max("event_ts").alias("_last"),
            F.count(F.lit(1)).alias("_n"),
        )
        .select("cookie", F.col("window.start").alias("_bucket"), "open_hour", "_first", "_last", "_n")
    )
    _await(q_dedup, _keep_current(buckets, out, keys, f"{checkpoint}/buckets", trigger))
    whole = read_current(spark, out, keys).groupBy("cookie", "_bucket").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("_n")
    )
    return link_buckets(whole, "cookie", SESSION_GAP_SECONDS)


def streaming_impression_dedup(spark: SparkSession, source: str, checkpoint: str, out: str, trigger=None, files_per_batch: int | None = None) -> DataFrame:
    """Drop re-delivered lines: a line repeating one that arrived within 24 hours.

    Of equal lines that arrive within one hour only the first can stay, so
    ``out`` holds one row for each distinct line and arrival hour, with its
    first arrival and the time of its last. Reading compares each first
    arrival with the last one of the hour before. The state forgets an hour 24
    hours of arrival time later.
    """
    lines = arrivals(spark, source, files_per_batch=files_per_batch)
    keys = ["digest", "hour"]
    hours = (
        lines.withColumn("digest", F.unhex(F.sha2(jtrim("line"), 256))).withWatermark("received", LATE_AFTER)
        .groupBy("digest", F.window("received", "1 hour"))
        .agg(F.min(F.struct("received", "line_id", "file")).alias("first"), F.max("received").alias("last"))
        .select("digest", F.col("window.start").alias("hour"), "first", "last")
    )
    _await(_keep_current(hours, out, keys, f"{checkpoint}/dedup", trigger))
    before = F.unix_micros(F.lag("last").over(Window.partitionBy("digest").orderBy("hour")))
    fresh = F.coalesce(F.unix_micros("first.received") - before > LATE_AFTER_SECONDS * 1_000_000, F.lit(True))
    return read_current(spark, out, keys).withColumn("_fresh", fresh).where("_fresh").select(
        "first.line_id", "first.file", "first.received"
    )


# ------------------------------------------------------------ keyed tables

def impression_table_stream_load_job(spark: SparkSession, source: str, checkpoint: str, quarantine_out: str, rows_out: str, table: str = "test", database: str | None = None, families=None, trigger=None, files_per_batch: int | None = None) -> DataFrame:
    """Upsert impression records into a keyed table as lines arrive.

    The state keeps the greatest (media_id, place_id) per row key and the
    clock reading of the batch that brought it. A batch writes only the rows
    it touched, to ``rows_out``. They are added to the table when the run has
    read what arrived, or every ``MERGE_EVERY`` batches: the rows of new batches
    if nothing else has written to the table since the last time, or else all rows
    that differ from it. Short lines, empty place ids and empty row keys are
    quarantined with their reason.
    """
    kt.create_table(spark, table, families or {"content": 1}, database)
    parsed = impression_columns(parse_impression_lines(arrivals(spark, source, files_per_batch=files_per_batch))).withColumn(
        "row_key", F.concat("cookie", "event_time")
    )
    reason = (
        F.when(F.col("n_fields") < IMPRESSION_MIN_FIELDS, "short")
        .when(F.col("place_id") == "", "empty_place")
        .when(F.col("row_key") == "", "empty_row_key")
    )
    checked = parsed.withColumn("reason", reason)
    q_bad = _quarantine(
        checked.where(F.col("reason").isNotNull()).select("line_id", "file", "received", "line", "reason", "n_fields"),
        quarantine_out, f"{checkpoint}/quarantine", trigger,
    )
    # The greatest negative clock reading is the earliest batch with the winner.
    winners = (
        checked.where(F.col("reason").isNull())
        .withColumn("_clock", -F.unix_millis(F.current_timestamp()))
        .groupBy("row_key")
        .agg(F.max(F.struct("media_id", "place_id", "_clock")).alias("_best"))
        .select("row_key", "_best.media_id", "_best.place_id", (-F.col("_best._clock")).alias("ts"))
    )

    started, new = [], []  # the query, and its batches that aren't in the table yet

    def added(batch_id: int) -> None:
        new.append(batch_id)
        if batch_id and batch_id % MERGE_EVERY == 0:
            publish()

    def publish() -> None:
        # A query keeps its id as long as its checkpoint.
        upto = lambda batch_id: f"{started[0].id} {batch_id}"
        follows = bool(started and new) and kt.read_note(spark, table, database) == upto(new[0] - 1)
        cell = lambda qualifier, ts, value: F.struct(F.lit("content").alias("family"), qualifier.alias("qualifier"), ts.alias("ts"), value.alias("value"))
        rows = read_current(spark, rows_out, ["row_key"], new[0] if follows else None).select("row_key", F.array(
            cell(F.lit("mediaID"), F.col("ts"), F.col("media_id")), cell(F.lit("placeID"), F.col("ts"), F.col("place_id"))
        ).alias("cells"))
        if follows:
            changed = rows.select("row_key", F.inline("cells"))
        else:
            # Rows are compared whole: both sides are already grouped by row key.
            stored = kt.read_cells(spark, table, database).where("family = 'content' AND qualifier IN ('mediaID', 'placeID')")
            stored = stored.groupBy("row_key").agg(F.collect_list(cell(F.col("qualifier"), F.col("ts"), F.col("value"))).alias("stored"))
            fresh = F.when(F.col("stored").isNull(), F.col("cells")).otherwise(F.array_except("cells", "stored"))
            changed = rows.join(stored, "row_key", "left").select("row_key", F.inline(fresh))
        kt.write_changes(changed.withColumn("mark", F.lit(kt.REPLACES)), table, database)
        if started and new:
            kt.keep_note(spark, upto(new[-1]), table, database)
            new.clear()

    started.append(_keep_current(winners, rows_out, ["row_key"], f"{checkpoint}/load", trigger, added))
    _await(q_bad, *started)
    publish()
    return kt.read_cells(spark, table, database)


def streaming_profile_changes_apply(spark: SparkSession, source: str, checkpoint: str, table_families: DataFrame, feed_out: str, quarantine_out: str, table: str = "profiles", database: str | None = None, trigger=None, files_per_batch: int | None = None) -> DataFrame:
    """Apply the change feed to a keyed table continuously.

    Each change_id applies once (the stream state remembers ids). A batch
    writes only its own changes, to ``feed_out``. The table is brought up to
    date when the run has read what arrived, or every ``MERGE_EVERY`` batches,
    by applying the whole feed to it. Applying a change again changes nothing,
    and every put still counts as one of the feed, so the final table does not
    depend on arrival order, batch sizes or stops.
    """
    limits_map = kt.family_limits(table_families, table)
    kt.create_table(spark, table, limits_map, database)
    # Stated as JSON, the limits need no Python worker each time they are joined.
    stated = json.dumps([{"family": f, "max_versions": n} for f, n in limits_map.items()])
    limits = spark.range(1).select(F.inline(F.from_json(F.lit(stated), "array<struct<family: string, max_versions: int>>")))
    changes = arrivals(spark, source, CHANGE_SCHEMA, files_per_batch).dropDuplicates(["change_id"])
    prepare_table(spark, feed_out, changes.schema)

    def add(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, feed_out, ["change_id"])
        added = read_batch(spark, feed_out, batch_id, batch.schema)
        none_stored = added.select(*kt.CELL_COLUMNS).limit(0)
        _, rejected = apply_changes(none_stored, added, limits, once_per_id=False)
        rejected.write.mode("overwrite").parquet(f"{quarantine_out}/batch_id={batch_id}")
        if batch_id and batch_id % MERGE_EVERY == 0:
            publish()

    def publish() -> None:
        feed = read_current(spark, feed_out, ["change_id"])
        kept, rejected = apply_changes(kt.read_cells(spark, table, database), feed, limits, once_per_id=False, in_key_order=True)
        # Stored versions of undeclared families are in the table until the
        # first complete write below, so this part is only ever written whole.
        stored = rejected.where(F.col("source") == "stored")
        if not stored.isEmpty():
            stored.write.mode("overwrite").parquet(f"{quarantine_out}/batch_id=-1")
        kt.write_cells(kept, table, database, sort=False)

    _await(_start(changes.writeStream.foreachBatch(add), f"{checkpoint}/apply", trigger))
    publish()
    return current_cells(kt.read_cells(spark, table, database)).select(*CELL_KEY, "ts", "value")


# ------------------------------------------------------------ final tables, as SQL
# Plain-SQL statements (DuckDB dialect) of what each job's table holds once
# every line has arrived; the checks compare the streamed result with them.

FIRST_SEEN_COOKIES_SQL = with_ctes(COOKIE_CTES.replace(
    "SELECT line_id, file, line,", "SELECT line_id, file, received, line,"
)) + """
SELECT cookie, line_id, received FROM (
  SELECT {jtrim} AS cookie, line_id, received FROM cl_parsed WHERE len(f) >= 1)
WHERE cookie <> ''
QUALIFY row_number() OVER (PARTITION BY cookie ORDER BY received, line_id) = 1""".format(jtrim=jtrim_sql("f[1]"))

IMPRESSION_FIRST_ARRIVALS_SQL = """
WITH t AS (SELECT line_id, file, received, {jtrim} AS tline FROM impression_lines),
o AS (SELECT *, lag(received) OVER (PARTITION BY tline ORDER BY received, line_id) AS prev FROM t)
SELECT line_id, file, received FROM o
WHERE prev IS NULL OR epoch(received) - epoch(prev) > 86400""".format(jtrim=jtrim_sql("line"))

MEDIA_HOURLY_COUNTS_SQL = with_ctes(IMPRESSION_CTES) + """,
on_time AS (SELECT DISTINCT tline, ts, media_id FROM il_wide
            WHERE ts IS NOT NULL AND epoch(received) - epoch(ts) <= 86400)
SELECT date_trunc('hour', ts) AS hour, media_id, count(*) AS n_impressions
FROM on_time GROUP BY 1, 2"""
