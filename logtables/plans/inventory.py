"""Forecast of the impressions that each media can sell in the coming week.

Log lines arrive days late, so the newest days look weaker than they were.
How much of a day has arrived at each age is learned from older days and
corrects the newer ones. A media's level is its impressions divided by the
share of its days that has arrived, recent days counting more; the weekly
pattern is that of all media together, because one media's days are few.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtables.session import shared_dir
from logtables.sources.logs import wide_impressions
from logtables.sources.tables import read_table

DAY = 86_400


def arrivals_by_age(lines: DataFrame, now: int | None) -> DataFrame:
    """media_id, day, age, n: served impressions by the age of their day on arrival.

    ``day`` counts from 1970. An age of a means that the line was there a days
    after its day, at the time of day of ``now``. Repeated lines count once, on
    first arrival; a line without an arrival time counts as on time.
    """
    received = F.unix_seconds("received")
    shown = wide_impressions(lines.select("line", "received").where(received.isNull() | (received <= F.lit(now))))
    first = (
        shown.where(F.col("event_ts").isNotNull() & (F.col("event_type") == "imp"))
        .groupBy(F.unhex(F.md5("tline")).alias("_digest"), "media_id", F.unix_date("day").alias("day")).agg(F.min(received).alias("_at"))
    )
    late = F.ceil((F.col("_at") - F.col("day").cast("long") * DAY - F.lit(now) % DAY) / DAY)
    age = F.greatest(F.lit(0), F.coalesce(late, F.lit(0))).cast("int")
    return first.where(F.col("day") <= F.lit(now) / DAY).groupBy("media_id", "day", age.alias("age")).agg(F.count(F.lit(1)).alias("n"))


def arrived_shares(by_age: DataFrame, today: int) -> DataFrame:
    """age, arrived: the share of a day's impressions there at each age.

    From one age to the next, all days that are old enough to show it tell how
    much they grew together; the shares are the products of these steps.
    """
    days = by_age.groupBy("day", "age").agg(F.sum("n").alias("n"))
    ages = days.select("day").distinct().withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(today) - F.col("day"))))
    in_order = Window.partitionBy("day").orderBy("age")
    upto = ages.join(days, ["day", "age"], "left").withColumn("upto", F.sum("n").over(in_order))
    grown = upto.withColumn("_next", F.lead("upto").over(in_order)).groupBy("age").agg(
        F.ln(F.sum("_next") / F.sum(F.when(F.col("_next").isNotNull(), F.col("upto")))).alias("step")
    )
    older = Window.orderBy(F.desc("age"))  # one row for each day of the log
    return grown.select("age", F.exp(-F.sum(F.coalesce("step", F.lit(0.0))).over(older)).alias("arrived"))


def media_inventory_forecast_of(
    lines: DataFrame, as_of: dt.datetime | None = None, days_ahead: int = 7, half_life: float = 14.0, safety: float = 1.2816,
) -> DataFrame:
    """media_id, day, n_expected, n_safe for each of the days after ``as_of``.

    ``as_of`` is the newest arrival unless given; later lines are ignored. A
    day counts half as much as one ``half_life`` days younger. ``n_safe`` lies
    ``safety`` standard deviations below the expected number: by default nine
    of ten days should reach it. A media with a single impression gets 0.
    """
    now = int(as_of.timestamp()) if as_of else lines.agg(F.max(F.unix_seconds("received"))).first()[0]
    today = (now or 0) // DAY
    shared_dir(lines.sparkSession)
    by_age = arrivals_by_age(lines, now).checkpoint()
    weekday = F.pmod("day", F.lit(7))

    totals = by_age.groupBy("day").agg(F.sum("n").alias("n")).withColumn("age", F.lit(today) - F.col("day"))
    days = totals.join(arrived_shares(by_age, today), "age").withColumn("_weekday", weekday)
    # A weekday seen once may have been high by chance: its difference counts half, after k weeks k / (k + 1).
    rates = days.groupBy("_weekday").agg((F.sum("n") / F.sum("arrived")).alias("_rate"), F.count(F.lit(1)).alias("_k"))
    differs = F.col("_rate") / F.avg("_rate").over(Window.partitionBy(F.lit(1))) - 1
    pattern = rates.select("_weekday", (1 + differs * F.col("_k") / (F.col("_k") + 1)).alias("season"))
    since = Window.orderBy(F.desc("day"))  # one row for each day of the log
    days = days.join(pattern, "_weekday").select(
        "day", (F.col("arrived") * F.col("season")).alias("seen"), F.pow(F.lit(0.5), F.col("age") / half_life).alias("weight")
    ).select(
        "day", "seen", "weight", F.sum(F.col("seen") * F.col("weight")).over(since).alias("weighted_since"),
        F.sum("seen").over(since).alias("seen_since"), F.count(F.lit(1)).over(since).alias("days_since"),
    ).checkpoint()

    daily = by_age.groupBy("media_id", "day").agg(F.sum("n").alias("n")).join(days.select("day", "seen", "weight"), "day")
    # A media is followed from its first impression on, which tells only when it began and isn't counted.
    levels = (
        daily.groupBy("media_id").agg(F.sum(F.col("n") * F.col("weight")).alias("_n"), F.min("day").alias("day"))
        .join(days, "day").select("media_id", ((F.col("_n") - F.col("weight")) / F.col("weighted_since")).alias("level"), "weighted_since", "seen_since", "days_since")
    )
    # Days without an impression of the media have no row; each adds its expected number.
    expected = F.col("level") * F.col("seen")
    off = F.sum(F.pow(F.col("n") - expected, F.lit(2)) / F.nullif(expected, F.lit(0.0)) - expected) + F.first(F.col("level") * F.col("seen_since"))
    spread = F.greatest(F.lit(1.0), off / F.greatest(F.lit(1), F.first("days_since") - 1))
    media = daily.join(levels, "media_id").groupBy("media_id", "level", "weighted_since").agg(spread.alias("spread"))

    coming = media.withColumn("day", F.explode(F.sequence(F.lit(today + 1), F.lit(today + days_ahead)))).withColumn("_weekday", weekday)
    season = F.coalesce("season", F.lit(1.0))
    mean = F.col("level") * season
    deviation = F.sqrt(F.col("spread") * mean * (1 + season / F.col("weighted_since")))
    return coming.join(pattern, "_weekday", "left").select(
        "media_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), mean.alias("n_expected"),
        F.greatest(F.lit(0), F.floor(mean - safety * deviation)).cast("long").alias("n_safe"),
    )


def media_inventory_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions per media and day of the coming week, and how many are safe to sell."""
    return media_inventory_forecast_of(read_table(spark, base_dir, "impression_lines"))
