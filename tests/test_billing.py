"""Clicks, invoices, floor prices and running totals against their SQL and on small made-up logs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from logtables.operators.ordering import running_aggregates
from logtables.plans import households, models


def ad_line(cookie="c", time="20260301000000", kind="imp", campaign="k", ip="", price="1", end=""):
    """A made-up line of the impression log."""
    fields = [cookie, ip, *[""] * 10, time, kind, campaign, "v", "adv", price, price, "EUR", *[""] * 5, "p"]
    return ",".join(fields) + end


def test_one_key_spans_several_tasks(spark):
    rows = spark.range(1_000).select((F.col("id") % 100 == 0).cast("int").alias("k"), F.col("id").alias("v"), F.lit(1).alias("n"))
    found = running_aggregates(rows, ["k"], ["v"], {"total": ("sum", "n"), "most": ("max", "v")}, 8)
    tasks = found.withColumn("task", F.spark_partition_id()).where("k = 0").select("task").distinct().count()
    assert tasks > 3
    for k in (0, 1):
        own = sorted((r.v, r.total, r.most) for r in found.where(F.col("k") == k).collect())
        assert own == [(v, i + 1, v) for i, (v, _, _) in enumerate(own)]


def test_households_count_once_for_each_campaign(spark):
    lines = [
        ad_line("a", ip="1"), ad_line("b", ip="1"), ad_line("b", ip="1"), ad_line("", ip="1"), ad_line("d", ip="2"),
        ad_line("a", campaign="q"), ad_line("z", campaign="q", kind="click"), *[ad_line("busy", ip=str(i), campaign="q") for i in range(5, 30)],
    ]
    found = households.campaign_household_reach_of(spark.createDataFrame([(s,) for s in lines], "line string"))
    assert sorted(map(tuple, found.collect())) == [("k", 4, 4, 3), ("q", 26, 2, 2)]


def test_segments_are_learned_from_what_was_shown(spark):
    media = {"sport": "m1", "travel": "m2", "home": "m3"}
    lines, cells = [], []
    for i in range(150):  # made-up profiles whose segment follows from their media
        segment = list(media)[i % 3]
        fields = ad_line(f"c{i}").split(",")
        fields[22] = media[segment]
        lines.append((",".join(fields),))
        cells.append((f"c{i}", "info", "segment", 1, "" if i >= 140 else segment))
    versions = spark.createDataFrame(cells, "row_key string, family string, qualifier string, ts long, value string")
    rows = models.profile_segment_model_of(spark.createDataFrame(lines, "line string"), versions).collect()
    assert {r.row_key: r.segment for r in rows} == {f"c{i}": list(media)[i % 3] for i in range(140, 150)}
    assert all(r.test_accuracy == 1 and r.most_frequent_share < 0.7 for r in rows)
