"""The forecast against days held back from it, and on lines made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from logtables.plans.inventory import media_inventory_forecast_of
from logtables.sources.logs import impressions
from logtables.sources.tables import read_table

UTC = dt.timezone.utc
SCHEMA = "line string, received timestamp"


def line(number: int, media: str, at: dt.datetime) -> str:
    fields = [""] * 26
    fields[0], fields[12], fields[13], fields[22], fields[25] = f"c{number}", at.strftime("%Y%m%d%H%M%S"), "imp", media, "p"
    return ",".join(fields)


def test_late_lines_do_not_lower_the_forecast(spark):
    """40 impressions a day, half of them a day late; the last day is half there."""
    rows = []
    for day in range(14):
        start = dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(days=day)
        for i in range(40):
            at = start + dt.timedelta(minutes=30 * i)
            rows.append((line(i, "steady", at), start + dt.timedelta(days=1 + i % 2, hours=-1)))
    rows += rows[:50] + [("short", rows[0][1]), (None, None)]
    got = media_inventory_forecast_of(spark.createDataFrame(rows, SCHEMA), dt.datetime(2026, 3, 14, 23, 30, tzinfo=UTC)).collect()
    assert sorted(r.day for r in got) == [dt.date(2026, 3, 15) + dt.timedelta(days=i) for i in range(7)]
    assert all(r.n_expected == pytest.approx(40, rel=0.01) and 25 <= r.n_safe < 40 for r in got)


def test_no_lines_give_no_forecast(spark):
    assert media_inventory_forecast_of(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_days_held_back(spark):
    lines = read_table(spark, data_dir("sf0.1"), "impression_lines")
    as_of = dt.datetime(2026, 3, 9, 12, tzinfo=UTC)
    served = impressions(lines, "media_id", "day", "event_type").where("event_type = 'imp'").groupBy("media_id", "day").count()
    forecast = media_inventory_forecast_of(lines, as_of, days_ahead=4)
    both = forecast.join(served, ["media_id", "day"], "left").fillna(0, ["count"])
    row = both.agg(F.sum("n_expected").alias("expected"), F.sum("count").alias("served"), F.avg((F.col("count") >= F.col("n_safe")).cast("int")).alias("safe")).first()
    assert row.expected == pytest.approx(row.served, rel=0.15) and row.safe > 0.85
