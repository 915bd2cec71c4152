"""Golden tests on small hand-built logs, malformed lines included."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from logtables.functions.text import jsplit, jtrim, strict_int, tokens
from logtables.operators.aggregates import (
    count_by_key,
    count_by_latest,
    distinct_records,
    latest_by_key,
    one_per_row_key,
    word_count,
)
from logtables.operators.cells import current_cells, delete_rows, get_rows, upsert_cells
from logtables.plans import jobs as J
from logtables.plans.pairs import sorted_values_by_key
from logtables.sources import keyed_tables as kt
from logtables.sources.logs import (
    cookie_days,
    cookie_keys,
    int_pairs,
    parse_cookie_lines,
    parse_int_pairs,
    wide_impressions,
)

SEP = "-" * 48


def lines_df(spark, lines):
    return spark.createDataFrame([(i, f"f{i % 2}", s) for i, s in enumerate(lines)], "line_id long, file string, line string")


def read_parts(path):
    """Lines of a text output, part files read in name order."""
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8", newline="") as fh:
            out.extend(fh.read().split("\n")[:-1] if os.path.getsize(part) else [])
    return out


# ------------------------------------------------------------ text rules

def test_java_trim_and_split(spark):
    df = spark.createDataFrame(
        [("a\t\t",), ("\t\t",), ("",), ("x\t\r",), (" c3 \t 2013 \textra",), ("\x00 y \x1f",)], "s string"
    )
    got = df.select(jsplit("s", "\t").alias("p"), jtrim("s").alias("t")).collect()
    assert [list(r.p) for r in got] == [["a"], [], [""], ["x", "\r"], [" c3 ", " 2013 ", "extra"], ["\x00 y \x1f"]]
    assert [r.t for r in got] == ["a", "", "", "x", "c3 \t 2013 \textra", "y"]


def test_tokens_and_strict_integers(spark):
    df = spark.createDataFrame([(" 1\t-2 ",), ("+007 x",), ("2147483648",), ("1\x0b",), ("٣",)], "s string")
    got = df.select(tokens("s").alias("t"), strict_int(F.get(tokens("s"), 0)).alias("k")).collect()
    assert [list(r.t) for r in got] == [["1", "-2"], ["+007", "x"], ["2147483648"], ["1\x0b"], ["٣"]]
    assert [r.k for r in got] == [1, 7, None, None, None]


# ------------------------------------------------------------ cookie log

COOKIE_LINES = ["c1\t2013-05-01", "c2\t2013-05-01", "c1\t2013-05-03", " c3 \t 2013-05-03 \textra",
                "c2\t2013-05-02", "c4\t2013-05-03", "c1\t2013-05-03"]
COOKIE_BAD = ["c9", "c9\t", "", "\t\t"]


def test_cookie_counts_and_last_seen(spark):
    lines = lines_df(spark, COOKIE_LINES)
    counts = {r.cookie: r.n for r in count_by_key(cookie_keys(lines)).collect()}
    assert counts == {"c1": 3, "c2": 2, "c3": 1, "c4": 1}
    latest = sorted(tuple(r) for r in latest_by_key(cookie_days(lines)).collect())
    assert latest == [("2013-05-02", "c2"), ("2013-05-03", "c1"), ("2013-05-03", "c3"), ("2013-05-03", "c4")]
    per_day = sorted(tuple(r) for r in count_by_latest(cookie_days(lines)).collect())
    assert per_day == [("2013-05-02", 1), ("2013-05-03", 3)]


def test_cookie_bad_lines(spark):
    parsed = parse_cookie_lines(lines_df(spark, COOKIE_BAD)).collect()
    assert all(r.n_fields < 2 for r in parsed)
    assert [r.n_fields for r in parsed] == [1, 1, 1, 0]
    keys = count_by_key(cookie_keys(lines_df(spark, COOKIE_BAD))).collect()
    assert sorted(tuple(r) for r in keys) == [("", 1), ("c9", 2)]


def test_cookie_count_job_writes_sorted_files(spark, tmp_path):
    lines = lines_df(spark, COOKIE_LINES + COOKIE_BAD + ["B1\tx", "b1\tx", "10\tx", "2\tx"])
    out, quarantine = str(tmp_path / "out"), str(tmp_path / "q")
    result = J.cookie_count_job(lines.repartition(3), out, quarantine)
    written = read_parts(out)
    cookies = [w.split("\t")[0] for w in written]
    assert cookies == sorted(cookies, key=lambda c: c.encode("utf-8"))
    assert "10\t1" in written and "\t1" in written and "c9\t2" in written
    assert sorted(tuple(r) for r in result.collect()) == sorted(tuple(w.split("\t")[0:1]) + (int(w.split("\t")[1]),) for w in written)
    assert [r.line for r in spark.read.parquet(quarantine).collect()] == ["\t\t"]
    with pytest.raises(Exception):
        J.cookie_count_job(lines, out)


def test_last_seen_job_days_are_strings(spark, tmp_path):
    lines = lines_df(spark, ["a\t2026-03-14", "a\t2026/03/05", "b\t2026-03-01", "c\t", "d\t\tx"] + COOKIE_BAD)
    out = str(tmp_path / "out")
    result = J.last_seen_day_job(lines, out, str(tmp_path / "q"), str(tmp_path / "latest"))
    assert read_parts(out) == ["\t1", "2026-03-01\t1", "2026/03/05\t1"]
    assert sorted(tuple(r) for r in result.collect()) == [("", 1), ("2026-03-01", 1), ("2026/03/05", 1)]
    assert read_parts(str(tmp_path / "latest")) == ["\td", "2026-03-01\tb", "2026/03/05\ta"]


# ------------------------------------------------------------ integer pairs

PAIR_LINES = ["3 5", "1 10", " 1\t-2 ", "10 1", "", "42", "1 9 ignored", "1 9", "-4 +0", "003 007"]
PAIR_BAD = ["x", "1 y", "1.5 2", "2147483648 1", "1,2"]


def test_sorted_values_by_key(spark):
    got = sorted((r.k, list(r.vals)) for r in sorted_values_by_key(int_pairs(lines_df(spark, PAIR_LINES))).collect())
    assert got == [(-4, [0]), (1, [-2, 9, 9, 10]), (3, [5, 7]), (10, [1])]


def test_pair_statuses(spark):
    got = [r.status for r in parse_int_pairs(lines_df(spark, PAIR_LINES + PAIR_BAD)).collect()]
    assert got[:10] == ["ok"] * 4 + ["incomplete", "incomplete"] + ["ok"] * 4
    assert got[10:] == ["malformed"] * 5


@pytest.mark.parametrize("partitions", [1, 3])
def test_pair_report_in_global_order(spark, tmp_path, partitions):
    lines = lines_df(spark, PAIR_LINES + PAIR_BAD).repartition(partitions)
    out = str(tmp_path / f"report{partitions}")
    report = J.pair_group_report_job(lines, out, str(tmp_path / f"q{partitions}"))
    expected = [SEP, "-4\t0", SEP, "1\t-2", "1\t9", "1\t9", "1\t10", SEP, "3\t5", "3\t7", SEP, "10\t1"]
    assert read_parts(out) == expected
    assert [r.line for r in report.orderBy("seq").collect()] == expected
    assert [r.seq for r in report.orderBy("seq").collect()] == list(range(len(expected)))
    assert spark.read.parquet(str(tmp_path / f"q{partitions}")).count() == 5


# ------------------------------------------------------------ impression log

def impression_line(cookie, event_time, media, place, width=26):
    fields = ["x"] * width
    fields[0], fields[12], fields[22], fields[25] = cookie, event_time, media, place
    return ",".join(fields)


IMPRESSION_RECORDS = [("a", "100", "m1", "p1"), ("a", "100", "m1", "p1"), ("b", "200", "m1", "p9"),
                      ("b", "200", "m2", "p1"), ("u1", "23", "m3", "p3"), ("u12", "3", "m4", "p4"),
                      ("c", "300", "", " p5")]
IMPRESSION_BAD = ["a,b,c", "", "d,x,x,x,x,x,x,x,x,x,x,x,400,x,x,x,x,x,x,x,x,x,m1,x,x,",
                  "d,x,x,x,x,x,x,x,x,x,x,x,400,x,x,x,x,x,x,x,x,x,m1,x,x,,x"]


def test_impression_records_and_row_keys(spark):
    lines = lines_df(spark, [impression_line(*r) for r in IMPRESSION_RECORDS] + IMPRESSION_BAD)
    wide = wide_impressions(lines).where(F.col("place_id") != "")
    assert distinct_records(wide, ["cookie", "event_time", "media_id", "place_id"]).count() == 6
    keyed = wide.withColumn("row_key", F.concat("cookie", "event_time"))
    got = sorted(tuple(r) for r in one_per_row_key(keyed, ["media_id", "place_id"]).collect())
    assert got == [("a100", "m1", "p1"), ("b200", "m2", "p1"), ("c300", "", " p5"), ("u123", "m4", "p4")]


def test_impression_cells_and_quarantine(spark):
    lines = lines_df(spark, [impression_line(*r) for r in IMPRESSION_RECORDS] + IMPRESSION_BAD)
    cells, quarantine = J.impression_cells(lines, 5)
    got = sorted((r.row_key, r.qualifier, r.value, r.ts) for r in cells.collect())
    assert len(got) == 8
    assert ("b200", "mediaID", "m2", 5) in got and ("b200", "placeID", "p1", 5) in got
    reasons = sorted((r.line_id, r.reason) for r in quarantine.collect())
    assert reasons == [(7, "short"), (8, "short"), (9, "short"), (10, "empty_place")]


# ------------------------------------------------------------ free text

TEXT_LINES = ["to be  or", "\tto be ", "", "To be, a\tb", "数据 数据"]


def test_word_count_keeps_empty_word(spark):
    got = sorted(tuple(r) for r in word_count(lines_df(spark, TEXT_LINES)).collect())
    assert got == [("", 2), ("To", 1), ("a\tb", 1), ("be", 2), ("be,", 1), ("or", 1), ("to", 2), ("数据", 2)]


def test_word_count_cells_drop_empty_word(spark):
    cells = J.word_count_cells(lines_df(spark, TEXT_LINES), 9).collect()
    assert len(cells) == 7
    assert {(r.row_key, r.value) for r in cells} >= {("be", "2"), ("数据", "2")}
    assert all(r.family == "content" and r.qualifier == "count" and r.ts == 9 for r in cells)


# ------------------------------------------------------------ keyed table

SCHEMA = "row_key string, family string, qualifier string, ts long, value string"


def cells_df(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def test_upsert_takes_the_greater_time_stamp_and_on_equal_ones_the_update(spark):
    stored = cells_df(spark, ("older", "info", "os", 10, "kept"), ("equal", "info", "os", 10, "old"), ("newer", "info", "os", 10, "old"))
    updates = cells_df(
        spark, ("older", "info", "os", 9, "stale"), ("equal", "info", "os", 10, "put"), ("newer", "info", "os", 11, "put"),
        ("newer", "info", "OS", 1, "another qualifier"), ("added", "content", "", 1, ""),
    )
    got = {(r.row_key, r.family, r.qualifier): r.value for r in upsert_cells(stored, updates).collect()}
    assert got == {
        ("older", "info", "os"): "kept", ("equal", "info", "os"): "put", ("newer", "info", "os"): "put",
        ("newer", "info", "OS"): "another qualifier", ("added", "content", ""): "",
    }


def test_get_and_delete_split_a_table_by_whole_rows(spark):
    wide = [("wide", "content", f"page{i}", i, "x") for i in range(50)]
    cells = cells_df(spark, *wide, ("wide ", "info", "os", 1, "a key with a space"), ("other", "info", "os", 1, "y"))
    keys = spark.createDataFrame([("wide",), ("wide",), ("missing",)], "row_key string")
    assert get_rows(cells, keys).count() == 100  # once for each request
    assert sorted(r.row_key for r in delete_rows(cells, keys).collect()) == ["other", "wide "]


def test_a_rejected_load_and_a_second_create_keep_the_table(spark):
    db = kt.create_database(spark, "t")
    assert kt.create_table(spark, "visits", {"info": 2, "content": 1}, db)
    kt.write_cells(cells_df(spark, ("c1", "info", "os", 1, "x")), "visits", db)
    assert not kt.create_table(spark, "visits", {"other": 1}, db)
    assert kt.declared_families(spark, "visits", db) == {"info": 2, "content": 1}
    for bad in (("c2", "misc", "", 1, "undeclared"), ("", "info", "os", 1, "no key")):
        with pytest.raises(kt.InvalidCells):
            kt.write_cells(cells_df(spark, bad), "visits", db)
    assert [r.row_key for r in kt.read_cells(spark, "visits", db).collect()] == ["c1"]
    kt.recreate_table(spark, "visits", {"info": 2}, db)
    assert kt.read_cells(spark, "visits", db).isEmpty()
    kt.drop_table(spark, "visits", db)
    with pytest.raises(kt.TableNotFound):
        kt.drop_table(spark, "visits", db)


def test_current_cells_pick_the_newest_version_of_each_cell(spark):
    versions = cells_df(spark, *[("c1", "info", "os", ts, f"v{ts}") for ts in (3, 9, 5)], ("c1", "content", "os", 4, "v4"))
    assert {(r.family, r.value) for r in current_cells(versions).collect()} == {("info", "v9"), ("content", "v4")}


def test_tsv_round_trip_keeps_odd_characters(spark, tmp_path):
    # Made-up cookies holding characters that some readers treat as line ends.
    rows = [("a\u0085b", 1), ("c ", 2), ("d\re", 3), ("", 4)]
    df = spark.createDataFrame(rows, "cookie string, n long")
    out = str(tmp_path / "tsv")
    J.write_tsv(df, ["cookie", "n"], out, order=["cookie"])
    assert sorted(tuple(r) for r in J.read_tsv(spark, out, ["cookie", "n"], [None, "bigint"]).collect()) == sorted(rows)
