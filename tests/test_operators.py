"""Reusable readers, writers and operators on small built inputs."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from logtables.operators.cells import with_row_key
from logtables.operators.ordering import secondary_sort, sort_by_key, with_global_position
from logtables.plans.jobs import write_grouped_report, write_tsv
from logtables.operators.graph import connected_components
from logtables.sources import keyed_tables as kt
from logtables.sources.logs import (
    drop_incomplete_pairs,
    explode_words,
    read_delimited_log,
    read_int_pairs,
    read_keyed_log,
    select_fields,
)
from logtables.sources.tables import read_lines


def lines_df(spark, lines):
    return spark.createDataFrame([(s,) for s in lines], "line string")


def parts_text(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8", newline="") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_text_round_trip_keeps_blank_and_odd_lines(spark, tmp_path):
    # Made-up lines, including blanks, a trailing CR and a lone invalid byte.
    raw = ["a\tb", "", "  ", "x\r", "数据", "\t\t"]
    path = tmp_path / "in.txt"
    path.write_bytes(("\n".join(raw) + "\n").encode("utf-8") + b"bad\xffbyte\n")
    got = [r.line for r in read_lines(spark, str(path), line_sep="\n").collect()]
    assert got == raw + ["bad�byte"]


def test_keyed_log_fail_and_drop(spark):
    lines = lines_df(spark, ["c1\t2013-05-01", " c3 \t 2013-05-03 \textra", "c9"])
    assert sorted(tuple(r) for r in read_keyed_log(lines, on_error="drop").collect()) == [("c1", "2013-05-01"), ("c3", "2013-05-03")]
    with pytest.raises(Exception, match="too few fields"):
        read_keyed_log(lines).collect()
    assert [r.cookie for r in read_keyed_log(lines_df(spark, ["", "c9"]), ["cookie"]).collect()] == ["", "c9"]


def test_delimited_log_and_positions(spark):
    line = ",".join(["c"] + ["x"] * 11 + ["100"] + ["x"] * 9 + ["m1", "x", "x", " p5"])
    df = read_delimited_log(lines_df(spark, [line, "a,b,c"]), on_error="drop")
    got = select_fields(df, {"cookie": 0, "event_time": 12, "media_id": 22, "place_id": 25}).collect()
    assert [tuple(r) for r in got] == [("c", "100", "m1", " p5")]
    with pytest.raises(Exception):
        read_delimited_log(lines_df(spark, ["a,b,c"])).collect()


def test_int_pairs_policy(spark):
    good = read_int_pairs(lines_df(spark, ["1 2", "42", "", "+3 007 x"]))
    assert sorted(tuple(r) for r in drop_incomplete_pairs(good).collect()) == [(1, 2), (3, 7)]
    for bad in ["x", "1 y", "1.5 2", "2147483648 1", "1,2"]:
        with pytest.raises(Exception, match="malformed"):
            read_int_pairs(lines_df(spark, [bad])).collect()
        assert read_int_pairs(lines_df(spark, [bad]), on_error="drop").count() == 0


def test_explode_words_keeps_empty(spark):
    assert sorted(r.word for r in explode_words(lines_df(spark, ["a  b", ""])).collect()) == ["", "", "a", "b"]


def test_row_keys_collide_without_separator(spark):
    df = spark.createDataFrame([("u1", "23"), ("u12", "3")], "cookie string, t string")
    assert {r.row_key for r in with_row_key(df, ["cookie", "t"]).collect()} == {"u123"}
    assert {r.row_key for r in with_row_key(df, ["cookie", "t"], "\x1f").collect()} == {"u1\x1f23", "u12\x1f3"}
    with pytest.raises(Exception):
        with_row_key(spark.createDataFrame([("a", None)], "cookie string, t string"), ["cookie", "t"]).collect()


@pytest.mark.parametrize("partitions", [1, 4])
def test_secondary_sort_files_in_order(spark, tmp_path, partitions):
    rows = [(k, v) for k in (3, -1, 7, 7, 2) for v in (5, -2, 9)]
    df = spark.createDataFrame(rows, "k int, v int")
    out = str(tmp_path / f"s{partitions}")
    write_tsv(secondary_sort(df, "k", "v", partitions), ["k", "v"], out)
    assert parts_text(out) == [f"{k}\t{v}" for k, v in sorted(rows)]
    assert [tuple(r) for r in sort_by_key(df, "k", "v").collect()] == sorted(rows)


def test_grouped_report_for_string_keys(spark, tmp_path):
    df = spark.createDataFrame([("b", 2), ("a", 10), ("a", 9), ("B", 1)], "key string, n int")
    out = str(tmp_path / "r")
    report = write_grouped_report(df, "key", "n", out, 3, separator="--")
    assert parts_text(out) == ["--", "B\t1", "--", "a\t9", "a\t10", "--", "b\t2"]
    assert [r.seq for r in report.orderBy("seq").collect()] == list(range(7))


def test_global_position_is_dense(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("x"))
    got = with_global_position(df, ["x"], "seq", 5).collect()
    assert sorted((r.seq, r.x) for r in got) == [(i, i) for i in range(1000)]


def test_scan_table_in_key_order(spark):
    db = kt.create_database(spark, "t")
    kt.create_table(spark, "t1", ["f"], db)
    cells = spark.createDataFrame([("b", "f", "", 1, "v"), ("a", "f", "z", 1, "v"), ("a", "f", "", 1, "v")],
                                  "row_key string, family string, qualifier string, ts long, value string")
    kt.write_cells(cells, "t1", db)
    assert [(r.row_key, r.qualifier) for r in kt.scan_table(spark, "t1", db).collect()] == [("a", ""), ("a", "z"), ("b", "")]


def test_components_of_a_star_and_a_path(spark):
    star, path = [(0, i) for i in range(1, 40)], [(i, i + 1) for i in range(100, 130)]
    pairs = spark.createDataFrame([*star, *path, (500, 500), (7, None)], "a long, b long")
    found = {r.node: r.component for r in connected_components(pairs, "a", "b").collect()}
    assert found == {i: 0 for i in range(40)} | {i: 100 for i in range(100, 131)}
