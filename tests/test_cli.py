"""The command line lists the reports and runs one into a Parquet folder."""

from __future__ import annotations

import pytest

from conftest import data_dir
from logtables import cli
from logtables.sources.keyed_tables import create_database, read_cells


def test_list_names_every_report(capsys):
    assert cli.main(["list"]) == 0
    listed = {line.split(":")[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(cli.REPORTS) | set(cli.JOBS)
    assert {"daily_active_cookies", "pair_group_report_job", "profile_scan"} <= listed


def test_run_writes_parquet(spark, tmp_path):
    out = str(tmp_path / "top")
    assert cli.main(["run", "top_cookies", data_dir("sf0.001"), "--out", out]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    with pytest.raises(Exception):
        cli.main(["run", "top_cookies", data_dir("sf0.001"), "--out", out])


def test_jobs_run_on_log_files(spark, tmp_path):
    logs = {  # made-up log lines
        "cookies": "c1\t2026-03-01\nc1\t2026-03-02\n\t\t\n", "pairs": "2 5\n2 3\nx 1\n", "words": "a b a\n",
        "ads": ",".join(["c"] + [""] * 11 + ["20260301000000"] + [""] * 9 + ["m", "", "", "p"]) + "\nshort\n",
    }
    for name, text in logs.items():
        (tmp_path / f"{name}.log").write_text(text)
    database = create_database(spark, "files")

    def run(job, source, *settings):
        out = str(tmp_path / f"{job}-rows")
        assert cli.main(["job", job, f"lines=text:{tmp_path}/{source}.log", *settings, "--out", out]) == 0
        return sorted(map(tuple, spark.read.parquet(out).collect()))

    path = lambda name: str(tmp_path / name)
    assert run("cookie_count_job", "cookies", f"out={path('n')}", f"quarantine_out={path('bad')}") == [("c1", 2)]
    assert [r.line for r in spark.read.parquet(path("bad")).collect()] == ["\t\t"]
    assert run("last_seen_day_job", "cookies", f"out={path('days')}") == [("2026-03-02", 1)]
    assert [line for _, line in run("pair_group_report_job", "pairs", f"out={path('report')}")] == ["-" * 48, "2\t3", "2\t5"]
    run("impression_table_load_job", "ads", "table=test", f"database={database}")
    cells = read_cells(spark, "test", database).select("row_key", "qualifier", "value").collect()
    assert sorted(map(tuple, cells)) == [("c20260301000000", "mediaID", "m"), ("c20260301000000", "placeID", "p")]
    run("word_count_table_load_job", "words", "table=WordCount", f"database={database}")
    assert sorted((r.row_key, r.value) for r in read_cells(spark, "WordCount", database).collect()) == [("a", "2"), ("b", "1")]
