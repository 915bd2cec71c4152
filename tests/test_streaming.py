"""Incremental jobs on small arriving files: stop, resume, compare with batch."""

from __future__ import annotations

import datetime as dt
import threading
import time

from logtables.plans.cookies import cookie_counts_of
from logtables.sources import keyed_tables as kt
from logtables.streaming import jobs as S
from logtables.streaming import sinks

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)


def _deliver(spark, landing, rows):
    spark.createDataFrame(rows, S.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_cookie_counts_resume_without_double_counting(spark, tmp_path):
    landing, ck, out, q = (str(tmp_path / n) for n in ("in", "ck", "out", "q"))
    first = [(i, "f", T0 + dt.timedelta(minutes=i), f"c{i % 3}\t2026-03-01") for i in range(10)]
    second = [(100 + i, "g", T0 + dt.timedelta(hours=1, minutes=i), s) for i, s in enumerate(["c0\tx", "\t\t", "", "C0\tx"])]
    _deliver(spark, landing, first)
    S.cookie_count_incremental_job(spark, landing, ck, out, q).collect()
    _deliver(spark, landing, second)
    got = sorted(tuple(r) for r in S.cookie_count_incremental_job(spark, landing, ck, out, q).collect())
    batch = spark.createDataFrame(first + second, S.LINE_SCHEMA)
    assert got == sorted(tuple(r) for r in cookie_counts_of(batch).collect())
    assert [r.line for r in spark.read.parquet(q).collect()] == ["\t\t"]


def test_dedup_keeps_lines_unless_repeated_within_a_day(spark, tmp_path):
    landing, ck, out = (str(tmp_path / n) for n in ("in", "ck", "out"))
    # Made-up log lines: the same line re-delivered at several delays.
    rows = [(1, "a", T0, " x "), (2, "b", T0, "x"), (3, "c", T0 + dt.timedelta(hours=20), "x"),
            (4, "d", T0 + dt.timedelta(hours=45), "x"), (5, "e", T0 + dt.timedelta(hours=46), "y"), (6, "f", T0, "")]
    _deliver(spark, landing, rows[:3])
    S.streaming_impression_dedup(spark, landing, ck, out).collect()
    _deliver(spark, landing, rows[3:])
    kept = sorted(r.line_id for r in S.streaming_impression_dedup(spark, landing, ck, out).collect())
    assert kept == [1, 4, 5, 6]


def test_replayed_batch_after_a_lost_commit_counts_once(spark, tmp_path):
    import os

    landing, ck, out, q = (str(tmp_path / n) for n in ("in", "ck", "out", "q"))
    rows = [(i, "f", T0 + dt.timedelta(minutes=i), f"c{i % 4}\t2026-03-01") for i in range(20)]
    _deliver(spark, landing, rows[:10])
    _deliver(spark, landing, rows[10:])
    first = sorted(tuple(r) for r in S.cookie_count_incremental_job(spark, landing, ck, out, q).collect())
    # The run made these files: drop its last commit marker, as if it had
    # stopped after the sink wrote and before the batch was committed.
    commits = os.path.join(ck, "counts", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    again = sorted(tuple(r) for r in S.cookie_count_incremental_job(spark, landing, ck, out, q).collect())
    assert again == first == [("c0", 5), ("c1", 5), ("c2", 5), ("c3", 5)]


def test_a_replayed_batch_and_a_merge_keep_every_row(spark, tmp_path):
    path = str(tmp_path / "table")
    sinks.prepare_table(spark, path, "k string, n long")
    rows = lambda *r: spark.createDataFrame(list(r), "k string, n long")
    for i, batch in enumerate([rows(("a", 1), ("b", 1)), rows(("b", 2)), rows(("c", 1), ("a", 5)), rows(("b", 9))]):
        sinks.upsert_batch(batch, i, path, ["k"], merge_every=2)
        sinks.upsert_batch(batch, i, path, ["k"], merge_every=2)
    assert sorted(map(tuple, sinks.read_current(spark, path, ["k"]).collect())) == [("a", 5), ("b", 9), ("c", 1)]


def test_a_stop_at_any_write_of_a_merge_loses_no_row(spark, tmp_path, monkeypatch):
    rows = lambda *r: spark.createDataFrame(list(r), "k string, n long")
    batches = [rows(("a", 1), ("b", 1)), rows(("b", 2)), rows(("c", 1)), rows(("d", 1)), rows(("a", 7))]
    writer = type(batches[0].write)
    write = writer.parquet
    for stop in range(1, 11):
        path, calls = str(tmp_path / str(stop)), []
        sinks.prepare_table(spark, path, "k string, n long")

        def stopping(self, *args, **options):
            calls.append(args)
            if len(calls) == stop:
                raise InterruptedError
            return write(self, *args, **options)

        with monkeypatch.context() as patch:
            patch.setattr(writer, "parquet", stopping)
            for i, batch in enumerate(batches):
                for _ in range(2):  # the batch that was stopped, or whose commit was lost, runs again
                    try:
                        sinks.upsert_batch(batch, i, path, ["k"], merge_every=2)
                    except InterruptedError:
                        sinks.upsert_batch(batch, i, path, ["k"], merge_every=2)
        assert sorted(map(tuple, sinks.read_current(spark, path, ["k"]).collect())) == [("a", 7), ("b", 2), ("c", 1), ("d", 1)]


def test_a_day_in_the_future_closes_no_other_day(spark, tmp_path):
    landing, ck, out = (str(tmp_path / n) for n in ("in", "ck", "out"))
    # Made-up log lines; the first batch holds one dated 2099.
    _deliver(spark, landing, [(1, "f", T0, "c1\t2099-01-01"), (2, "f", T0, "c1\t2026-03-01")])
    S.streaming_daily_active_cookies(spark, landing, ck, out).collect()
    _deliver(spark, landing, [(3, "g", T0 + dt.timedelta(days=1), "c2\t2026-03-01"), (4, "g", T0 + dt.timedelta(days=1), "c1\t2026-03-01")])
    got = sorted(map(tuple, S.streaming_daily_active_cookies(spark, landing, ck, out).collect()))
    assert [(str(day), cookies, visits) for day, cookies, visits in got] == [("2026-03-01", 2, 3), ("2099-01-01", 1, 1)]


def test_a_stream_without_valid_lines_gives_an_empty_table(spark, tmp_path):
    landing, ck, out, q = (str(tmp_path / n) for n in ("in", "ck", "out", "q"))
    _deliver(spark, landing, [(1, "f", T0, "\t\t")])
    assert S.cookie_count_incremental_job(spark, landing, ck, out, q).collect() == []


def _profile_run(spark, tmp_path, name, stored, batches):
    """Apply batches of made-up changes one run at a time; the table and the quarantine."""
    landing, ck, feed, q = (str(tmp_path / name / n) for n in ("in", "ck", "feed", "q"))
    database = kt.create_database(spark, name)
    kt.create_table(spark, "profiles", {"info": 2}, database)
    kt.write_cells(spark.createDataFrame(stored, kt.CELL_SCHEMA), "profiles", database, validate=False)
    families = spark.createDataFrame([("profiles", "info", 2)], "table_name string, family string, max_versions int")
    for rows in batches:
        spark.createDataFrame(rows, S.CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        got = S.streaming_profile_changes_apply(spark, landing, ck, families, feed, q, "profiles", database).collect()
    return sorted(map(tuple, got)), sorted((r.source, r.row_key, r.reason) for r in spark.read.parquet(q).collect())


def test_profile_changes_do_not_depend_on_their_order(spark, tmp_path):
    # Made-up cells and changes: puts of equal time, a delete, an undeclared family.
    stored = [("r1", "info", "a", 5, "stored"), ("r2", "info", "a", 5, "kept"), ("r3", "gone", "a", 5, "x")]
    changes = [
        (1, "put", "r1", "info", "a", 5, "z"), (2, "put", "r1", "info", "a", 5, "a"),
        (3, "put", "r4", "info", "a", 3, "masked"), (4, "delete", "r4", None, None, 3, None),
        (5, "put", "r5", "other", "a", 3, "x"),
    ]
    want = [("r1", "info", "a", 5, "z"), ("r2", "info", "a", 5, "kept")]
    rejected = [("change", "r5", "undeclared_family"), ("stored", "r3", "undeclared_family")]
    assert _profile_run(spark, tmp_path, "forth", stored, [[c] for c in changes] + [changes]) == (want, rejected)
    assert _profile_run(spark, tmp_path, "back", stored, [changes[:2:-1], changes[2::-1]]) == (want, rejected)


def test_a_batch_of_changes_runs_once(spark, tmp_path, monkeypatch):
    files, apply = [], S.apply_changes

    def noted(versions, changes, *args, **kwargs):
        files.append(changes.inputFiles())
        return apply(versions, changes, *args, **kwargs)

    monkeypatch.setattr(S, "apply_changes", noted)
    changes = [(1, "put", "r1", "info", "a", 5, "z"), (2, "put", "r2", "other", "a", 5, "a")]  # made up
    table, rejected = _profile_run(spark, tmp_path, "once", [("r1", "info", "a", 5, "old")], [changes])
    assert table == [("r1", "info", "a", 5, "z")] and rejected == [("change", "r2", "undeclared_family")]
    # Only changes that were written have files; those of a running batch would be computed again.
    assert len(files) == 2 and all(files)


def test_impression_rows_keep_the_winner_and_other_cells(spark, tmp_path):
    landing, ck, q, rows = (str(tmp_path / n) for n in ("in", "ck", "q", "rows"))
    database = kt.create_database(spark, "load")
    kt.create_table(spark, "test", ["content"], database)
    old = [("c20260301000000", "content", "note", 1, "stays"), ("other", "content", "mediaID", 1, "m")]
    kt.write_cells(spark.createDataFrame(old, kt.CELL_SCHEMA), "test", database, validate=False)
    # Made-up log lines of one row key with different media and placements.
    line = lambda media, place: ",".join(["c"] + [""] * 11 + ["20260301000000"] + [""] * 9 + [media, "", "", place])
    stamps = []
    for i, text in enumerate([line("m2", "p1"), line("m1", "p9"), line("m3", "p0")]):
        _deliver(spark, landing, [(i, "f", T0, text)])
        cells = S.impression_table_stream_load_job(spark, landing, ck, q, rows, "test", database).collect()
        found = {(r.row_key, r.qualifier): r for r in cells}
        assert found["c20260301000000", "note"].value == "stays" and found["other", "mediaID"].value == "m"
        stamps.append((found["c20260301000000", "mediaID"].value, found["c20260301000000", "mediaID"].ts))
    assert [m for m, _ in stamps] == ["m2", "m2", "m3"]
    assert stamps[0][1] == stamps[1][1] < stamps[2][1]


def test_a_load_reads_earlier_rows_only_if_others_wrote_to_the_table(spark, tmp_path, monkeypatch):
    landing, ck, q, rows = (str(tmp_path / n) for n in ("in", "ck", "q", "rows"))
    database, since, read = kt.create_database(spark, "again"), [], S.read_current
    monkeypatch.setattr(S, "read_current", lambda *args: since.append(args[3]) or read(*args))

    def load(i, cookie, media):  # one made-up log line
        _deliver(spark, landing, [(i, "f", T0, ",".join([cookie] + [""] * 11 + ["1"] + [""] * 9 + [media, "", "", "p"]))])
        cells = S.impression_table_stream_load_job(spark, landing, ck, q, rows, "test", database).collect()
        return {r.row_key: r.value for r in cells if r.qualifier == "mediaID"}, since.pop()

    assert load(1, "a", "m1") == ({"a1": "m1"}, None)
    assert load(2, "b", "m2") == ({"a1": "m1", "b1": "m2"}, 1)
    assert load(3, "a", "m0") == ({"a1": "m1", "b1": "m2"}, 2)
    kt.write_changes(kt.row_removals(spark.createDataFrame([("b1",)], "row_key string")), "test", database)
    assert load(4, "a", "m3") == ({"a1": "m3", "b1": "m2"}, None)


def test_hourly_counts_appear_while_the_job_keeps_running(spark, tmp_path):
    landing, ck, out, late, dedup = (str(tmp_path / n) for n in ("in", "ck", "out", "late", "dedup"))
    text = ",".join(["c"] + [""] * 11 + ["20260301000000"] + [""] * 9 + ["m", "", "", "p"])  # a made-up log line
    _deliver(spark, landing, [(1, "f", T0, text), (2, "f", T0, text)])
    job = threading.Thread(
        target=S.streaming_media_hourly_counts, args=(spark, landing, ck, out, late, dedup, {"processingTime": "1 second"})
    )
    job.start()
    found, until = [], time.monotonic() + 90
    while not found and time.monotonic() < until:
        time.sleep(1)
        if (tmp_path / "out" / "parts").exists() and (tmp_path / "out" / "bases").exists():
            found = [r.n_impressions for r in sinks.read_current(spark, out, ["hour", "media_id", "open_hour"]).collect()]
    for query in spark.streams.active:
        query.stop()
    job.join(60)
    assert found == [1]


def test_each_line_is_trimmed_and_dated_once(spark):
    lines = spark.createDataFrame([(1, "f", T0, "made-up line")], S.LINE_SCHEMA)
    late = S._stream_impressions(lines).where("received > event_ts + interval 1 day").select("event_ts", "media_id")
    plan = late._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("trim(line#") == 1 and plan.count("yyyymmddhhmmssz") == 1
