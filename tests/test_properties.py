"""Reports without a SQL statement, checked against brute-force versions,
exact laws or statistical bounds."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from logtables.operators.cells import apply_changes, current_cells
from logtables.operators.graph import bipartite_components
from logtables.operators.sessions import sessionize
from logtables.plans import households, impressions, pairs, sketches, words
from logtables.plans.cookies import COOKIE_COUNTS_SQL, DAILY_ACTIVE_COOKIES_SQL
from logtables.plans.impressions import MEDIA_REACH_FREQUENCY_SQL
from logtables.plans.words import WORD_COUNTS_SQL
from logtables.streaming.sinks import prepare_table, read_current, upsert_batch

from compare import duckdb_rows

UTC = dt.timezone.utc


# ------------------------------------------------------------ sessions

def brute_sessions(events, gap=1800):
    out = []
    by_key = {}
    for k, t in events:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > gap:
                out.append((k, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((k, start, prev, n))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 3, 1, tzinfo=UTC)
    events = []
    for key in ["hot", "a", "b", ""]:
        t = base
        for _ in range(400 if key == "hot" else 40):
            t += dt.timedelta(seconds=rnd.choice([0, 1, 60, 1799, 1800, 1801, 3600, 7200 * 3]))
            events.append((key, t))
    df = spark.createDataFrame(events, "cookie string, event_ts timestamp")
    got = sorted(
        (r.cookie, r.session_start.replace(tzinfo=UTC), r.session_end.replace(tzinfo=UTC), r.n_impressions)
        for r in sessionize(df).collect()
    )
    want = [(k, s.replace(tzinfo=UTC), e.replace(tzinfo=UTC), n) for k, s, e, n in brute_sessions(events)]
    assert got == want


# ------------------------------------------------------------ pairs

@pytest.mark.parametrize("bits", [0, 2, 20])
def test_median_with_any_bucket_width(spark, bits):
    rnd = random.Random(bits)
    rows = [(7, rnd.randint(-50, 50)) for _ in range(501)] + [(1, 5), (1, 5), (2, -2147483648), (2, 2147483647)]
    rows += [(3, v) for v in (4, 1, 3, 2)]
    got = {r.k: (r.n, r.median_v) for r in pairs.lower_median_per_key(spark.createDataFrame(rows, "k int, v int"), bits).collect()}
    want = {}
    for k in {k for k, _ in rows}:
        vs = sorted(v for kk, v in rows if kk == k)
        want[k] = (len(vs), vs[(len(vs) - 1) // 2])
    assert got == want


def test_top_values_keep_duplicates(spark):
    rows = [(1, 9), (1, 9), (1, 3), (1, 1), (2, 5)]
    ranked = pairs.top_n_per_group(spark.createDataFrame(rows, "k int, v int"), ["k"], [F.col("v").desc()], 3)
    assert sorted((r.k, r.rank, r.v) for r in ranked.collect()) == [(1, 1, 9), (1, 2, 9), (1, 3, 3), (2, 1, 5)]


def test_top_values_plan_limits_before_shuffle(spark):
    df = pairs.pair_top_values_per_key(spark, data_dir())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


# ------------------------------------------------------------ households

def union_find_components(pairs_):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, ip in pairs_:
        a, b = find(("c", c)), find(("i", ip))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        if node[0] == "c":
            groups.setdefault(find(node), []).append(node[1])
    return {c: (min(m, key=lambda s: s.encode()), len(m)) for m in groups.values() for c in m}


def test_households_match_union_find(spark):
    base = data_dir()
    edges, cookies = households.household_links(spark.read.parquet(f"{base}/impression_lines.parquet"))
    links = [(r.cookie, r.ip) for r in edges.collect()]
    want = union_find_components(links)
    for r in cookies.collect():
        want.setdefault(r.cookie, (r.cookie, 1))
    got = {r.cookie: (r.household, r.size) for r in households.cookie_household_components(spark, base).collect()}
    assert got == want


def test_components_of_a_chain(spark):
    links = [(f"c{i}", f"ip{i}") for i in range(12)] + [(f"c{i + 1}", f"ip{i}") for i in range(11)]
    labels = bipartite_components(spark.createDataFrame(links, "cookie string, ip string"), "cookie", "ip")
    assert {r.component for r in labels.collect()} == {"c0"}


# ------------------------------------------------------------ sketches and samples

def test_approx_distinct_within_two_percent(spark):
    base = data_dir()
    exact = {r[0]: r[1] for r in duckdb_rows(DAILY_ACTIVE_COOKIES_SQL, base, ["day", "n_cookies"])}
    est = {r.day: r.n_cookies_est for r in sketches.approx_daily_active_cookies(spark, base).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.02 * exact[d] for d in exact)
    exact_reach = {r[0]: r[1] for r in duckdb_rows(MEDIA_REACH_FREQUENCY_SQL, base, ["media_id", "reach"])}
    est_reach = {r.media_id: r.reach_est for r in sketches.approx_media_reach(spark, base).collect()}
    assert set(est_reach) == set(exact_reach)
    assert all(abs(est_reach[m] - exact_reach[m]) <= 0.02 * exact_reach[m] for m in exact_reach)


def test_approx_quantiles_rank_error(spark):
    base = data_dir()
    ns = sorted(r[1] for r in duckdb_rows(COOKIE_COUNTS_SQL, base, ["cookie", "n"]))
    m = len(ns)
    for r in sketches.approx_cookie_count_quantiles(spark, base).collect():
        lo, hi = (r.p - 0.005) * m, (r.p + 0.005) * m
        ranks = [i + 1 for i, n in enumerate(ns) if n == r.n_at_p]
        assert ranks and min(ranks) <= hi and max(ranks) >= lo


def test_approx_top_words_bounds(spark):
    base = data_dir()
    exact = {r[0]: r[1] for r in duckdb_rows(WORD_COUNTS_SQL, base, ["word", "n"])}
    total = sum(exact.values())
    got = {r.word: r.n_est for r in words.approx_top_words(spark, base).collect()}
    assert {w for w, n in exact.items() if n >= 0.001 * total} <= set(got)
    assert all(exact[w] >= 0.0005 * total and abs(n - exact[w]) <= 0.0001 * total for w, n in got.items())


def test_sample_is_distinct_minimal_and_near_one_percent(spark):
    base = data_dir("sf0.1")
    con = duckdb.connect()
    items = con.execute(
        f"SELECT regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t, min(line_id) "
        f"FROM read_parquet('{base}/impression_lines.parquet') GROUP BY t"
    ).fetchall()
    first = {t: i for t, i in items}
    rows = impressions.sampled_impressions(spark, base).collect()
    n, p = len(first), 0.01
    assert abs(len(rows) - n * p) <= 4 * (n * p * (1 - p)) ** 0.5
    assert len({r.line for r in rows}) == len(rows)
    assert all(first[r.line] == r.line_id for r in rows)


# ------------------------------------------------------------ normalised words

def test_normalised_words_laws(spark):
    # Made-up lines for the test: the same words in other cases, forms and spacing.
    lines = ["Café «Straße»", "CAFÉ strasse!!", "café\tSTRASSE", "", "¿Qué?  ¡qué!"]
    df = spark.createDataFrame([(i, "f", s) for i, s in enumerate(lines)], "line_id long, file string, line string")
    got = {r.word: r.n for r in words.normalized_word_count_of(df).collect()}
    assert got == {unicodedata.normalize("NFC", "café"): 3, "strasse": 3, "qué": 2}


# ------------------------------------------------------------ change feed

CELL_SCHEMA = "row_key string, family string, qualifier string, ts long, value string"
CHANGE_SCHEMA = "change_id long, kind string, row_key string, family string, qualifier string, ts long, value string"


def test_change_feed_rules_and_order_independence(spark):
    stored = [("r1", "info", "", 10, "old"), ("r1", "contact", "email", 10, "e@x"), ("r2", "info", "", 5, "x"),
              ("r3", "misc", "note", 1, "undeclared")]
    feed = [(1, "put", "r1", "info", "", 20, "new"), (2, "delete", "r1", "contact", None, 10, None),
            (3, "put", "r2", "info", "", 5, "y"), (4, "delete", "r2", None, None, 30, None),
            (5, "put", "r2", "info", "", 30, "masked"), (6, "put", "r4", "misc", "q", 1, "z"),
            (1, "put", "r1", "info", "", 20, "new")]
    limits = spark.createDataFrame([("info", 3), ("contact", 3)], "family string, max_versions int")
    results = []
    for order in (feed, list(reversed(feed))):
        kept, quarantine = apply_changes(
            spark.createDataFrame(stored, CELL_SCHEMA), spark.createDataFrame(order, CHANGE_SCHEMA), limits
        )
        results.append(sorted(tuple(r) for r in current_cells(kept).collect()))
        assert sorted((r.source, r.row_key) for r in quarantine.collect()) == [("change", "r4"), ("stored", "r3")]
    assert results[0] == results[1] == [("r1", "info", "", 20, "new")]


def test_applied_changes_come_in_key_order_from_one_sort(spark):
    # Made-up versions and puts: repeated rows, equal times, nulls, an undeclared family.
    stored = [(f"r{i % 7}", "info", q, i % 5, f"v{i}") for i in range(60) for q in ("", "a")] * 2
    stored += [("r1", None, "a", 1, "x"), ("r1", "info", None, 1, "x"), ("r1", "info", "a", None, "x"), (None, "gone", "a", 1, "x"), ("r1", "gone", "a", 1, "x")]
    feed = [(1, "put", "r1", "info", "a", 4, "a"), (2, "put", "r1", "info", "a", 4, "b"), (3, "put", "r1", "info", "a", 9, None),
            (4, "delete", "r2", None, None, 2, None), (5, "delete", "r3", "info", None, 9, None), (6, "put", "r8", "info", "", 1, "")]
    limits = spark.createDataFrame([("info", 2)], "family string, max_versions int")
    kept, quarantine = apply_changes(
        spark.createDataFrame(stored, CELL_SCHEMA), spark.createDataFrame(feed, CHANGE_SCHEMA), limits, once_per_id=False, in_key_order=True
    )
    best = {}
    for row, _, qualifier, ts, value in stored[:-5]:
        if not (row == "r3" or row == "r2" and ts <= 2):
            best[row, qualifier, ts] = max(value, best.get((row, qualifier, ts), ""))
    best |= {("r1", "a", 4): "b", ("r8", "", 1): ""}
    want = [(row, "info", q, ts, v) for (row, q, ts), v in best.items() if sum(k[:2] == (row, q) and k[2] > ts for k in best) < 2]
    rows = [tuple(r) for r in kept.collect()]
    assert sorted(rows) == sorted(want) and [r[:3] for r in rows] == sorted(r[:3] for r in rows)
    assert sorted((r.source, r.reason) for r in quarantine.collect()) == (
        [("change", "incomplete")] + [("stored", "incomplete")] * 4 + [("stored", "undeclared_family")]
    )
    plan = kept._jdf.queryExecution().executedPlan().toString().rpartition("Initial Plan")[2]
    assert plan.count("rangepartitioning") == 1 and "SortAggregate" not in plan


# ------------------------------------------------------------ upsert sink

def test_upsert_sink_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "t")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    second = spark.createDataFrame([("b", 5), ("c", 1)], "k string, n long")
    prepare_table(spark, path, "k string, n long")
    for batch_id, batch in ((0, first), (1, second), (1, second)):
        upsert_batch(batch, batch_id, path, ["k"])
    assert sorted(tuple(r) for r in read_current(spark, path, ["k"]).collect()) == [("a", 1), ("b", 5), ("c", 1)]


def test_overlap_counts_for_a_user_reaching_every_item(spark):
    from logtables.operators import similarity

    links = [("hot", f"m{i}") for i in range(12)] + [("u1", "m0"), ("u1", "m1"), ("u2", "m1"), ("u2", "m2"), ("u2", "m3")]
    df = spark.createDataFrame(links, "cookie string, media string")
    got = {(r.item_a, r.item_b): r.shared for r in similarity.shared_counts(df, "cookie", "media").collect()}
    want = {}
    users = {}
    for u, m in links:
        users.setdefault(u, set()).add(m)
    for ms in users.values():
        for a in ms:
            for b in ms:
                if a != b:
                    want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


@pytest.mark.parametrize("apart", [0, 1, 8])
def test_neighbours_beside_users_reaching_every_item(spark, apart):
    from logtables.operators.similarity import jaccard_neighbours

    rng = random.Random(3)
    items = [f"m{i}" for i in range(40)]
    links = [("everywhere", m) for m in items] + [(f"robot{i}", m) for i in range(3) for m in rng.sample(items, 25)]
    links += [(f"u{i}", m) for i in range(60) for m in rng.sample(items[:30], rng.randint(1, 3))]
    df = spark.createDataFrame(links + links[:20] + [(None, "m1"), ("u1", None)], "cookie string, media string")
    users = {m: {u for u, x in links if x == m} for m in items}
    want = set()
    for a in items:
        shared = {b: len(users[a] & users[b]) for b in items if b != a}
        score = {b: n / len(users[a] | users[b]) for b, n in shared.items()}
        best = sorted((b for b in shared if shared[b]), key=lambda b: (-score[b], -shared[b], b))[:4]
        want |= {(a, rank, b, shared[b], score[b]) for rank, b in enumerate(best, 1)}
    assert {tuple(r) for r in jaccard_neighbours(df, "cookie", "media", 4, apart).collect()} == want


def test_normalised_words_match_python_over_the_corpus(spark):
    import regex

    base = data_dir()
    lines = [r[0] for r in duckdb.connect().execute(
        f"SELECT line FROM read_parquet('{base}/text_lines.parquet')").fetchall()]
    want = {}
    for line in lines:
        for token in unicodedata.normalize("NFC", line).split():
            word = regex.sub(r"^\p{P}+|\p{P}+$", "", token.casefold())
            if word:
                want[word] = want.get(word, 0) + 1
    got = {r.word: r.n for r in words.normalized_word_count(spark, base).collect()}
    assert got == want


def test_models_score_every_held_out_row(spark):
    from logtables.plans import models

    base = data_dir()
    seg = models.cookie_segments_kmeans(spark, base)
    rows = seg.collect()
    assert len({r.cookie for r in rows}) == len(rows)
    assert {r.segment for r in rows} <= set(range(models.N_SEGMENTS))
    ret = models.cookie_return_model(spark, base).collect()
    assert ret and all(0.0 <= r.p_return <= 1.0 and r.label in (0, 1) for r in ret)
    assert ret[0].test_auc > 0.5
    clicks = models.click_probability_model(spark, base).collect()
    assert clicks and all(0.0 <= r.p_click <= 1.0 for r in clicks)


def test_value_pages_cover_each_key_in_order(spark):
    rows = [(7, v) for v in range(25, 0, -1)] + [(1, 3), (1, 3)]
    pages = pairs.paged_values_by_key(spark.createDataFrame(rows, "k int, v int"), 10).collect()
    got = {}
    for r in sorted(pages, key=lambda r: (r.k, r.page)):
        got.setdefault(r.k, []).append(list(r.vals))
    assert got == {1: [[3, 3]], 7: [list(range(1, 11)), list(range(11, 21)), list(range(21, 26))]}
