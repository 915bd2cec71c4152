"""Keywords of files and the return model's examples, on small made-up logs."""

from __future__ import annotations

import datetime as dt
import math

from logtables.plans.models import return_examples
from logtables.plans.words import file_keywords_of, normalized_word_count_of


def test_keywords_prefer_words_that_other_files_lack(spark):
    # Made-up lines: "the" is in every file, one file has no words at all.
    rows = [("a", "The cat, the CAT."), ("a", "the dog"), ("b", "the dog"), ("c", " ... ")]
    got = file_keywords_of(spark.createDataFrame(rows, "file string, line string"), n=2).collect()
    score = lambda n, files: round(n * math.log(3 / files), 6)
    assert sorted(map(tuple, got)) == [
        ("a", 1, "cat", 2, score(2, 1)), ("a", 2, "the", 3, score(3, 2)), ("b", 1, "dog", 1, score(1, 2)), ("b", 2, "the", 1, score(1, 2)),
    ]


def test_keywords_normalise_the_text_once(spark):
    # Made-up lines: repeated, without a file, without text.
    rows = [(None, "x y"), ("a", "x"), ("a", "x"), ("a", None), ("b", None), ("b", "")]
    found = file_keywords_of(spark.createDataFrame(rows, "file string, line string"))
    score = lambda n, files: round(n * math.log(2 / files), 6)
    assert {tuple(r) for r in found.collect()} == {(None, 1, "y", 1, score(1, 1)), (None, 2, "x", 1, score(1, 2)), ("a", 1, "x", 2, score(2, 2))}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Join" not in plan


def test_examples_count_impressions_on_days_without_a_visit(spark):
    day = lambda n: dt.datetime(2026, 3, n, tzinfo=dt.timezone.utc)
    visit = lambda i, n: (i, day(n), f"c\t2026-03-{n:02}")
    # Made-up log lines; one visit is dated far in the future.
    visits = [visit(1, 1), visit(2, 5), visit(3, 20), (4, day(20), "c\t2099-01-01")]
    shown = [",".join(["c"] + [""] * 11 + [f"202603{n:02}000000"] + [""] * 12 + ["p"]) for n in (2, 3, 6)]
    examples = return_examples(
        spark.createDataFrame(visits, "line_id long, received timestamp, line string"),
        spark.createDataFrame([(s,) for s in shown], "line string"),
    )
    got = sorted((r.day.day, r.impressions_so_far, r.days_so_far, r.gap_days, r.label) for r in examples.collect())
    assert got == [(1, 0, 1, 0, 1), (5, 2, 2, 4, 0)]


def test_words_are_normalised_once_for_each_token(spark):
    # Made-up text: white space beyond ASCII, a separator control that is none, combining marks, punctuation only.
    lines = [("Straße　STRASSE, “café”",), ("café a\x1cb ...",), (None,), ("",)]
    got = {r.word: r.n for r in normalized_word_count_of(spark.createDataFrame(lines, "line string")).collect()}
    assert got == {"strasse": 2, "café": 2, "a\x1cb": 1}
