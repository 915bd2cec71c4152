"""Quality verdicts from a learned decision list over text statistics.

Each document is reduced to a few counts. Labelled documents then teach an
ordered list of rules by sequential covering: a rule is a conjunction of
thresholds that is grown condition by condition on two thirds of the rows and
pruned on the rest; what it covers is set aside before the next rule is
grown. The list becomes one ordered Spark conditional expression.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtables.llm.texts import bounded_sample, map_texts, saved

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
STATISTICS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_distinct_words long, n_upper_words long, n_marks long, n_digits long"
)
DIGITS = re.compile(r"[0-9]+")


def _repeat_words(words: list[str]) -> int:
    """Words inside a three-word window that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    inside = bytearray(len(words))
    for i, window in enumerate(windows):
        if counts[window] > 1:
            inside[i:i + 3] = b"\1\1\1"
    return sum(inside)


def _statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeat_words(words),
        len(lines),
        len(set(words)),
        sum(map(str.isupper, words)),
        text.count("!") + text.count("?"),
        sum(map(len, DIGITS.findall(text))),
    )


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over each whole text; a null or empty text has zeros."""

    def start():
        return lambda texts: list(zip(*map(_statistics, texts)))

    return map_texts(docs, id_col, text_col, STATISTICS, start)


def measures() -> dict[str, Column]:
    """What the rules compare with thresholds, from the columns of STATISTICS."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "dup_line_share": F.col("n_dup_lines") / lines,
        "repeat_word_share": F.col("n_repeat_words") / words,
        "distinct_word_share": F.col("n_distinct_words") / words,
        "upper_word_share": F.col("n_upper_words") / words,
        "marks_per_word": F.col("n_marks") / words,
        "digits_per_word": F.col("n_digits") / words,
        "n_words": F.col("n_words").cast("double"),
    }


@dataclass(frozen=True)
class Condition:
    """``measure >= threshold`` (above) or ``measure < threshold``."""

    measure: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.measure]
        return values >= self.threshold if self.above else values < self.threshold

    def column(self) -> Column:
        value = measures()[self.measure]
        return value >= self.threshold if self.above else value < self.threshold


def _covers(rule, table, rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows & condition.holds(table)
    return rows


def _precision(rule, table, bad, rows) -> tuple[float, int]:
    inside = _covers(rule, table, rows)
    hits = int((inside & bad).sum())
    return (hits + 1) / (int(inside.sum()) + 2), hits


def _grow(table, bad, rows, most_conditions: int) -> list[Condition]:
    """Add the condition of greatest information gain until no good row is covered."""
    rule: list[Condition] = []
    while len(rule) < most_conditions and (rows & ~bad).any():
        p0, n0 = (rows & bad).sum(), rows.sum()
        best, gain = None, 1e-9
        for name, values in table.items():
            cuts = np.unique(np.quantile(values[rows & bad], np.linspace(0, 1, 33)))
            for cut in cuts:
                for above in (True, False):
                    inside = rows & (values >= cut if above else values < cut)
                    p, n = (inside & bad).sum(), inside.sum()
                    if p:
                        g = p * (np.log2(p / n) - np.log2(p0 / n0))
                        if g > gain:
                            best, gain = Condition(name, above, float(cut)), g
        if best is None:
            break
        rule.append(best)
        rows = rows & best.holds(table)
    return rule


def learn_rules(
    table: dict[str, np.ndarray], bad: np.ndarray, least_precision: float = 0.9, most_rules: int = 12,
    most_conditions: int = 4, least_rows: int = 3, seed: int = 7,
) -> list[list[Condition]]:
    """Ordered conjunctions, each of which marks rows as bad."""
    held = np.random.default_rng(seed).random(len(bad)) < 1 / 3
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < most_rules and (left & bad & ~held).sum() >= least_rows:
        rule = _grow(table, bad, left & ~held, most_conditions)
        if not rule:
            break
        check = left & held if (left & held & bad).any() else left
        while len(rule) > 1 and _precision(rule[:-1], table, bad, check)[0] >= _precision(rule, table, bad, check)[0]:
            rule = rule[:-1]
        inside = _covers(rule, table, left)
        if (inside & bad).sum() < max(least_rows, least_precision * inside.sum()):
            break
        rules.append(rule)
        left &= ~inside
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """True for rows to keep: the first rule that holds rejects the row."""
    kept = None
    for rule in rules:
        holds = rule[0].column()
        for condition in rule[1:]:
            holds = holds & condition.column()
        kept = F.when(holds, F.lit(False)) if kept is None else kept.when(holds, F.lit(False))
    return F.lit(True) if kept is None else kept.otherwise(F.lit(True))


def judge_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", most_training_rows: int = 20_000,
) -> DataFrame:
    """Statistics of every document with ``base_failed`` and ``kept``.

    ``labels`` holds the same id and a quality of 0 or 1; null labels teach
    nothing. The rules are fitted on about ``most_training_rows`` labelled
    rows at most; without labels of both kinds there are none, and only the
    base rule decides. A document fails the base rule with fewer than 50
    words, or if over half of its words lie in repeated three-word windows.
    """
    statistics = saved(text_statistics(docs, id_col, text_col))
    known = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col)).agg(F.min(label_col).alias("_label"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    training = statistics.where(~base_failed).join(known, id_col)
    named = measures()
    rows = bounded_sample(training, id_col, most_training_rows).select(
        F.xxhash64(id_col).alias("_order"), (F.col("_label") == 0).alias("_bad"),
        *(c.alias(n) for n, c in named.items())
    ).toPandas().sort_values(["_order", *named])
    bad = rows["_bad"].to_numpy(bool)
    rules = learn_rules({n: rows[n].to_numpy(float) for n in named}, bad) if bad.any() and not bad.all() else []
    return statistics.withColumn("base_failed", base_failed).withColumn(
        "kept", ~F.col("base_failed") & verdict(rules)
    )
