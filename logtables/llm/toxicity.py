"""Toxicity scores from a weighted lexicon learned from labelled texts.

Texts are folded first: lower case, look-alike letters of other scripts and
digits that stand for letters become plain letters. Lexicon entries are whole
words and word beginnings, which cover inflected forms. One Aho-Corasick pass
finds them all; each word counts once, with its heaviest entry, unless it lies
in an exception phrase. The sum is divided by the number of words, and the
score is one half at the threshold that separates the labelled texts best.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtables.llm.texts import bounded_sample, crc_of_id, map_texts, saved

# Letters of other scripts and digits, and the letters that they are read as.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "к": "k", "м": "m",
    "т": "t", "н": "h", "в": "b", "ԁ": "d", "ո": "n", "α": "a", "ε": "e", "ο": "o", "ρ": "p", "ι": "i", "κ": "k",
    "ν": "v", "τ": "t", "υ": "u", "ı": "i", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b",
    "​": "", "­": "",
}
FOLD = str.maketrans(LOOK_ALIKES)
BETWEEN = re.compile(r"[\W_]+")
PREFIXES = (4, 5, 6)
# Harmless phrases that hold a word which is often an insult.
EXCEPTIONS = ("clown fish", "trash can", "trash bin", "stupid question", "sore loser")


def fold(text: str | None) -> str:
    """Folded words with one space before each and one at the end."""
    return " " + BETWEEN.sub(" ", (text or "").lower().translate(FOLD)).strip() + " "


def entries_of(line: str) -> set[str]:
    """Words and word beginnings of a folded text, each once."""
    found = set()
    for word in set(line.split()):
        found.add(f" {word} ")
        found.update(" " + word[:n] for n in PREFIXES if len(word) > n)
    return found


@dataclass(frozen=True)
class Lexicon:
    """Entries with their weights, and the density of weight at score one half."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    threshold: float = 1.0

    def automaton(self):
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)), None))
        found.make_automaton()
        return found


def density(line: str, automaton) -> float:
    """Lexicon weight for each hundred words of a folded text."""
    heaviest, harmless = {}, []
    for end, (size, weight) in automaton.iter(line):
        start = end + 1 - size
        if weight is None:
            harmless.append((start, end))
        else:
            heaviest[start] = max(weight, heaviest.get(start, 0.0))
    harmless.sort(reverse=True)
    total, until = 0.0, 0
    for at in sorted(heaviest):
        while harmless and harmless[-1][0] <= at:
            until = max(until, harmless.pop()[1])
        total += heaviest[at] if at >= until else 0
    return 100 * total / max(line.count(" ") - 1, 1)


def densities(docs: DataFrame, lexicon: Lexicon, id_col: str, text_col: str) -> DataFrame:
    def start():
        automaton = lexicon.automaton()
        return lambda texts: ([density(fold(t), automaton) for t in texts],)

    return map_texts(docs, id_col, text_col, "density double", start)


def entry_counts(docs: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """In how many texts of either label each entry occurs; a null entry counts the texts."""

    def run(batches):
        counts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[label].update(entries_of(fold(text)))
                counts[label][None] += 1
        entries = list(counts[0].keys() | counts[1].keys())
        for i in range(0, len(entries), 100_000):
            part = entries[i:i + 100_000]
            columns = [part, [counts[1][e] for e in part], [counts[0][e] for e in part]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["entry", "toxic", "clean"]
            )

    return docs.select(F.col(text_col).cast("string"), label_col).mapInArrow(
        run, "entry string, toxic long, clean long"
    ).groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def best_threshold(values: np.ndarray, toxic: np.ndarray) -> float:
    """The density that separates the labels with fewest errors, midway between neighbours."""
    levels = np.unique(values)
    if len(levels) < 2:
        return max(float(levels[0]) * 2 if len(levels) else 1.0, 1.0)
    cuts = (levels[1:] + levels[:-1]) / 2
    missed = np.searchsorted(np.sort(values[toxic]), cuts)
    wrong = (~toxic).sum() - np.searchsorted(np.sort(values[~toxic]), cuts)
    return float(cuts[np.argmin(missed + wrong)])


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    most_training_rows: int = 20_000, most_entries: int = 5_000, least_ratio: float = 20.0,
    exceptions: tuple[str, ...] = EXCEPTIONS,
) -> Lexicon:
    """Fit weights and threshold on about ``most_training_rows`` labelled texts at most.

    An entry weighs the logarithm of how many times likelier it is in toxic
    texts. It needs at least ``least_ratio`` times, in one of a hundred toxic
    texts and in three; of more than ``most_entries`` such entries those in the
    most toxic texts stay. Copies of a text teach once.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.max(label_col).cast("int").alias("_label"))
    labelled = docs.where(F.col(text_col).isNotNull()).select(id_col, text_col)
    chosen = bounded_sample(labelled.select(id_col).join(known, id_col), id_col, most_training_rows)
    rows = saved(labelled.join(F.broadcast(chosen), id_col).dropDuplicates([text_col]))
    counts = entry_counts(rows, text_col, "_label")
    total = counts.where(F.col("entry").isNull()).first()
    if total is None or not total.toxic or not total.clean:
        return Lexicon({}, exceptions)
    ratio = ((F.col("toxic") + 0.5) / total.toxic) / ((F.col("clean") + 0.5) / total.clean)
    found = (
        counts.where(F.col("entry").isNotNull() & (F.col("toxic") >= max(3, total.toxic / 100)) & (ratio >= least_ratio))
        .select("entry", F.log(ratio).alias("weight"), "toxic")
        .orderBy(F.desc("toxic"), "entry").limit(most_entries).collect()
    )
    lexicon = Lexicon({r.entry: r.weight for r in found}, exceptions)
    scored = densities(rows, lexicon, id_col, text_col).join(F.broadcast(chosen), id_col).select("density", "_label").toPandas()
    threshold = best_threshold(scored["density"].to_numpy(), scored["_label"].to_numpy() == 1)
    return Lexicon(lexicon.weights, exceptions, threshold)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` from 0 to 1 and ``predicted`` (1 from one half) of each whole text.

    A text without words, null included, scores 0.
    """
    scored = densities(docs, lexicon, id_col, text_col)
    score = F.col("density") / (F.col("density") + F.lit(lexicon.threshold))
    return scored.select(id_col, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def judge_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **learning) -> DataFrame:
    """Scores of all documents by a lexicon that a fifth of them, dealt by the
    CRC-32 of their id (``held_out``), has not taught."""
    held_out = F.coalesce(crc_of_id(id_col) % 5 == 0, F.lit(False))
    lexicon = learn_lexicon(docs.where(~held_out), labels, id_col, text_col, **learning)
    return score_toxicity(docs, lexicon, id_col, text_col).withColumn("held_out", held_out)
