"""Word statistics over the text corpus (``text_lines``: file, line).

Words are the non-empty tokens of a trimmed line split on single spaces:
exact, case-sensitive, punctuation and Unicode form kept. Only the
normalised count needs Python (Unicode normalisation and case folding); it
runs as a vectorised pandas UDF per line, and the counting stays in Spark.
"""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtables.functions.text import jtrim
from logtables.operators.aggregates import word_count
from logtables.operators.ordering import top_n, top_n_per_group
from logtables.sources.logs import line_words, words
from logtables.sources.log_sql import WORD_CTES, with_ctes
from logtables.sources.tables import read_table

# Python functions of this module run inside tasks; ship them with the job so
# that executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def word_counts_of(lines: DataFrame) -> DataFrame:
    """(word, n) over non-empty words."""
    return word_count(lines, keep_empty=False)


def top_words_of(lines: DataFrame, n: int = 100) -> DataFrame:
    ranked = top_n(word_counts_of(lines), [F.col("n").desc(), F.col("word").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "word", "n")


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 most frequent words, ties broken by word bytes."""
    return top_words_of(_lines(spark, base_dir))


def word_document_frequency_of(lines: DataFrame) -> DataFrame:
    per_file = words(lines).groupBy("word", "file").agg(F.count(F.lit(1)).alias("_n"))
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("_n").alias("n")
    )


def word_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per word: files containing it and its total occurrences."""
    return word_document_frequency_of(_lines(spark, base_dir))


def word_bigram_counts_of(lines: DataFrame) -> DataFrame:
    w = F.col("words")
    size = F.size(w)
    pairs = F.when(
        size >= 2,
        F.arrays_zip(F.slice(w, 1, size - 1).alias("first"), F.slice(w, 2, size - 1).alias("second")),
    )
    exploded = line_words(lines).select(F.explode(pairs).alias("p"))
    return exploded.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second")).agg(
        F.count(F.lit(1)).alias("n")
    )


def word_bigram_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of adjacent word pairs within each line."""
    return word_bigram_counts_of(_lines(spark, base_dir))


def word_length_distribution_of(lines: DataFrame) -> DataFrame:
    counts = word_counts_of(lines)
    return counts.groupBy(F.char_length("word").cast("int").alias("length")).agg(
        F.sum("n").alias("n_tokens"), F.count(F.lit(1)).alias("n_words")
    )


def word_length_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per word length in code points: tokens and distinct words."""
    return word_length_distribution_of(_lines(spark, base_dir))


def text_file_stats_of(lines: DataFrame) -> DataFrame:
    with_words = line_words(lines)
    per_file = with_words.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(jtrim("line") == "").alias("n_blank"),
        F.sum(F.size("words")).cast("long").alias("n_words"),
    )
    distinct = (
        with_words.select("file", F.explode("words").alias("word"))
        .distinct()
        .groupBy("file")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    return per_file.join(distinct, "file", "left").select(
        "file", "n_lines", "n_blank", "n_words", F.coalesce("n_distinct", F.lit(0)).alias("n_distinct")
    )


def text_file_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: lines, blank lines, words and distinct words."""
    return text_file_stats_of(_lines(spark, base_dir))


# ------------------------------------------------------------ normalised words

def _normalise_line(text: str | None) -> list[str]:
    import regex

    if text is None:
        return []
    out = []
    for token in regex.split(r"\p{White_Space}+", unicodedata.normalize("NFC", text)):
        word = regex.sub(r"^\p{P}+|\p{P}+$", "", token.casefold())
        if word:
            out.append(word)
    return out


@F.pandas_udf(T.ArrayType(T.StringType()))
def normalised_words(lines: pd.Series) -> pd.Series:
    """NFC, split on Unicode white space, full case folding, edge punctuation stripped."""
    return lines.map(_normalise_line)


def normalised_counts(lines: DataFrame, *keys: str) -> DataFrame:
    """Normalised words of each key with their count ``n``.

    Normalising moves no white space, so tokens are split and counted first,
    and each distinct one is normalised once.
    """
    tokens = lines.select(*keys, F.explode(F.split("line", r"\p{IsWhite_Space}+")).alias("_token"))
    counts = tokens.groupBy(*keys, "_token").agg(F.count(F.lit(1)).alias("_n"))
    return counts.select(*keys, "_n", F.explode(normalised_words("_token")).alias("word")).groupBy(*keys, "word").agg(
        F.sum("_n").alias("n")
    )


def normalized_word_count_of(lines: DataFrame) -> DataFrame:
    return normalised_counts(lines)


def normalized_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts after NFC normalisation, case folding and edge-punctuation stripping."""
    return normalized_word_count_of(_lines(spark, base_dir))


KEYWORDS_PER_FILE = 10


def file_keywords_of(lines: DataFrame, n: int = KEYWORDS_PER_FILE) -> DataFrame:
    """Words ranked in each file by their count times the logarithm of how few files hold them."""
    n_files = lines.agg(F.count_distinct("file")).first()[0]
    # A join with the counts of files would read and normalise the text twice.
    counts = normalised_counts(lines, "file").withColumn("_files", F.count(F.lit(1)).over(Window.partitionBy("word")))
    scored = counts.withColumn("score", F.round(F.col("n") * F.log(F.lit(n_files) / F.col("_files")), 6))
    return top_n_per_group(scored, ["file"], [F.desc("score"), "word"], n).select("file", "rank", "word", "n", "score")


def file_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words that best set each file apart: frequent in it, rare in the others."""
    return file_keywords_of(_lines(spark, base_dir))


# ------------------------------------------------------------ frequent words

FREQUENT_SHARE = 0.001
TRACKED_WORDS = 50_000  # counters of a task; counts are off by at most 0.01% of all tokens


def approx_top_words_of(lines: DataFrame, share: float = FREQUENT_SHARE, tracked: int = TRACKED_WORDS) -> DataFrame:
    """Words holding at least ``share`` of all tokens, found in one pass and bounded memory.

    A frequent-items sketch of each task keeps ``tracked`` counters. Its counts
    may be too high or low by 5 / ``tracked`` of all tokens, and words that
    reach ``share`` within that error are reported too.
    """
    error = 5 / tracked
    most = min(tracked, int(2 / max(share - 2 * error, 1 / tracked)))
    sketched = words(lines).agg(F.count(F.lit(1)).alias("_total"), F.expr(f"approx_top_k(word, {most}, {tracked})").alias("_top"))
    return sketched.select("_total", F.inline("_top").alias("word", "n")).where(F.col("n") >= F.col("_total") * (share - error)).select(
        "word", F.col("n").cast("double").alias("n_est")
    )


def approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word with at least 0.1% of all tokens, with its estimated count."""
    return approx_top_words_of(_lines(spark, base_dir))


# ------------------------------------------------------------ the same, as SQL
# Plain-SQL statements of the reports above (DuckDB dialect, tables registered
# under their own names); the test suite checks the Spark plans against them.

TOP_WORDS_SQL = with_ctes(WORD_CTES) + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*) AS n FROM tl_tokens GROUP BY word) ORDER BY n DESC, word LIMIT 100"""

WORD_DOCUMENT_FREQUENCY_SQL = with_ctes(WORD_CTES) + """
SELECT word, count(DISTINCT file) AS n_files, count(*) AS n FROM tl_tokens GROUP BY word"""

WORD_BIGRAM_COUNTS_SQL = with_ctes(WORD_CTES) + """,
b AS (SELECT unnest(list_zip(w[1:len(w) - 1], w[2:len(w)])) AS p FROM tl_words WHERE len(w) >= 2)
SELECT p[1] AS first, p[2] AS second, count(*) AS n FROM b GROUP BY 1, 2"""

WORD_LENGTH_DISTRIBUTION_SQL = with_ctes(WORD_CTES) + """
SELECT CAST(length(word) AS INTEGER) AS length, count(*) AS n_tokens, count(DISTINCT word) AS n_words
FROM tl_tokens GROUP BY 1"""

TEXT_FILE_STATS_SQL = with_ctes(WORD_CTES) + r""",
l AS (SELECT file, count(*) AS n_lines,
             count(*) FILTER (WHERE regexp_full_match(line, '[\x00-\x20]*')) AS n_blank,
             sum(len(w))::BIGINT AS n_words
      FROM tl_words GROUP BY file),
d AS (SELECT file, count(DISTINCT word) AS n_distinct FROM tl_tokens GROUP BY file)
SELECT l.file, n_lines, n_blank, n_words, coalesce(n_distinct, 0) AS n_distinct
FROM l LEFT JOIN d USING (file)"""

WORD_COUNTS_SQL = with_ctes(WORD_CTES) + """
SELECT word, count(*) AS n FROM tl_tokens GROUP BY word"""
