"""Grouped counts and keyed de-duplication.

All of these are plain ``groupBy``/``agg`` plans, so Spark pre-aggregates
inside each map task before shuffling: a cookie that holds a large share of
the log is collapsed to one partial row per task before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtables.sources.logs import words as explode_words


def count_by_key(df: DataFrame, key: str = "cookie", name: str = "n") -> DataFrame:
    """Records per key, duplicates included."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def latest_by_key(df: DataFrame, key: str = "cookie", col: str = "day") -> DataFrame:
    """Each key's greatest value of ``col`` (string order for strings), value first."""
    return df.groupBy(key).agg(F.max(col).alias(col)).select(col, key)


def count_by_latest(df: DataFrame, key: str = "cookie", col: str = "day", name: str = "n") -> DataFrame:
    """Keys per latest value: every key counts once, on its greatest ``col``."""
    return latest_by_key(df, key, col).groupBy(col).agg(F.count(F.lit(1)).alias(name))


def word_count(lines: DataFrame, line_col: str = "line", keep_empty: bool = True) -> DataFrame:
    """Occurrences of each space-separated token over all lines."""
    return count_by_key(explode_words(lines, line_col, keep_empty=keep_empty), "word")


def distinct_records(df: DataFrame, cols) -> DataFrame:
    """Exact duplicates of the chosen columns removed."""
    return df.select(*cols).distinct()


def one_per_row_key(df: DataFrame, cols, key: str = "row_key") -> DataFrame:
    """One record per row key: the greatest tuple of ``cols`` wins.

    Choosing a whole record (rather than the greatest value per column) keeps
    the cells of a row consistent with each other.
    """
    best = F.max(F.struct(*[F.col(c) for c in cols])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in cols])


def distinct_count_by(df: DataFrame, group_cols, distinct_col: str, count_name: str, rows_name: str | None = None) -> DataFrame:
    """Distinct values of ``distinct_col`` (and optionally rows) per group.

    Written as two aggregations, first on (group, value) and then on group,
    so that partial aggregation removes repeats of a hot value before any
    shuffle of the raw rows.
    """
    group_cols = list(group_cols)
    inner = df.groupBy(*group_cols, distinct_col).agg(F.count(F.lit(1)).alias("_rows"))
    aggs = [F.count(F.lit(1)).alias(count_name)]
    if rows_name:
        aggs.append(F.sum("_rows").alias(rows_name))
    return inner.groupBy(*group_cols).agg(*aggs)
