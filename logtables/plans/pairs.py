"""Reports over the log of whitespace-separated integer pairs ``k v``.

Key 7 may hold a large share of all pairs. Every report first counts equal
(k, v) pairs with a partial aggregation; per-key orderings then work on
distinct values, and the exact median narrows each key to one value bucket
before ordering, so no task ever orders all values of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtables.operators.ordering import running_aggregates, top_n_per_group, with_global_position
from logtables.sources.logs import int_pairs, parse_int_pairs
from logtables.sources.log_sql import PAIR_CTES, with_ctes
from logtables.sources.tables import read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pair_lines")


def pair_counts(pairs: DataFrame) -> DataFrame:
    """(k, v, c): how often each pair occurs."""
    return pairs.groupBy("k", "v").agg(F.count(F.lit(1)).alias("c"))


def sorted_values_by_key(pairs: DataFrame) -> DataFrame:
    """Each key with all its values ascending, duplicates kept, as ``vals``.

    Duplicates are counted before the shuffle and expanded after the sort.
    A key's list is one row, so its size is that key's number of pairs.
    """
    runs = pair_counts(pairs).groupBy("k").agg(
        F.sort_array(F.collect_list(F.struct("v", "c"))).alias("_runs")
    )
    vals = F.flatten(F.transform("_runs", lambda r: F.array_repeat(r["v"], r["c"].cast("int"))))
    return runs.select("k", vals.alias("vals"))


def pair_values_by_key_of(lines: DataFrame) -> DataFrame:
    return sorted_values_by_key(int_pairs(lines))


def pair_values_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key: all values as an ascending list, duplicates kept."""
    return pair_values_by_key_of(_lines(spark, base_dir))


def pair_key_stats_of(lines: DataFrame) -> DataFrame:
    return pair_counts(int_pairs(lines)).groupBy("k").agg(
        F.sum("c").alias("n"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.min("v").alias("min_v"),
        F.max("v").alias("max_v"),
        F.sum(F.col("v").cast("long") * F.col("c")).alias("sum_v"),
    )


def pair_key_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key: pairs, distinct values, minimum, maximum and exact sum."""
    return pair_key_stats_of(_lines(spark, base_dir))


# Width of the value buckets of the median search, in bits of the value.
MEDIAN_BUCKET_BITS = 20


def lower_median_per_key(pairs: DataFrame, bucket_bits: int = MEDIAN_BUCKET_BITS) -> DataFrame:
    """Per key: n and the value at 0-based position floor((n-1)/2) in ascending order.

    Two passes keep every ordering small. First, counts per (key, bucket of
    2**bucket_bits values) locate the bucket holding the median and its rank
    inside it (at most 2**(32-bucket_bits) buckets per key). Then only the
    distinct values of that bucket are ordered (at most 2**bucket_bits).
    """
    counts = pair_counts(pairs).withColumn("b", F.shiftright("v", bucket_bits))
    per_bucket = counts.groupBy("k", "b").agg(F.sum("c").alias("bc"))
    by_bucket = Window.partitionBy("k").orderBy("b")
    located = (
        per_bucket.withColumn(
            "before",
            F.coalesce(F.sum("bc").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .withColumn("n", F.sum("bc").over(Window.partitionBy("k")))
        .withColumn("target", F.floor((F.col("n") - 1) / 2))
        .where((F.col("before") <= F.col("target")) & (F.col("target") < F.col("before") + F.col("bc")))
        .select("k", "b", "n", (F.col("target") - F.col("before")).alias("r"))
    )
    inside = counts.join(located, ["k", "b"])
    by_value = Window.partitionBy("k").orderBy("v")
    ranked = inside.withColumn(
        "before",
        F.coalesce(F.sum("c").over(by_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    return ranked.where(
        (F.col("before") <= F.col("r")) & (F.col("r") < F.col("before") + F.col("c"))
    ).select("k", "n", F.col("v").alias("median_v"))


def pair_median_per_key_of(lines: DataFrame) -> DataFrame:
    return lower_median_per_key(int_pairs(lines))


def pair_median_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key: the exact lower median of its values."""
    return pair_median_per_key_of(_lines(spark, base_dir))


def pair_top_values_per_key_of(lines: DataFrame, n: int = 3) -> DataFrame:
    ranked = top_n_per_group(int_pairs(lines), ["k"], [F.col("v").desc()], n)
    return ranked.select("k", F.col("rank").cast("int"), "v")


def pair_top_values_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key: its three greatest values, duplicates kept, ranked from 1."""
    return pair_top_values_per_key_of(_lines(spark, base_dir))


def pair_line_quarantine_of(lines: DataFrame) -> DataFrame:
    return (
        parse_int_pairs(lines)
        .where(F.col("status") != "ok")
        .select("line_id", F.col("status").alias("reason"))
    )


def pair_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that give no pair: malformed integers, or fewer than two tokens."""
    return pair_line_quarantine_of(_lines(spark, base_dir))


def pair_running_totals_of(lines: DataFrame) -> DataFrame:
    """Equal pairs are counted first; a key with many values spans many tasks."""
    counted = pair_counts(int_pairs(lines)).withColumnRenamed("c", "n")
    values = counted.withColumn("_sum", F.col("v").cast("long") * F.col("n"))
    totals = running_aggregates(values, ["k"], ["v"], {"running_n": ("sum", "n"), "running_sum": ("sum", "_sum")})
    return totals.select("k", "v", "n", "running_n", "running_sum")


def pair_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each key's distinct values, ascending, with a running count and sum of its pairs."""
    return pair_running_totals_of(read_table(spark, base_dir, "pair_lines"))


# ------------------------------------------------------------ the same, as SQL
# Plain-SQL statements of the reports above (DuckDB dialect, tables registered
# under their own names); the test suite checks the Spark plans against them.

PAIR_VALUES_BY_KEY_SQL = with_ctes(PAIR_CTES) + """
SELECT k, list(v ORDER BY v) AS vals FROM pl_pairs GROUP BY k"""

PAIR_KEY_STATS_SQL = with_ctes(PAIR_CTES) + """
SELECT k, count(*) AS n, count(DISTINCT v) AS n_distinct, min(v) AS min_v, max(v) AS max_v,
       sum(v::BIGINT)::BIGINT AS sum_v
FROM pl_pairs GROUP BY k"""

PAIR_MEDIAN_PER_KEY_SQL = with_ctes(PAIR_CTES) + """
SELECT k, count(*) AS n, list(v ORDER BY v)[((count(*) - 1) // 2) + 1] AS median_v
FROM pl_pairs GROUP BY k"""

PAIR_TOP_VALUES_PER_KEY_SQL = with_ctes(PAIR_CTES) + """
SELECT k, CAST(row_number() OVER (PARTITION BY k ORDER BY v DESC) AS INTEGER) AS rank, v
FROM pl_pairs QUALIFY rank <= 3"""

PAIR_LINE_QUARANTINE_SQL = with_ctes(PAIR_CTES) + """
SELECT line_id, status AS reason FROM pl_status WHERE status <> 'ok'"""

PAIR_GROUP_REPORT_SQL = with_ctes(PAIR_CTES) + """,
r AS (SELECT DISTINCT k, 0 AS kind, NULL::INTEGER AS v, repeat('-', 48) AS line FROM pl_pairs
      UNION ALL
      SELECT k, 1 AS kind, v, CAST(k AS VARCHAR) || chr(9) || CAST(v AS VARCHAR) AS line FROM pl_pairs)
SELECT row_number() OVER (ORDER BY k, kind, v) - 1 AS seq, line FROM r"""


# ------------------------------------------------------------ paged values

VALUES_PER_PAGE = 10_000


def paged_values_by_key(pairs: DataFrame, page_size: int = VALUES_PER_PAGE) -> DataFrame:
    """Each key's values ascending, cut into pages of at most ``page_size``.

    Output: k, page (from 0), vals. The pairs get their global position in
    (k, v) order; a key's first position (one row per key) turns it into a
    position inside the key, and each page is collected on its own, so no
    array or task ever holds more than ``page_size`` values of a hot key.
    """
    numbered = with_global_position(pairs.select("k", "v"), ["k", "v"], "_seq")
    starts = numbered.groupBy("k").agg(F.min("_seq").alias("_start"))
    paged = numbered.join(starts, "k").withColumn(
        "page", F.floor((F.col("_seq") - F.col("_start")) / F.lit(page_size)).cast("int")
    )
    return paged.groupBy("k", "page").agg(F.sort_array(F.collect_list("v")).alias("vals"))


def pair_value_pages_of(lines: DataFrame, page_size: int = VALUES_PER_PAGE) -> DataFrame:
    return paged_values_by_key(int_pairs(lines), page_size)


def pair_value_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each key's values ascending in pages of at most 10,000, for keys too large for one list."""
    return pair_value_pages_of(_lines(spark, base_dir))


PAIR_VALUE_PAGES_SQL = with_ctes(PAIR_CTES) + """,
r AS (SELECT k, v, (row_number() OVER (PARTITION BY k ORDER BY v) - 1) // 10000 AS page FROM pl_pairs)
SELECT k, CAST(page AS INTEGER) AS page, list(v ORDER BY v) AS vals FROM r GROUP BY k, page"""


PAIR_RUNNING_TOTALS_SQL = with_ctes(PAIR_CTES) + """
SELECT k, v, n, sum(n) OVER w ::BIGINT AS running_n, sum(n * v::BIGINT) OVER w ::BIGINT AS running_sum
FROM (SELECT k, v, count(*) AS n FROM pl_pairs GROUP BY k, v) WINDOW w AS (PARTITION BY k ORDER BY v)"""
