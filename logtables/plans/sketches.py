"""Approximate distinct counts and quantiles with bounded error.

These use Spark's mergeable sketches (DataSketches HLL for distinct counts,
the Greenwald-Khanna summary behind ``percentile_approx`` for quantiles):
each task builds a bounded sketch per group, so a hot key costs no more
memory than a cold one and the shuffle carries sketches, not rows. The HLL
sketch starts as a sparse list of hashed values and only grows to its full
size (at most 2**lg_k four-bit registers) for large groups, so many small
groups stay cheap to shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.plans.cookies import cookie_counts_of
from logtables.sources.logs import cookie_visits, impressions
from logtables.sources.tables import read_table

# Size of the distinct-count sketch, log2 of its registers: relative standard
# error about 1.04 / 2**(16/2) = 0.4%, so a 2% error bound is five standard
# deviations.
DISTINCT_LG_K = 16

# Quantiles reported for lines per cookie, and the summary's accuracy (rank
# error at most 1/accuracy).
COOKIE_COUNT_QUANTILES = [0.5, 0.9, 0.99, 0.999]
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_k: int = DISTINCT_LG_K):
    """Estimated distinct values of ``col`` in a group."""
    hashed = F.when(F.col(col).isNotNull(), F.xxhash64(col))  # the sketch itself passes over empty strings
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_k)).cast("double")


def approx_daily_active_cookies_of(lines: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    return cookie_visits(lines).groupBy("day").agg(approx_distinct("cookie", lg_k).alias("n_cookies_est"))


def approx_daily_active_cookies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct cookies per visit day, within 2% relative error."""
    return approx_daily_active_cookies_of(read_table(spark, base_dir, "cookie_lines"))


def approx_media_reach_of(lines: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    return impressions(lines, "media_id", "cookie", repeats=True).groupBy("media_id").agg(approx_distinct("cookie", lg_k).alias("reach_est"))


def approx_media_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct cookies reached per media, within 2% relative error."""
    return approx_media_reach_of(read_table(spark, base_dir, "impression_lines"))


def approx_cookie_count_quantiles_of(lines: DataFrame, probabilities=COOKIE_COUNT_QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    probs = [float(p) for p in probabilities]
    summary = cookie_counts_of(lines).agg(
        F.percentile_approx("n", probs, accuracy).alias("_q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("n_at_p"))
    return summary.select(F.inline(pairs)).select(
        F.col("p").cast("double"), F.col("n_at_p").cast("long")
    )


def approx_cookie_count_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of lines per cookie (rank error well under 0.5%)."""
    return approx_cookie_count_quantiles_of(read_table(spark, base_dir, "cookie_lines"))
