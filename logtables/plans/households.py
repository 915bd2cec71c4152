"""Households: cookies linked through the home IP addresses they share.

Pairs (cookie, ip) come from impression lines with at least 26 fields.
Shared gateways and data-centre addresses link thousands of unrelated
cookies, and robot cookies hop across many addresses, so a cookie seen with
more than 20 IPs and an IP seen with more than 20 cookies are left out
entirely. That bound also keeps every join of the component search free of
hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.operators.graph import bipartite_components, component_sizes
from logtables.sources.logs import wide_impressions
from logtables.sources.tables import read_table

# Most distinct partners a cookie or an IP may have and still count.
MAX_PARTNERS = 20


def household_links(lines: DataFrame, max_partners: int = MAX_PARTNERS) -> tuple[DataFrame, DataFrame]:
    """(edges, cookies): distinct (cookie, ip) links kept, and every remaining cookie."""
    pairs = (
        wide_impressions(lines)
        .select("cookie", "ip")
        .where((F.col("cookie") != "") & (F.col("ip") != ""))
        .distinct()
    )
    busy_cookies = pairs.groupBy("cookie").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > max_partners)
    busy_ips = pairs.groupBy("ip").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > max_partners)
    kept_cookies = pairs.select("cookie").distinct().join(busy_cookies, "cookie", "left_anti")
    edges = pairs.join(busy_cookies, "cookie", "left_anti").join(busy_ips, "ip", "left_anti")
    return edges, kept_cookies


def cookie_household_components_of(lines: DataFrame) -> DataFrame:
    edges, cookies = household_links(lines)
    labels = bipartite_components(edges, "cookie", "ip", cookies)
    return component_sizes(labels, "cookie").select(
        "cookie", F.col("component").alias("household"), "size"
    )


def cookie_household_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each remaining cookie with its household (smallest member) and household size."""
    return cookie_household_components_of(read_table(spark, base_dir, "impression_lines"))


def campaign_household_reach_of(lines: DataFrame) -> DataFrame:
    """Cookies without a household, the empty one too, count as one of their own."""
    edges, cookies = household_links(lines)
    households = bipartite_components(edges, "cookie", "ip", cookies).select("cookie", F.col("component").alias("_household"))
    parsed = wide_impressions(lines.select("line")).where(F.col("event_type") == "imp")
    shown = (
        parsed.select(F.unhex(F.md5("tline")).alias("_digest"), "campaign", "cookie").distinct()
        .groupBy("campaign", "cookie").agg(F.count(F.lit(1)).alias("_n"))
    )
    return shown.join(households, "cookie", "left").groupBy("campaign").agg(
        F.sum("_n").alias("n_impressions"), F.count(F.lit(1)).alias("n_cookies"),
        F.count_distinct(F.coalesce("_household", "cookie")).alias("n_households"),
    )


def campaign_household_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions, cookies and households that each campaign reached."""
    return campaign_household_reach_of(read_table(spark, base_dir, "impression_lines"))
