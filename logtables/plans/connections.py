"""Reports over the edge servers' connection log.

A line is tab-separated: cookie, time, IP and port. An IP that at most 20
cookies use over the whole log is a home address and stands for a household.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtables.functions.text import compact_time_utc, jtrim, utc_day
from logtables.sources.log_sql import CONNECTION_CTES, with_ctes
from logtables.sources.tables import read_table

MOST_HOME_COOKIES = 20


def connections(lines: DataFrame) -> DataFrame:
    """cookie, ts, ip of every line with a cookie, a valid UTC time and an address."""
    fields = F.split("line", "\t")
    cookie, time, ip = (jtrim(F.get(fields, i)) for i in range(3))
    return lines.select(cookie.alias("cookie"), compact_time_utc(time).alias("ts"), ip.alias("ip")).where(
        (F.col("cookie") != "") & ~F.col("ip").isin("", "-") & F.col("ts").isNotNull()
    )


def cookie_ip_churn_of(lines: DataFrame, most_home_cookies: int = MOST_HOME_COOKIES) -> DataFrame:
    """Each cookie's IPs per day, and whether its home addresses all differ from
    those of the latest earlier day that had any.

    Days and addresses are compared through the last day before, so no list
    of a cookie's addresses is ever built.
    """
    used = connections(lines).select("cookie", utc_day("ts").alias("day"), "ip").distinct()
    busy = (
        used.select("ip", "cookie").distinct().groupBy("ip").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > most_home_cookies).select("ip")
    )
    seen = Window.partitionBy("cookie", "ip").orderBy("day")
    homes = (
        used.join(busy, "ip", "left_anti").withColumn("_same_ip", F.lag("day").over(seen))
        .groupBy("cookie", "day").agg(F.max("_same_ip").alias("_same_ip"))
        .withColumn("_before", F.lag("day").over(Window.partitionBy("cookie").orderBy("day")))
        .select("cookie", "day", (F.col("_before").isNotNull() & ~F.col("_same_ip").eqNullSafe(F.col("_before"))).alias("_changed"))
    )
    return used.groupBy("cookie", "day").agg(F.count(F.lit(1)).alias("n_ips")).join(homes, ["cookie", "day"], "left").select(
        "cookie", "day", "n_ips", F.coalesce("_changed", F.lit(False)).alias("changed_household")
    )


def cookie_ip_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct IPs per cookie and day, and days on which it changed households."""
    return cookie_ip_churn_of(read_table(spark, base_dir, "connection_lines"))


COOKIE_IP_CHURN_SQL = with_ctes(CONNECTION_CTES) + """,
u AS (SELECT DISTINCT cookie, ts::DATE AS day, ip FROM connections),
home AS (SELECT ip FROM u GROUP BY ip HAVING count(DISTINCT cookie) <= 20),
h AS (SELECT cookie, day, list(ip) AS ips FROM u JOIN home USING (ip) GROUP BY cookie, day),
c AS (SELECT cookie, day, NOT list_has_any(ips, lag(ips) OVER (PARTITION BY cookie ORDER BY day)) AS changed FROM h)
SELECT cookie, day, count(*) AS n_ips, coalesce(any_value(changed), false) AS changed_household
FROM u LEFT JOIN c USING (cookie, day) GROUP BY cookie, day"""
