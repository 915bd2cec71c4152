"""Erase cookies from the stored logs and profiles on request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.functions.text import jtrim
from logtables.operators.cells import delete_rows
from logtables.session import shared_dir
from logtables.sources import keyed_tables as kt


def owners() -> dict[str, Column]:
    """The cookie that a line belongs to, for each log table; short lines belong to one too."""
    before_tab = jtrim(F.substring_index("line", "\t", 1))
    return {
        "impression_lines": F.substring_index(jtrim("line"), ",", 1),
        "cookie_lines": before_tab,
        "connection_lines": before_tab,
    }


def cookie_erasure_job(spark: SparkSession, requests: DataFrame, database: str, profiles: str = "profiles") -> DataFrame:
    """Remove the requested cookies (``row_key``) from the three log tables and the
    keyed table ``profiles`` of a database.

    All new tables are complete before the first old one is replaced. Empty
    and repeated requests change nothing, and so does a second run. Returns one
    row for each requested cookie, with the lines and stored versions removed.
    """
    shared_dir(spark)
    wanted = requests.select("row_key").where(F.col("row_key") != "").distinct().checkpoint()
    owned = {}
    for name, owner in owners().items():
        kt.settle(spark, name, database)
        if not kt.table_exists(spark, name, database):
            raise kt.TableNotFound(name)
        owned[name] = spark.table(kt.qualified(name, database)).withColumn("_owner", owner)
    versions = kt.read_cells(spark, profiles, database)

    counted = {"n_" + name: rows.select("_owner") for name, rows in owned.items()}
    counted["n_versions"] = versions.select(F.col("row_key").alias("_owner"))
    found = wanted.select("row_key", F.lit(None).cast("string").alias("_count"))
    for name, rows in counted.items():
        hits = rows.join(wanted, F.col("_owner") == F.col("row_key"), "left_semi")
        found = found.unionByName(hits.select(F.col("_owner").alias("row_key"), F.lit(name).alias("_count")))
    report = found.groupBy("row_key").agg(*[F.count_if(F.col("_count").eqNullSafe(n)).alias(n) for n in counted]).checkpoint()

    staged = {}
    for name, rows in owned.items():
        kept = rows.join(wanted, F.col("_owner") == F.col("row_key"), "left_anti").drop("_owner")
        staged[name] = kt.stage(kept, name, database)
    kt.write_cells(delete_rows(versions, wanted), profiles, database, validate=False)
    for name, staging in staged.items():
        kt.swap_in(spark, staging, name, database)
    return report
