"""Tables that micro-batches keep current, written in proportion to each batch.

Stateful streaming aggregations emit, per micro-batch, the *current* value of
every key the batch touched (update output mode). Each batch writes those rows
to a part of its own, and a reader takes the newest row of each key. Nothing
that an earlier batch wrote is touched, so a stop at any moment loses nothing,
and a replayed batch only writes its own part again. Every so many batches the
parts are merged into a new base, which readers use once it is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGE_EVERY = 50


def prepare_table(spark: SparkSession, path: str, schema: str) -> None:
    """Make the table readable before its first batch; an existing one stays as it is."""
    for folder, columns in (("parts", schema), ("published", "id long"), ("bases", schema)):
        name = "upto" if folder != "parts" else "batch_id"
        spark.createDataFrame([], columns).write.mode("ignore").parquet(f"{path}/{folder}/{name}=-1")


def upsert_batch(batch: DataFrame, batch_id: int, path: str, keys: list[str], merge_every: int = MERGE_EVERY) -> None:
    """Write a batch's rows, the newest ones of their ``keys``, to its own part."""
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(f"{path}/parts/batch_id={batch_id}")
    # A replayed batch may find its base published; that one already holds its rows.
    if batch_id and batch_id % merge_every == 0 and published_upto(spark, path) < batch_id:
        read_current(spark, path, keys).write.mode("overwrite").parquet(f"{path}/bases/upto={batch_id}")
        spark.range(1).write.mode("overwrite").parquet(f"{path}/published/upto={batch_id}")


def read_batch(spark: SparkSession, path: str, batch_id: int, schema) -> DataFrame:
    """The rows that one batch wrote; reading them doesn't run the batch again."""
    return spark.read.schema(schema).parquet(f"{path}/parts/batch_id={batch_id}")


def published_upto(spark: SparkSession, path: str) -> int:
    """The last batch of the newest published base; -1 without one."""
    upto = spark.read.parquet(f"{path}/published").agg(F.max("upto")).first()[0]
    return -1 if upto is None else upto


def read_current(spark: SparkSession, path: str, keys: list[str], since: int | None = None) -> DataFrame:
    """The newest row of each key. A part that cannot be read is an error.

    With ``since``, only the keys that this batch or a later one wrote.
    """
    parts = spark.read.parquet(f"{path}/parts")
    if since is None:
        upto = published_upto(spark, path)
        base = spark.read.parquet(f"{path}/bases").where(F.col("upto") == upto).withColumnRenamed("upto", "batch_id")
        rows = parts.where(F.col("batch_id") > upto).unionByName(base)
    else:
        rows = parts.where(F.col("batch_id") >= since)
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    newest = F.max_by(F.struct(*values), "batch_id").alias("_newest")
    return rows.groupBy(*keys).agg(newest).select(*keys, "_newest.*")
