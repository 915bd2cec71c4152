"""Readers for the Parquet tables of raw log lines and stored cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, paths, line_sep: str | None = None) -> DataFrame:
    """Scan text files (a file, folder or glob), one row per line, as ``line``.

    Blank lines are kept. Invalid UTF-8 bytes become U+FFFD, as a JVM text
    reader decodes them.
    """
    reader = spark.read.format("text")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    df = reader.load(paths)
    return df.select(F.make_valid_utf8("value").alias("line"))
