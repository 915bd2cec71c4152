"""Take raw log files from a landing folder into a named table of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Files are known by name however old they are.
ANY_AGE = "36500d"


def log_folder_intake_job(spark: SparkSession, folder: str, table: str, checkpoint: str) -> DataFrame:
    """Add every line of every new file below ``folder`` to ``table``, each file once.

    ``checkpoint`` remembers the files already taken in, so running the job
    again adds only what has arrived since, also after a stop. Lines end at LF,
    CR or CR LF; blank and repeated lines are kept, and invalid UTF-8 becomes
    U+FFFD. A missing folder is an error. Returns the table: ``file`` (the path
    below the folder) and ``line``.
    """
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    root = folder.rstrip("/") + "/"
    arrived = spark.readStream.format("text").option("recursiveFileLookup", True).option("maxFileAge", ANY_AGE).load(folder)
    lines = arrived.select(
        F.substring(path, F.locate(root, path) + len(root), F.length(path)).alias("file"),
        F.make_valid_utf8("value").alias("line"),
    )
    lines.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).toTable(table).awaitTermination()
    return spark.table(table)
