"""Range-partitioned orderings, global positions and per-group top values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtables.session import shared_dir


def sort_by_key(df: DataFrame, *keys) -> DataFrame:
    """Order rows by the given keys (strings compare as UTF-8 bytes)."""
    return df.orderBy(*keys)


def secondary_sort(df: DataFrame, key: str, order, num_partitions: int | None = None) -> DataFrame:
    """Each key in one partition, rows sorted by (key, order) inside it.

    Partition files read in index order give the global (key, order) order.
    A key's rows always share a task here; when that is not needed (a report
    whose groups may span files), range-partition on (key, order) instead, as
    ``ordered_partitions`` does, so that a hot key is split across tasks.
    """
    order = [order] if isinstance(order, str) else list(order)
    parted = df.repartitionByRange(num_partitions, key) if num_partitions else df.repartitionByRange(key)
    return parted.sortWithinPartitions(key, *order)


def ordered_partitions(df: DataFrame, order_cols, num_partitions: int | None = None) -> DataFrame:
    """Range-partition and sort so that partitions in index order are globally sorted."""
    order_cols = list(order_cols)
    parted = (
        df.repartitionByRange(num_partitions, *order_cols)
        if num_partitions
        else df.repartitionByRange(*order_cols)
    )
    return parted.sortWithinPartitions(*order_cols)


def with_global_position(df: DataFrame, order_cols, name: str = "seq", num_partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in the global order of ``order_cols``.

    The rows are range-partitioned and sorted, tagged with their partition and
    in-partition position, and checkpointed to the shared folder so that the
    numbering is fixed even if a task is retried. Per-partition counts (one row
    per partition, so a bounded broadcast) turn the tags into global offsets.
    The result keeps the sorted partitioning: writing it as text gives part
    files whose concatenation is in ``name`` order.
    """
    spark = df.sparkSession
    shared_dir(spark)
    tagged = (
        ordered_partitions(df, order_cols, num_partitions)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local).cast("long"))
        .drop("_pid", "_mid", "_off")
        .sortWithinPartitions(name)
    )


def running_aggregates(df: DataFrame, keys, order, aggregates: dict, num_partitions: int | None = None) -> DataFrame:
    """Add running sums and maxima over each key's rows in ascending order.

    ``aggregates`` maps a new column to ("sum" or "max", column). Rows are
    range-partitioned by key and order, so the rows of a hot key span many
    tasks. Each task aggregates its own rows; what a key brings along from
    earlier partitions is added afterwards. Only keys that cross a border bring
    anything, fewer than there are partitions. ``order`` should tell the rows of
    a key apart; equal ones are taken in any order.
    """
    shared_dir(df.sparkSession)
    keys, order = list(keys), list(order)
    functions = {"sum": F.sum, "max": F.max}
    placed = ordered_partitions(df, [*keys, *order], num_partitions).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    totals = placed.groupBy("_pid", *keys).agg(*[functions[kind](c).alias(f"_{name}") for name, (kind, c) in aggregates.items()])
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_pid").alias("_to"), F.count(F.lit(1)).over(earlier).alias("_before"),
        *[functions[kind](f"_{name}").over(earlier).alias(f"_{name}") for name, (kind, _) in aggregates.items()],
    ).where("_before > 0").drop("_before")
    own = Window.partitionBy("_pid", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = placed.select("*", *[functions[kind](c).over(own).alias(name) for name, (kind, c) in aggregates.items()])
    same = F.col("_pid") == F.col("_to")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_k{i}"))

    def joined(name: str, kind: str):
        if kind == "max":
            return F.greatest(name, f"_{name}")
        return F.when(F.col(name).isNull(), F.col(f"_{name}")).otherwise(F.col(name) + F.coalesce(f"_{name}", F.lit(0)))

    return running.join(F.broadcast(carried), same, "left").select(
        *df.columns, *[joined(name, kind).alias(name) for name, (kind, _) in aggregates.items()]
    )


def top_n_per_group(df: DataFrame, group_cols, order_cols, n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order_cols`` order, ranked from 1.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so a hot group sends at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def top_n(df: DataFrame, order_cols, n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows overall, ranked from 1 (a per-task top-n, then a merge)."""
    limited = df.orderBy(*order_cols).limit(n)
    w = Window.orderBy(*order_cols)
    return limited.withColumn(rank_name, F.row_number().over(w))
