"""Exact audience overlap between items (Jaccard similarity of user sets).

Items that share an ordinary user are found by a join on that user. A few
users, such as a placeholder id, may reach every item; a join on them would
pair every item with every other. These busiest users are treated apart: items
reached by the same of them form a class, all items of a class share equally
many of them with a given item, and so only the smallest items of a class
can be among an item's nearest without sharing an ordinary user with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtables.operators.ordering import top_n_per_group
from logtables.session import shared_dir

# Users treated apart. They make at most 2**8 classes of items, which bounds
# what is broadcast.
APART = 8


def shared_counts(links: DataFrame, user: str, item: str) -> DataFrame:
    """(item_a, item_b, shared) for every ordered pair of different items sharing a user."""
    distinct = links.select(user, item).distinct()
    left = distinct.select(user, F.col(item).alias("item_a"))
    right = distinct.select(user, F.col(item).alias("item_b"))
    return left.join(right, user).where("item_a <> item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("shared"))


def _class_neighbours(items: DataFrame, k: int) -> DataFrame:
    """_class, item_b, _nb, shared: for each class of items (item, _size, _class),
    those that can be nearest to one of its items by the users apart alone.

    Among the items sharing equally many of them, the smallest ``k`` others
    are at least as near as the rest, so ``k + 1`` of each count are enough.
    """
    smallest = top_n_per_group(items, ["_class"], [F.col("_size").asc(), F.col("item").asc()], k + 1)
    members = items.select("_class").distinct().select("_class", F.explode("_class").alias("_user"))
    classes = (
        members.join(members.withColumnRenamed("_class", "_other"), "_user")
        .groupBy("_class", "_other").agg(F.count(F.lit(1)).alias("shared"))
    )
    reached = classes.join(
        smallest.select(F.col("_class").alias("_other"), F.col("item").alias("item_b"), F.col("_size").alias("_nb")), "_other"
    )
    nearest = top_n_per_group(reached, ["_class", "shared"], [F.col("_nb").asc(), F.col("item_b").asc()], k + 1)
    return nearest.select("_class", "item_b", "_nb", "shared")


def jaccard_neighbours(links: DataFrame, user: str, item: str, k: int = 10, apart: int = APART) -> DataFrame:
    """For each item, the ``k`` other items with the most similar audiences.

    Ranked by Jaccard similarity, then shared users, then item bytes. Links
    without a user or an item are left out, and repeated ones count once. The
    result is the same for any number of users treated ``apart``.
    Output: item_a, rank, item_b, shared, jaccard.
    """
    shared_dir(links.sparkSession)
    distinct = links.select(F.col(user).alias("user"), F.col(item).alias("item")).dropna().distinct().checkpoint()
    busiest = distinct.groupBy("user").agg(F.count(F.lit(1)).alias("_n")).orderBy(F.desc("_n"), "user").limit(apart)
    marked = distinct.join(F.broadcast(busiest), "user", "left")
    items = marked.groupBy("item").agg(
        F.count(F.lit(1)).alias("_size"),
        F.array_sort(F.collect_list(F.when(F.col("_n").isNotNull(), F.col("user")))).alias("_class"),
    ).checkpoint()

    side = lambda name, size, users: items.select(F.col("item").alias(name), F.col("_size").alias(size), F.col("_class").alias(users))
    ordinary = (
        shared_counts(marked.where("_n is null"), "user", "item")
        .join(side("item_a", "_na", "_a"), "item_a").join(side("item_b", "_nb", "_b"), "item_b")
        .select("item_a", "item_b", "_na", "_nb", (F.col("shared") + F.size(F.array_intersect("_a", "_b"))).alias("shared"))
    )
    by_class = (
        side("item_a", "_na", "_class").join(F.broadcast(_class_neighbours(items.where(F.size("_class") > 0), k)), "_class")
        .where("item_a <> item_b").select("item_a", "item_b", "_na", "_nb", "shared")
    )
    # A pair may come from both; the greater count is the whole one.
    pairs = ordinary.unionByName(by_class).groupBy("item_a", "item_b", "_na", "_nb").agg(F.max("shared").alias("shared"))
    scored = pairs.withColumn("jaccard", F.col("shared") / (F.col("_na") + F.col("_nb") - F.col("shared")))
    ranked = top_n_per_group(
        scored, ["item_a"], [F.col("jaccard").desc(), F.col("shared").desc(), F.col("item_b").asc()], k
    )
    return ranked.select("item_a", F.col("rank").cast("int"), "item_b", "shared", F.col("jaccard").cast("double"))
