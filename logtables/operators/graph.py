"""Connected components of a graph, by alternating star steps.

Every link points from a node to a smaller one. A large-star step links the
greater neighbours of each node to its smallest neighbour, and a small-star
step does so with the others. Both only shorten paths and never change a
component, so after a number of rounds that grows with the logarithm of the
longest path every node is linked to the smallest one of its component alone.

Links are checkpointed to the shared folder every round, so lineage stays
short and a lost executor repeats the current round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtables.session import shared_dir


SPREAD = 32  # parts over which the links of one node are dealt


def with_smallest(links: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Adds the smallest ``value`` of each link's ``key``.

    The links of a key are joined in up to 32 parts, so that a node with very
    many of them doesn't meet its smallest neighbour in one task.
    """
    dealt = links.withColumn("_part", F.pmod(F.xxhash64(value), F.lit(SPREAD)).cast("int"))
    least = dealt.groupBy(key).agg(F.min(value).alias(name), F.expr("bit_or(shiftleft(1L, _part))").alias("_parts"))
    parts = F.filter(F.sequence(F.lit(0), F.lit(SPREAD - 1)), lambda i: F.bit_get("_parts", i) == 1)
    return dealt.join(least.select(key, name, F.explode(parts).alias("_part")), [key, "_part"]).drop("_part")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _smallest_neighbour(links: DataFrame, up: bool) -> DataFrame:
    """Replace links u-v by v-m (and u-m), m the smallest of u and its neighbours."""
    both = links.union(links.select("v", "u")) if up else links
    met = with_smallest(both, "u", "v", "m").select("u", "v", F.least("u", "m").alias("m"))
    # A node's link to its smallest neighbour stays; its other links move there.
    own = F.col("v") == F.col("m")
    moved = met.where((F.col("v") > F.col("u")) | own if up else F.lit(True))
    return moved.select(F.when(own, F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """node, component: every linked node with the smallest node of its component.

    Nodes that are linked with themselves alone are left out, as are nulls.
    """
    shared_dir(links.sparkSession)
    links = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), (F.col(a) != F.col(b)).alias("_two"))
        .where("_two").select("u", "v").distinct().checkpoint()
    )
    before, after = None, _state(links)
    while before != after:
        links = _smallest_neighbour(_smallest_neighbour(links, True), False).checkpoint()
        before, after = after, _state(links)
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def bipartite_components(edges: DataFrame, left: str, right: str, nodes: DataFrame | None = None) -> DataFrame:
    """Label each left node with the smallest left node of its component.

    ``edges`` holds (left, right) links; ``nodes`` (optional) adds left nodes
    without links, which form components of their own. Left nodes that share
    a right node are linked with the smallest of them.
    Output: left, component.
    """
    shared_dir(edges.sparkSession)
    pairs = edges.select(left, right).distinct().checkpoint()
    found = connected_components(with_smallest(pairs, right, left, "_smallest"), left, "_smallest")
    base = pairs.select(left) if nodes is None else nodes.select(left).unionByName(pairs.select(left))
    return base.distinct().join(found.withColumnRenamed("node", left), left, "left").select(
        left, F.coalesce("component", left).alias("component")
    )


def component_sizes(labels: DataFrame, left: str) -> DataFrame:
    """Adds ``size``: the number of left nodes sharing each node's component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(left, "component", "size")
