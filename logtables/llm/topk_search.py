"""Exact top-k search by inner product with k-d trees over shards of the vectors.

Each shard's vectors are split at medians into boxes that fit tightly. A query
visits boxes in the order of the greatest inner product that any point of the
box could have, and stops when its k-th best score is greater. Every query is
searched in its own shard first, and that k-th score goes with it to the other
shards, where it prunes from the start.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtables.llm.texts import saved

FOUND = "query_id long, vec_id long, score long"
LEAF = 256


class Tree:
    """Boxes over integer vectors; leaves hold ranges of ``rows``."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points, self.rows = ids, points, np.arange(len(ids))
        self.low, self.high, self.children, self.ranges = [], [], [], []
        self._split(0, len(ids))
        self.low, self.high = np.array(self.low), np.array(self.high)
        self.leaves = [None if c else (ids[self.rows[a:b]], points[self.rows[a:b]]) for c, (a, b) in zip(self.children, self.ranges)]

    def _split(self, start: int, end: int) -> int:
        node, own = len(self.low), self.points[self.rows[start:end]]
        self.low.append(own.min(axis=0))
        self.high.append(own.max(axis=0))
        self.ranges.append((start, end))
        self.children.append(())
        if end - start > LEAF:
            middle = (end - start) // 2
            order = np.argpartition(own[:, np.argmax(self.high[node] - self.low[node])], middle)
            self.rows[start:end] = self.rows[start:end][order]
            self.children[node] = (self._split(start, start + middle), self._split(start + middle, end))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The greatest inner product that a point of each box could have."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int, floor: float) -> list[tuple]:
        """Up to k best (score, -id) of at least ``floor``, ties to smaller ids."""
        best: list[tuple] = []
        boxes = [(-bounds[0], 0)]
        while boxes and -boxes[0][0] >= floor:
            _, node = heapq.heappop(boxes)
            for child in self.children[node]:
                if bounds[child] >= floor:
                    heapq.heappush(boxes, (-bounds[child], child))
            if not self.children[node]:
                ids, points = self.leaves[node]
                scores = points @ query
                at = np.flatnonzero((scores >= floor) & (ids != query_id))
                if len(at) > k:
                    at = at[np.lexsort((ids[at], -scores[at]))[:k]]
                best = heapq.nlargest(k, best + [(scores[i], -ids[i]) for i in at])
                if len(best) == k:
                    floor = max(floor, best[-1][0])
        return best


def _fits_floats(points: np.ndarray) -> bool:
    """Whether inner products of such vectors are exact as floats."""
    return float(np.abs(points.astype(float)).max(initial=0)) ** 2 * points.shape[1] < 2 ** 52


class Shard:
    """Vectors of one shard, with trees that are built when first searched."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.points = rows["vec_id"].to_numpy(), np.array(rows["codes"].tolist(), np.int64)
        self.small, self.trees = _fits_floats(self.points), {}

    def search(self, queries: pd.DataFrame, k: int) -> pd.DataFrame:
        """The k best of the shard for each query, from the score ``floor`` on where there is one."""
        rows = []
        for i in range(0, len(queries), 1024):
            block = queries.iloc[i:i + 1024]
            points = np.array(block["codes"].tolist(), np.int64)
            kind = float if self.small and _fits_floats(points) else np.int64
            if kind not in self.trees:
                self.trees[kind] = Tree(self.ids, self.points.astype(kind))
            tree, points = self.trees[kind], points.astype(kind)
            for query_id, query, own, floor in zip(block["vec_id"], points, tree.bounds(points), block["floor"]):
                found = tree.search(query_id, query, own, k, -np.inf if pd.isna(floor) else floor)
                rows += [(query_id, int(-negative), int(score)) for score, negative in found]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")


def _search_streamed(frames, k: int):
    """Results of frames sorted by dims, shard, block and ``asked``: the vectors of
    a shard are kept, and the queries that follow them pass by."""
    current, rows, shard = None, [], None
    for frame in frames:
        for key, part in frame.groupby(["dims", "shard", "block"]):
            if key != current:
                current, rows, shard = key, [], None
            asked = part["asked"]
            if not asked.all():
                rows.append(part[~asked])
            if asked.any() and rows:
                shard = shard or Shard(pd.concat(rows))
                yield shard.search(part[asked], k)


def top_k(
    vectors: DataFrame, k: int = 5, every: int = 50, scale: int = 256, id_col: str = "vec_id",
    vector_col: str = "embedding", shard_rows: int = 50_000, query_rows: int = 200_000,
) -> DataFrame:
    """The k rows of greatest inner product for each row whose id ``every`` divides.

    Components are multiplied by ``scale`` and rounded down. Rows without an
    id, without a vector, or with a null or non-finite component take no part;
    vectors are compared with those of equal length, and a row never with its
    own id. Rows repeated in full count once. Shards hold about ``shard_rows``
    vectors and meet blocks of about ``query_rows`` queries, which pass through
    a task in batches: neither its time nor its memory grows with the table.
    """
    component = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("_v")).where(
        F.col("vec_id").isNotNull() & (F.size("_v") > 0) & F.forall("_v", component)
    )
    coded = usable.select("vec_id", F.transform("_v", lambda x: F.floor(x * scale).cast("long")).alias("codes")).distinct()
    total = vectors.count()
    shards, blocks = max(1, -(-total // shard_rows)), max(1, -(-total // every // query_rows))
    coded = saved(coded.withColumn("dims", F.size("codes")).withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))))
    queries = coded.where(F.col("vec_id") % every == 0)

    def at_home(rows: pd.DataFrame) -> pd.DataFrame:
        return Shard(rows).search(rows[rows["vec_id"] % every == 0].assign(floor=np.nan), k)

    home = coded.groupBy("dims", "shard").applyInPandas(at_home, FOUND)
    if shards > 1:
        home = saved(home)
        floors = home.groupBy("query_id").agg(F.count(F.lit(1)).alias("_n"), F.min("score").alias("_least"))
        floors = floors.select(F.col("query_id").alias("vec_id"), F.when(F.col("_n") >= k, F.col("_least")).cast("double").alias("floor"))
        block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks))
        sent = (
            queries.join(floors, "vec_id", "left").withColumn("block", block).withColumnRenamed("shard", "own")
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> own").drop("own")
        )
        columns = ["dims", "shard", "block", "asked", "vec_id", "codes", "floor"]
        kept = (
            coded.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
            .withColumn("asked", F.lit(False)).withColumn("floor", F.lit(None).cast("double")).select(columns)
        )
        met = kept.unionByName(sent.withColumn("asked", F.lit(True)).select(columns))
        away = (
            met.repartition("dims", "shard", "block").sortWithinPartitions(*columns[:4])
            .mapInPandas(lambda frames: _search_streamed(frames, k), FOUND)
        )
        home = home.unionByName(away)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return home.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
