"""Near-duplicate vectors, found through an inverted multi-index.

Each half of a unit vector has a codebook of its own, and every pair of
entries is a cell of a grid. A vector lives in the cell nearest to it and visits
those that follow, in the order of their distance, until it has seen enough to
find its neighbours with the wanted recall. The vectors that live in a cell and
those that visit it are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from logtables.llm.ngram_join import grouped
from logtables.llm.texts import bounded_sample, saved
from logtables.operators.graph import connected_components

# Most entries of a codebook; cells grow beyond that and are compared in blocks.
MOST_ENTRIES = 1_024
LINKS = "id long, root long, links long"
NONE = np.iinfo(np.int64).max


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one, or zero; scaling by the largest component first avoids overflow."""
    for size in (lambda v: np.abs(v).max(axis=1, keepdims=True), lambda v: np.linalg.norm(v, axis=1, keepdims=True)):
        length = size(vectors)
        vectors = vectors / np.where(length > 0, length, 1)
    return vectors


def gaps(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each entry."""
    return (points ** 2).sum(axis=1)[:, None] - 2 * points @ book.T + (book ** 2).sum(axis=1)


class Grid:
    """Cells over both halves of unit vectors, fitted on a sample."""

    def __init__(self, sample: np.ndarray, entries: int, similarity: float, recall: float, steps: int = 10):
        self.half = sample.shape[1] // 2
        chance = np.random.default_rng(0)
        self.books = []
        for points in (sample[:, :self.half], sample[:, self.half:]):
            book = points[chance.permutation(len(points))[:entries]]
            for _ in range(steps):
                near = gaps(points, book).argmin(axis=1)
                sizes = np.bincount(near, minlength=len(book))
                sums = np.zeros_like(book)
                np.add.at(sums, near, points)
                book = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], book)
            self.books.append(book)
        self.reach = self._reach(sample[chance.permutation(len(sample))[:2_000]], similarity, recall, chance)

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return gaps(vectors[:, :self.half], self.books[0]), gaps(vectors[:, self.half:], self.books[1])

    def _reach(self, sample: np.ndarray, similarity: float, recall: float, chance) -> float:
        """How much farther than its own cell a vector has to look for its neighbours.

        Neighbours of exactly the wanted similarity are drawn around the sample.
        Of the share ``recall`` of them, one of the two reaches the other's cell.
        """
        aside = chance.normal(size=sample.shape)
        aside = unit(aside - (aside * sample).sum(axis=1, keepdims=True) * sample)
        both = [self.distances(v) for v in (sample, similarity * sample + np.sqrt(1 - similarity ** 2) * aside)]
        rows = np.arange(len(sample))
        needed = [
            sum(own[rows, other.argmin(axis=1)] - own.min(axis=1) for own, other in zip(seen, seeking))
            for seen, seeking in (both, both[::-1])
        ]
        return float(np.quantile(np.minimum(*needed), recall, method="higher"))

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, cell) for every cell within reach of each vector, its own cell first.

        Entries of both halves are sorted by distance. A cell is visited only
        after the two before it (one step nearer in either half), so a row is
        done as soon as it has no visited cell left to step from.
        """
        orders, ranked = [], []
        for own in self.distances(vectors):
            order = own.argsort(axis=1)
            orders.append(order)
            ranked.append(np.take_along_axis(own, order, 1) - own.min(axis=1, keepdims=True))
        rows, cells = [], []
        first = np.arange(len(vectors))
        for i in range(ranked[0].shape[1]):
            first = first[ranked[0][first, i] <= self.reach]
            second = first
            for j in range(ranked[1].shape[1]):
                second = second[ranked[0][second, i] + ranked[1][second, j] <= self.reach]
                if not len(second):
                    break
                rows.append(second)
                cells.append(orders[0][second, i] * MOST_ENTRIES + orders[1][second, j])
            if not len(first):
                break
        rows, cells = np.concatenate(rows), np.concatenate(cells)
        order = np.argsort(rows, kind="stable")
        return rows[order], cells[order]


def roots_between(near: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id of each component, for the ids of the rows and columns of a matrix of links."""
    while True:
        lower = np.minimum(columns, np.where(near, rows[:, None], NONE).min(axis=0, initial=NONE))
        new = np.minimum(rows, np.where(near, lower, NONE).min(axis=1, initial=NONE))
        if (lower == columns).all() and (new == rows).all():
            return rows, columns
        rows, columns = new, lower


def _compare(similarity: float, kind: str):
    """Links between the vectors that live in a cell and those that visit it, block by block."""

    def compare(batches):
        for table, _ in grouped(batches, 2 ** 62):
            ids, copies, cell, visits, lives = (table.column(i).to_numpy() for i in range(1, 6))
            vectors = unit(np.frombuffer(b"".join(table.column(6).to_pylist()), kind).reshape(len(ids), -1).astype(np.float64))
            cells = [np.frombuffer(x, np.int64) for x in table.column(7).to_pylist()]
            visits, lives = np.flatnonzero(visits), np.flatnonzero(lives)
            if not len(visits) or not len(lives):
                continue
            near = vectors[visits] @ vectors[lives].T >= similarity
            near &= ids[visits][:, None] != ids[lives]
            # Two vectors that visit each other's cell are linked in the smaller one.
            homes, home = np.unique([cells[i][0] for i in visits], return_inverse=True)
            returned = np.array([np.isin(homes, cells[i]) for i in lives]).T & (homes < cell[0])[:, None]
            near &= ~returned[home]
            away = homes[home] != cell[0]
            roots = roots_between(near, ids[visits], ids[lives])
            links = near @ copies[lives], copies[visits][away] @ near[away]
            for at, root, n in zip((visits, lives), roots, links):
                some = n > 0
                yield pa.RecordBatch.from_arrays([pa.array(ids[at][some]), pa.array(root[some]), pa.array(n[some])], ["id", "root", "links"])

    return compare


def similar_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", similarity: float = 0.95,
    recall: float = 0.98, sample_rows: int = 20_000, cell_rows: int = 1_000, block: int = 4_000,
) -> DataFrame:
    """One row for each vector: its number of links and its component.

    A link joins two vectors with a cosine of at least ``similarity``.
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the vector of that id. The grid is fitted on about ``sample_rows`` vectors;
    all are filed in it, and a neighbour at exactly ``similarity`` is found
    with a chance of about ``recall``, closer ones more often.

    Vectors that are null, empty or zero, or hold a null or non-finite
    component, link with nothing, nor do vectors of different lengths. Equal
    vectors are compared once and count each as a link. Rows without an id are
    left out, and rows repeated in full count once. Of a crowd of different
    near copies all are compared, in blocks: that time grows with its square.
    """
    vector, element = F.col(vector_col), vectors.schema[vector_col].dataType.elementType
    if not isinstance(element, FloatType):
        vector, element = vector.cast("array<double>"), DoubleType()
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (F.size(vector) > 0) & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.when(usable, vector).alias("vector")).where("id is not null")
    # Two hashes with different seeds make a 128-bit name for a vector.
    name = F.when(F.col("vector").isNotNull(), F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")))
    rows = rows.withColumn("name", name)
    members = rows.select("id", "name").distinct()
    entries = members.where("name is not null").groupBy("name").agg(F.min("id").alias("entry"), F.count(F.lit(1)).alias("copies"))
    found = vectors.sparkSession.createDataFrame([], LINKS)
    usable_rows = rows.where("name is not null").withColumn("dims", F.size("vector"))
    for dims, total in usable_rows.groupBy("dims").count().where("count > 1").orderBy("dims").collect():
        same = usable_rows.where(F.col("dims") == dims)
        sample = bounded_sample(same, "id", sample_rows).select("vector").limit(2 * sample_rows).collect()
        grid = Grid(
            unit(np.array([r.vector for r in sample], np.float64).reshape(-1, dims)),
            min(MOST_ENTRIES, int(np.ceil(np.sqrt(total / cell_rows)))), similarity, recall,
        )
        first = same.groupBy("name").agg(F.min(F.struct("id", "vector")).alias("_first")).join(entries, "name")
        found = found.unionByName(_links(first.select("entry", "copies", "_first.vector"), grid, dims, "f4" if isinstance(element, FloatType) else "f8", similarity, block))
    found = saved(found)
    components = connected_components(found, "id", "root").select(F.col("node").alias("entry"), "component")
    links = found.groupBy(F.col("id").alias("entry")).agg(F.sum("links").alias("near"))
    known = entries.join(components, "entry", "left").join(links, "entry", "left")
    component = F.coalesce("component", "entry", "id")
    return members.join(known, "name", "left").select(
        F.col("id").alias(id_col), (F.coalesce("near", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"),
    )


def _links(distinct: DataFrame, grid: Grid, dims: int, kind: str, similarity: float, block: int) -> DataFrame:
    """id, root, links of vectors of one length, by the blocks in which they were compared."""

    def file(batches):
        for batch in (b.slice(i, 2_000) for b in batches for i in range(0, len(b), 2_000)):
            points = batch.column(2).flatten().to_numpy().reshape(-1, dims)
            row, cell = grid.cells(unit(points.astype(np.float64)))
            ends = np.searchsorted(row, np.arange(len(points) + 1))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([p.tobytes() for p in points.astype(kind)], pa.binary()),
                pa.array([cell[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                pa.array([cell[a:b] for a, b in zip(ends, ends[1:])], pa.list_(pa.int64())),
            ], ["entry", "copies", "vector", "cells", "visited"])

    filed = saved(distinct.mapInArrow(file, "entry long, copies long, vector binary, cells binary, visited array<long>"))
    placed = filed.withColumn("cell", F.explode("visited")).withColumn("home", F.col("cell") == F.get("visited", F.lit(0)))
    blocks = placed.groupBy("cell").agg(
        F.ceil(F.count(F.lit(1)) / block).cast("int").alias("guests"), F.ceil(F.count_if("home") / block).cast("int").alias("residents")
    ).where("residents > 0")
    # A block pair compares some of the vectors that visit a cell with some of those that live there.
    spread = lambda n: F.pmod(F.xxhash64("entry"), n).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("residents") - 1), lambda i: F.struct(F.col("guest").alias("a"), i.alias("b")))
    hosts = F.transform(F.sequence(F.lit(0), F.col("guests") - 1), lambda i: F.struct(i.alias("a"), F.col("resident").alias("b")))
    pairs = (
        placed.join(blocks, "cell").withColumn("guest", spread(F.col("guests"))).withColumn("resident", spread(F.col("residents")))
        .withColumn("pair", F.explode(F.when(F.col("home"), F.array_union(meets, hosts)).otherwise(meets)))
        .select(
            F.xxhash64("cell", "pair").alias("pair"), "entry", "copies", "cell", (F.col("pair.a") == F.col("guest")).alias("visits"),
            (F.col("home") & (F.col("pair.b") == F.col("resident"))).alias("lives"), "vector", "cells",
        )
    )
    return pairs.repartition("pair").sortWithinPartitions("pair").mapInArrow(_compare(similarity, kind), LINKS)
