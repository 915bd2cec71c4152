"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

The nearest entry is found by slicing and intersecting. For each dimension the
entries are sorted by their coordinate, and mask k has a bit for each of the
first k of them. Two binary searches give the entries within a radius of a
point in that dimension as the difference of two masks, and the AND over all
dimensions gives the few entries whose distance has to be computed. The radius
starts at the distance of a good guess, so the nearest entry is always among
them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from logtables.llm.texts import saved

# Points looked up at once.
SLICE = 2_048
# Scaled components from this size on could overflow a sum of squares.
LIMIT = 1 << 27


class Codebook:
    """The entries of one part, with prefix masks for each dimension."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, dims = entries.shape
        order = np.argsort(entries, axis=0, kind="stable").T
        self.order = order
        self.sorted = np.take_along_axis(entries.T, order, 1)
        own = np.zeros((count, -(-count // 64)), np.uint64)
        own[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count, dtype=np.uint64) % np.uint64(64))
        self.masks = np.zeros((dims, count + 1, own.shape[1]), np.uint64)
        self.masks[:, 1:] = np.bitwise_or.accumulate(own[order], axis=1)

    def _guess(self, points: np.ndarray) -> np.ndarray:
        """The smallest squared distance to the entries that match best in one dimension."""
        best = np.full(len(points), np.iinfo(np.int64).max)
        for d, (line, order) in enumerate(zip(self.sorted, self.order)):
            at = np.minimum(np.searchsorted(line, points[:, d]), len(line) - 1)
            best = np.minimum(best, ((points - self.entries[order[at]]) ** 2).sum(axis=1))
        return best

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of each point's nearest entry, ties to smaller indexes."""
        found = [self._nearest(points[i:i + SLICE]) for i in range(0, len(points), SLICE)]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2

    def _nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        radius = np.sqrt(self._guess(points)).astype(np.int64) + 1
        within = ~np.zeros((len(points), self.masks.shape[2]), np.uint64)
        for line, masks, x in zip(self.sorted, self.masks, points.T):
            within &= masks[np.searchsorted(line, x + radius, "right")] ^ masks[np.searchsorted(line, x - radius)]
        rows, entries = np.nonzero(np.unpackbits(within.astype("<u8").view(np.uint8), axis=1, bitorder="little"))
        distances = ((points[rows] - self.entries[entries]) ** 2).sum(axis=1)
        best = np.minimum.reduceat(distances, np.searchsorted(rows, np.arange(len(points))))
        hits = np.flatnonzero(distances == best[rows])
        first = hits[np.unique(rows[hits], return_index=True)[1]]
        return entries[first], best


def _points(column: pa.Array, scale: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).astype(np.int64).reshape(len(column), -1)


def _moved(rows: DataFrame, books: np.ndarray, scale: int) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts it is nearest to."""
    parts, count, width = books.shape

    def add(batches):
        totals, sizes = np.zeros((parts, count, width), np.int64), np.zeros((parts, count), np.int64)
        lookups = [Codebook(b) for b in books]
        for batch in batches:
            for p, points in enumerate(np.split(_points(batch.column(0), scale), parts, axis=1)):
                index, _ = lookups[p].nearest(points)
                np.add.at(totals[p], index, points)
                sizes[p] += np.bincount(index, minlength=count)
        part, entry = np.nonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(sizes[part, entry]), pa.array(list(totals[part, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "n", "total"],
        )

    sums = rows.select("vector").mapInArrow(add, "part long, entry long, n long, total array<long>").groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(width)]).alias("total")
    )
    books = books.copy()
    for row in sums.collect():  # at most one row for each entry
        books[row.part, row.entry] = np.array(row.total) // row.n
    return books


def code_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
) -> DataFrame:
    """The code of each vector, its error, and the error of all vectors of its label.

    Components are multiplied by ``scale`` and rounded down; vectors are cut
    into ``parts`` equal parts, whose codebooks start as the parts of the
    ``entries`` smallest ids and are moved ``rounds`` times to the means of the
    parts nearest to them. ``code`` lists the indexes by part in two hex digits
    each; ``error`` is the sum of squared distances; ``codebooks_sha256``
    identifies the final codebooks. Null labels are one label.

    Left out: rows without an id, vectors that are null, empty or hold a null,
    non-finite or huge (2^27 when scaled) component, and those of another
    length than the smallest id's. Repeated rows stay. A length that ``parts``
    does not divide is an error.
    """
    if not 0 < entries <= 256:
        raise ValueError("a two-digit index needs 1 to 256 entries")
    spark = vectors.sparkSession
    small = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < LIMIT)
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    ).where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", small))
    first = rows.orderBy("id", "vector").limit(1).collect()
    kinds = rows.schema
    if not first:
        return spark.createDataFrame([], StructType([StructField(id_col, kinds["id"].dataType)])).select(
            id_col, F.lit("").alias("code"), *[F.lit(0).cast("long").alias(c) for c in ("error", "label_error")],
            F.sha2(F.lit(""), 256).alias("codebooks_sha256"),
        )
    length = len(first[0].vector)
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == length)
    start = rows.orderBy("id", "vector").limit(entries).collect()
    points = np.floor(np.array([r.vector for r in start]) * scale).astype(np.int64)
    books = np.stack(np.split(points, parts, axis=1))
    for _ in range(rounds):
        books = _moved(rows, books, scale)

    coded_type = StructType([kinds["id"], kinds["label"], *StructType.fromDDL("code string, error long")])

    def assign(batches):
        lookups, arrow = [Codebook(b) for b in books], to_arrow_schema(coded_type)
        for batch in batches:
            found = [book.nearest(p) for book, p in zip(lookups, np.split(_points(batch.column(2), scale), parts, axis=1))]
            digits = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            arrays = [batch.column(0), batch.column(1), pa.array([d.tobytes().hex() for d in digits], pa.string()), pa.array(sum(e for _, e in found))]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    coded = saved(rows.mapInArrow(assign, coded_type))
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
