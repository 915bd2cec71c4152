"""Run a function over whole texts, many at a time, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from logtables.session import shared_dir

# Characters handed to the function at once; a longer text comes alone.
SLICE_CHARS = 2_000_000


def slices(texts: list[str | None], most: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold about ``most`` characters each."""
    ends = list(accumulate(len(t or "") for t in texts))
    start = done = 0
    for i, end in enumerate(ends):
        if end - done >= most or i == len(ends) - 1:
            yield start, i + 1
            start, done = i + 1, end


def map_texts(
    docs: DataFrame, id_col: str, text_col: str, schema: str, start: Callable[[], Callable], per_row: bool = True
) -> DataFrame:
    """The id of each row beside the columns of ``schema`` made from its text.

    ``start`` runs once in each task and returns the function that takes a
    list of texts (null: None) and returns one sequence for each column of
    ``schema``. With ``per_row=False`` the function returns, before those, the
    index of the text that each output row belongs to. Other columns of
    ``docs`` are not read, so their names never clash.
    """
    narrow = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    added = StructType.fromDDL(schema)
    out = StructType([StructField(id_col, narrow.schema["_id"].dataType), *added])

    def run(batches):
        make = start()
        arrow = to_arrow_schema(out)
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for lo, hi in slices(texts):
                made = make(texts[lo:hi])
                own = ids.slice(lo, hi - lo)
                if not per_row:
                    own, made = own.take(pa.array(made[0], pa.int64())), made[1:]
                arrays = [own, *(pa.array(x, f.type) for x, f in zip(made, list(arrow)[1:], strict=True))]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return narrow.mapInArrow(run, out)


def saved(rows: DataFrame) -> DataFrame:
    """The rows written to the shared folder, so that later reads don't make them again."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def crc_of_id(id_col: str) -> Column:
    """The CRC-32 of an id written as text: a stable way to deal rows into folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary"))


def bounded_sample(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows at most, picked by a hash of their id."""
    total = rows.count()
    if total <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 62)) < (most << 62) // total)
