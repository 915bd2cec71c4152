"""Pack tokenised documents into as few fixed-length sequences as possible.

Only the histogram of piece lengths matters for how to fill sequences, and it
has at most as many entries as a sequence has tokens. A linear program over
ways to fill one sequence (configurations) is solved on it by multiplicative
weights: each round prices the lengths by their unmet demand, and a knapsack
over the token positions finds the configuration of greatest price. It runs
until most of the demand is met; the uses are rounded down, and what is left is
filled best-fit. Spark then
numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtables.llm.texts import map_texts, saved
from logtables.llm.tokens import Tokens, vocabulary
from logtables.session import shuffle_partitions

PIECES = "piece int, start long, length long, ids_crc32 long"
PLACES = "length long, low long, high long, each long, first_offset long, first_sequence long"


# The program stops when the unfilled share of all tokens is this small: best fit
# needs a mixed rest to fill its sequences.
REST = 0.3
# How strongly a length's price falls as its demand is met, and the largest share of it met in one round.
RATE, STEP = 0.1, 0.5


def _knapsack(prices: np.ndarray) -> Counter:
    """The multiset of sizes of greatest total price that fits; ``prices`` is by size, from 0 to the capacity."""
    capacity = len(prices) - 1
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    downward = prices[:0:-1]
    for room in range(1, capacity + 1):
        values = best[:room] + downward[capacity - room:]
        i = int(values.argmax())
        best[room] = max(values[i], best[room - 1])
        taken[room] = room - i if values[i] > best[room - 1] else 0
    chosen, room = Counter(), capacity
    while room:
        size = int(taken[room])
        chosen.update([size] if size else [])
        room -= size or 1
    return chosen


def linear_program(demand: dict[int, int], capacity: int) -> dict[tuple, float]:
    """How often to use each configuration so that they meet most of the demand evenly.

    A length's price is its share of a sequence, more for long pieces, which
    are harder to place later; it is multiplied down as its demand is met.
    """
    needs, sizes = np.zeros(capacity + 1), np.arange(capacity + 1) / capacity
    needs[list(demand)] = list(demand.values())
    left, prices, uses = needs.copy(), sizes * (1 + sizes), Counter()
    while left @ sizes > REST * (needs @ sizes):
        chosen = _knapsack(np.where(left >= 1, prices, -np.inf))
        if not chosen:
            break
        at, each = np.array(list(chosen)), np.array(list(chosen.values()))
        times = min((left[at] / each).min(), max(1, STEP * (needs[at] / each).min()))
        uses[tuple(sorted(chosen.items(), reverse=True))] += times
        left[at] -= each * times
        prices[at] *= np.exp(-RATE * each * times / needs[at])
    return uses


def configurations(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Ways to fill a sequence and how many sequences to fill so; all pieces are used once."""
    left = {s: n for s, n in demand.items() if n > 0}
    filled = []

    def use(configuration, times):
        filled.append((dict(configuration), times))
        for size, n in configuration:
            left[size] -= n * times
            if not left[size]:
                del left[size]

    if capacity in left:
        use([(capacity, 1)], left[capacity])
    if left and min(left) <= capacity // 2:
        program = linear_program(dict(left), capacity)
        for configuration, times in sorted(program.items(), key=lambda x: -x[1]):
            whole = min([int(times), *(left.get(s, 0) // n for s, n in configuration)])
            if whole and sum(s * n for s, n in configuration) == capacity:
                use(configuration, whole)
    while left:
        chosen, room, sizes = Counter(), capacity, sorted(left, reverse=True)
        for size in sizes:
            n = min(room // size, left[size])
            if n:
                chosen[size] = n
                room -= n * size
        if room:
            _refill(chosen, left, capacity)
        use(chosen.items(), min(left[s] // n for s, n in chosen.items()))
    return filled


def _refill(chosen: Counter, left: dict[int, int], capacity: int) -> None:
    """Keep the largest piece and fill the rest as full as single pieces and pairs allow."""
    top = max(chosen)
    room = capacity - top
    free = dict(left)
    free[top] -= 1
    best, best_sum = None, sum(s * n for s, n in chosen.items()) - top
    for a in [s for s, n in free.items() if n and s <= room]:
        b = room - a
        if free.get(b, 0) > (a == b):
            best, best_sum = Counter([a, b]), room
            break
        if a > best_sum:
            best, best_sum = Counter([a]), a
    if best is not None:
        chosen.clear()
        chosen.update(best + Counter([top]))


def places(filled: list[tuple[dict[int, int], int]]) -> list[tuple[int, ...]]:
    """For each configuration and length: which pieces of that length, by number, lie where."""
    rows, used, sequence = [], Counter(), 0
    for configuration, times in filled:
        offset = 0
        for size, each in sorted(configuration.items(), reverse=True):
            rows.append((size, used[size], used[size] + each * times, each, offset, sequence))
            used[size] += each * times
            offset += size * each
        sequence += times
    return rows


def cut_documents(
    docs: DataFrame, vocabulary_path: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token pieces of at most ``capacity`` ids; only the first one of a document may be shorter."""
    ranks = vocabulary(vocabulary_path)

    def start():
        tokens = Tokens(ranks)

        def make(texts):
            rows = []
            for i, text in enumerate(texts):
                ids = np.append(tokens.ids(text), np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            return list(zip(*rows))

        return make

    return map_texts(docs, id_col, text_col, PIECES, start, per_row=False)


def pack_documents(
    docs: DataFrame, vocabulary_path: str, capacity: int = 1024, end_id: int = 2,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row for each piece of a document with its sequence and its offset there.

    Every document, a null or empty text included, ends with ``end_id``.
    Repeated rows are packed as often as they come. ``start`` counts the
    document's ids before the piece.
    """
    spark = docs.sparkSession
    pieces = saved(
        cut_documents(docs, vocabulary_path, capacity, end_id, id_col, text_col)
        .withColumn("_part", F.pmod(F.xxhash64(id_col, "piece"), F.lit(4 * shuffle_partitions(spark))))
    )
    counts = pieces.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.withColumn(
        "_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_part")) - F.col("_n")
    ).drop("_n")
    demand = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    where = spark.createDataFrame(places(configurations(demand, capacity)), PLACES)
    numbered = pieces.withColumn(
        "_row", F.row_number().over(Window.partitionBy("length", "_part").orderBy(id_col, "piece")) - 1
    ).join(before, ["length", "_part"]).withColumn("_number", F.col("_before") + F.col("_row"))
    number = F.col("_number") - F.col("low")
    return (
        numbered.join(F.broadcast(where), "length")
        .where((F.col("_number") >= F.col("low")) & (F.col("_number") < F.col("high")))
        .select(
            id_col, "piece", "start", "length", "ids_crc32",
            (F.col("first_sequence") + F.floor(number / F.col("each"))).cast("long").alias("sequence_id"),
            (F.col("first_offset") + number % F.col("each") * F.col("length")).cast("long").alias("offset"),
        )
    )
