"""Repair the turns of conversations, so that users and assistants alternate.

Each conversation is edited at the least cost until its roles read as an
optional system turn and then pairs of a user and an assistant. A position
between two turns has one of four states (nothing yet, or the role before it),
so the cost of reaching it and of going on from it are vectors of four numbers.
Where the vectors from both ends meet in the middle, their sum shows the state
that a cheapest repair passes there; each half is then repaired in the same way.

Conversations are cut wherever a partition of the sorted turns ends. The blocks
between two cuts are joined by the same vectors, so one conversation may span
any number of tasks.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from logtables.llm.texts import saved
from logtables.session import shuffle_partitions

SPACE = " \t\n\x0b\x0c\r"
ROLES = "sua"
# After a state (0: nothing yet, 1: system, 2: user, 3: assistant) comes this one, unless a system turn opens.
FOLLOWING = (2, 2, 3, 2)
NAMES = ("", "system", "user", "assistant")
# What a fault adds to a turn's kind.
SOUND, TRUNCATED, USELESS = 0, 4, 8
KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
NEVER = 1 << 60
# Inserts that complete a conversation ending in each state.
COMPLETING = ("", "II", "I", "")
END = tuple(INSERT * len(x) for x in COMPLETING)


def _steps(kind: int) -> tuple:
    """For each state: (cost, edits) to each state by one turn, with inserts before it."""
    fault, role = kind & 12, kind & 3
    table = []
    for start in range(4):
        ways = [(NEVER, "")] * 4
        state, extra = start, fault == TRUNCATED
        for inserts in range(4):
            cost, edits = INSERT * inserts, "I" * inserts
            options = [(state, DELETE, "D")]
            if fault != USELESS:
                options.append((FOLLOWING[state], REROLE + extra, "R"))
                if role == 1 and state == 0 or role > 1 and role == FOLLOWING[state]:
                    options.append((role, KEEP + extra, "K"))
            for end, price, edit in options:
                ways[end] = min(ways[end], (cost + price, edits + edit))
            state = FOLLOWING[state]
        table.append(tuple(ways))
    return tuple(table)


STEPS = [_steps(kind) for kind in range(12)]


def forward(kinds: bytes, start: int) -> tuple[list[int], list[int]]:
    """Least cost from ``start`` to each state after the turns, and the order
    of the states by their least edits. No edits of a turn begin those of
    another way, so the first difference settles the order."""
    costs, order = [NEVER] * 4, [0] * 4
    costs[start] = 0
    for kind in kinds:
        table = STEPS[kind]
        best = [min((costs[s] + table[s][t][0], order[s], table[s][t][1]) for s in range(4)) for t in range(4)]
        ranked = sorted({b[1:] for b in best})
        costs, order = [b[0] for b in best], [ranked.index(b[1:]) for b in best]
    return costs, order


def backward(kinds: bytes, finish: tuple) -> tuple:
    """Least cost from each state before the turns, when each state after them costs ``finish``."""
    for kind in reversed(kinds):
        finish = tuple(min(cost + after for (cost, _), after in zip(ways, finish)) for ways in STEPS[kind])
    return finish


def crossing(costs, order, rest) -> int:
    """The state of a cheapest repair between two parts; of several, that of the least edits."""
    return min(range(4), key=lambda s: (costs[s] + rest[s], order[s]))


@lru_cache(1 << 16)
def _short_edits(kinds: bytes, start: int, finish: tuple) -> tuple[str, int]:
    return _edits(kinds, start, finish)


def _edits(kinds: bytes, start: int, finish: tuple) -> tuple[str, int]:
    if len(kinds) < 2:
        if not kinds:
            return "", start
        _, edits, end = min((cost + finish[end], edits, end) for end, (cost, edits) in enumerate(STEPS[kinds[0]][start]))
        return edits, end
    half = len(kinds) // 2
    state = crossing(*forward(kinds[:half], start), backward(kinds[half:], finish))
    solve = _short_edits if half < 16 else _edits
    before, _ = solve(kinds[:half], start, only(state))
    after, end = solve(kinds[half:], state, finish)
    return before + after, end


def only(state: int) -> tuple:
    return tuple(0 if s == state else NEVER for s in range(4))


def least_edits(kinds: bytes, start: int = 0, finish: tuple = END) -> str:
    """The cheapest edits of the turns, the ASCII-least ones of equal cost.

    K keeps a turn, R gives it the role wanted there, D deletes it and I
    inserts an empty one. ``finish`` is ``only(state)`` where more turns follow.
    """
    edits, end = (_short_edits if len(kinds) < 32 else _edits)(kinds, start, finish)
    return edits + (COMPLETING[end] if finish == END else "")


def _apply(edits: str, roles: list[str], texts: list[str], kinds: bytes, state: int) -> tuple[list[dict], int]:
    """The repaired turns and the cost of the edits."""
    turns, cost, at = [], 0, 0
    for edit in edits:
        if edit == "D":
            cost, at = cost + DELETE, at + 1
            continue
        if edit == "I":
            state = FOLLOWING[state]
            turns.append({"role": NAMES[state], "text": ""})
            cost += INSERT
            continue
        cost += kinds[at] & 12 == TRUNCATED
        if edit == "K":
            state = kinds[at] & 3
            turns.append({"role": roles[at], "text": texts[at]})
        else:
            state, cost = FOLLOWING[state], cost + REROLE
            turns.append({"role": NAMES[state], "text": texts[at]})
        at += 1
    return turns, cost


def _blocks(batches):
    """Columns of each run of equal ids (first column) in sorted batches; a run may cross batches."""
    held = None
    for batch in batches:
        columns = [c.to_pylist() for c in batch.columns]
        ids = columns[0]
        cuts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
        for low, high in pairwise(cuts if ids else []):
            piece = [c[low:high] for c in columns]
            if held and held[0][0] == piece[0][0]:
                for have, more in zip(held, piece):
                    have += more
            else:
                if held:
                    yield held
                held = piece
    if held:
        yield held


def _ends(schema: StructType):
    """The first and the last conversation of a partition, with their cost vectors."""
    arrow = to_arrow_schema(schema)

    def ends(batches):
        first = last = None
        for last in _blocks(batches):
            first = first or last
        for block in [first] if first is last else [first, last]:
            if block:
                ids, parts, turns, initials, kinds = block
                costs, orders = zip(*(forward(bytes(kinds), s) for s in range(4)))
                row = (ids[0], parts[0], turns[-1], initials[-1], costs, orders)
                yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, row))], schema=arrow)

    return ends


def _joined(ends: list) -> dict:
    """(part, id) -> (start, finish, last initial and turn before) for conversations in several blocks."""
    blocks: dict = {}
    for end in sorted(ends, key=lambda r: r.part):
        blocks.setdefault(end.id, []).append(end)
    known = {}
    for name, own in blocks.items():
        if len(own) == 1:
            continue
        rests = [END]
        for block in reversed(own[1:]):
            rests.append(tuple(min(c + r for c, r in zip(costs, rests[-1])) for costs in block.costs))
        state, before = 0, (None, None)
        for block, rest in zip(own, reversed(rests)):
            end = crossing(block.costs[state], block.orders[state], rest)
            known[block.part, name] = (state, END if block is own[-1] else only(end), *before)
            state, before = end, (block.initial, block.turn)
    return known


REPAIRED = """part long, blank long, duplicate long, truncated long, illegal long, cost long,
  low long, high long, turns long, audit string, repaired array<struct<role: string, text: string>>"""


def _repair(known: dict, schema: StructType):
    arrow = to_arrow_schema(schema)

    def repair(batches):
        rows, held = [], 0
        for ids, parts, turns, initials, kinds, faults, roles, texts in _blocks(batches):
            start, finish, initial, turn = known.get((parts[0], ids[0]), (0, END, None, None))
            audit = least_edits(bytes(kinds), start, finish)
            repaired, cost = _apply(audit, roles, texts, bytes(kinds), start)
            pairs = pairwise(initials if initial is None else [initial, *initials])
            numbered = [t for t in turns if t is not None]
            rows.append((
                ids[0], parts[0], *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                sum(a + b not in ("su", "ua", "au") for a, b in pairs), cost, min(numbered, default=None), max(numbered, default=None),
                sum(a != b for a, b in pairwise([turn, *numbered])), audit, repaired,
            ))
            held += len(ids)
            if held > 2_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return repair


def repair_turns(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    block_rows: int = 50_000,
) -> tuple[DataFrame, DataFrame]:
    """Repaired conversations: (those in one block, blocks of the others).

    Turns are taken by number (null first), then role and text; a null role or
    text is one space. The first fault of a turn counts: ``blank`` without
    anything but white space, ``duplicate`` when role and text came before,
    ``truncated`` when the last character is none of ``.!?``. Blank and
    duplicate turns are deleted. Keeping a turn is free, a new role costs 2, a
    deletion 3, an inserted empty turn 2, and a truncated turn that stays 1.

    Each row has the conversation's id, its counts of faults and of ``illegal``
    neighbours, the cost, the edits (``audit``) and the repaired turns. Blocks
    of a conversation are numbered by ``part``. Rows without an id are left out.
    """
    spark = turns.sparkSession
    text, role = F.coalesce(text_col, F.lit(" ")), F.coalesce(role_col, F.lit(" "))
    rows = turns.select(F.col(conv_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text")).where("id is not null")
    rows = rows.withColumn("_end", F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)))
    blank = F.col("_end") == ""
    # Blank turns need no comparison, so many of them don't meet in one task.
    same = Window.partitionBy("id", "role", "text", F.when(blank, F.col("turn"))).orderBy("turn")
    rows = rows.withColumn("_copy", F.row_number().over(same))
    fault = F.when(blank, "blank").when(F.col("_copy") > 1, "duplicate").when(~F.col("_end").isin(*".!?"), "truncated")
    rows = rows.withColumn("fault", fault).withColumn("initial", F.left("role", F.lit(1)))
    penalty = F.when(F.col("fault").isNull(), SOUND).when(F.col("fault") == "truncated", TRUNCATED).otherwise(USELESS)
    kind = penalty + F.instr(F.lit(ROLES), F.col("initial")) * (F.col("initial") != "").cast("int")
    count = max(shuffle_partitions(spark), -(-turns.count() // block_rows))
    placed = saved(
        rows.withColumn("kind", kind.cast("int")).repartitionByRange(count, "id", "turn", "role", F.left("text", F.lit(64)))
        .sortWithinPartitions("id", "turn", "role", "text", "_copy").withColumn("part", F.spark_partition_id().cast("long"))
        .select("id", "part", "turn", "initial", "kind", "fault", "role", "text")
    )
    key = placed.schema["id"]
    ends_type = StructType([key, *StructType.fromDDL("part long, turn long, initial string, costs array<array<long>>, orders array<array<long>>")])
    # At most two rows for each partition.
    ends = placed.select("id", "part", "turn", "initial", "kind").mapInArrow(_ends(ends_type), ends_type).collect()
    known = _joined(ends)
    split = spark.createDataFrame([(i,) for i in {i for _, i in known}], StructType([StructField("id", key.dataType)]))
    schema = StructType([StructField("id", key.dataType), *StructType.fromDDL(REPAIRED)])
    whole = placed.join(F.broadcast(split), "id", "left_anti").mapInArrow(_repair({}, schema), schema)
    blocks = placed.join(F.broadcast(split), "id", "left_semi").mapInArrow(_repair(known, schema), schema)
    return whole.withColumnRenamed("id", conv_col), blocks.withColumnRenamed("id", conv_col)


def _digests(schema: StructType):
    """SHA-256 of the texts of each id, joined by newlines, from batches sorted by id and part."""
    arrow = to_arrow_schema(schema)

    def digests(batches):
        texts = ((i, t) for b in batches for i, t in zip(b.column(0).to_pylist(), b.column(2).to_pylist()))
        for name, own in groupby(texts, itemgetter(0)):
            digest, join = hashlib.sha256(), b""
            for _, text in own:
                if text:
                    digest.update(join + text.encode())
                    join = b"\n"
            yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, (name, digest.hexdigest())))], schema=arrow)

    return digests


def repair_report(turns: DataFrame, ids: DataFrame | None = None, conv_col: str = "conv_id", **options) -> DataFrame:
    """One row for each conversation: its faults, the cost and edits of its repair, and a digest of the result.

    ``gaps`` counts the turn numbers missing between the first and the last.
    ``repaired_sha256`` covers the lines ``role:text``. ``ids`` may hold more
    conversations than ``turns``: one without turns has zeros and no edits.
    Takes the options of ``repair_turns``.
    """
    whole, blocks = repair_turns(turns, conv_col, **options)
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    sums = ["blank", "duplicate", "truncated", "illegal", "cost"]
    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns"), F.lit(0))
    whole = whole.select(F.col(conv_col).alias("id"), gaps.alias("gaps"), *sums, "audit", F.sha2(lines, 256).alias("repaired_sha256"))
    blocks = saved(blocks.select(F.col(conv_col).alias("id"), "part", lines.alias("lines"), "low", "high", "turns", *sums, "audit"))
    digest_type = StructType([StructField("id", blocks.schema["id"].dataType), *StructType.fromDDL("repaired_sha256 string")])
    # The digest reads a conversation's blocks one after the other and holds none of them.
    digests = blocks.select("id", "part", "lines").repartition("id").sortWithinPartitions("id", "part").mapInArrow(_digests(digest_type), digest_type)
    edits = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "audit"))), lambda x: x["audit"]), "")
    joined = blocks.groupBy("id").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.sum("turns").alias("turns"),
        *[F.sum(c).alias(c) for c in sums], edits.alias("audit"),
    ).select("id", gaps.alias("gaps"), *sums, "audit")
    report = whole.unionByName(joined.join(digests, "id"))
    if ids is not None:
        report = ids.select(F.col(conv_col).alias("id")).where("id is not null").distinct().join(report, "id", "left")
    return report.select(
        F.col("id").alias(conv_col), *[F.coalesce(c, F.lit(0)).alias(c) for c in ["gaps", *sums]],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
