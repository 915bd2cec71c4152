"""Vector codes, near-duplicate vectors and repaired conversations against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtables.llm import turn_repair, vector_codes, vector_dedup

VECTORS = "vec_id long, embedding array<float>, label int, error string, id string"
NAN, INF = float("nan"), float("inf")


def vector_rows(count: int, dims: int = 8) -> list[tuple]:
    """Made-up vectors: some near or exact copies of others, ties, odd components, null labels."""
    chance = np.random.default_rng(3)
    rows, points = [], chance.normal(size=(count, dims)).astype(np.float32)
    for i in range(1, count):
        if i % 3 == 0:
            points[i] = points[chance.integers(i)] + chance.normal(size=dims).astype(np.float32) * chance.choice([0, 0.05, 0.15])
    for i, p in enumerate(points):
        rows.append((i * 7 % count, p.tolist(), None if i % 5 == 0 else i % 3, "e", "x"))
    odd = [None, [], [0.0] * dims, [NAN] + [1.0] * (dims - 1), [INF] * dims, [None] + [1.0] * (dims - 1)]
    return rows + [(count + i, v, 1, "e", "x") for i, v in enumerate(odd)] + [(None, points[0].tolist(), 1, "e", "x")]


def usable(vector) -> bool:
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector)


def test_vector_codes_equal_a_plain_search_over_all_entries(spark):
    rows = vector_rows(900)
    codes = vector_codes.code_vectors(spark.createDataFrame(rows, VECTORS).repartition(5), entries=32)
    kept = sorted((r for r in rows if r[0] is not None and usable(r[1])), key=lambda r: r[0])
    points = np.floor(np.array([r[1] for r in kept]) * 1024).astype(int)
    parts = np.split(points, 4, axis=1)
    books = [p[:32].copy() for p in parts]
    for moving in [True] * 4 + [False]:
        distances = [((p[:, None] - b) ** 2).sum(2) for p, b in zip(parts, books)]
        found = [d.argmin(1) for d in distances]
        for part, book, index in zip(parts, books, found):
            for e in np.unique(index) if moving else ():
                book[e] = part[index == e].sum(0) // (index == e).sum()
    errors = sum(d.min(1) for d in distances)
    labels = {}
    for r, e in zip(kept, errors.tolist()):
        labels[r[2]] = labels.get(r[2], 0) + e
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    expected = {
        (r[0], "".join(f"{f[i]:02x}" for f in found), int(errors[i]), labels[r[2]], digest) for i, r in enumerate(kept)
    }
    assert {tuple(r) for r in codes.collect()} == expected and codes.columns[1:] == ["code", "error", "label_error", "codebooks_sha256"]


def test_vector_codes_without_vectors_or_with_few(spark):
    one = spark.createDataFrame([(5, [1.0, 2.0, 3.0, 4.0], None, "e", "x"), (6, [1.0], None, "e", "x")], VECTORS)
    assert [(r.vec_id, r.code, r.error, r.label_error) for r in vector_codes.code_vectors(one).collect()] == [(5, "00000000", 0, 0)]
    assert vector_codes.code_vectors(one.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        vector_codes.code_vectors(one.where("vec_id = 6"))


def plain_links(rows, similarity: float) -> dict:
    """id -> (links, component) by comparing every two vectors."""
    rows = [r for r in rows if r[0] is not None]
    good = [r for r in rows if usable(r[1]) and any(r[1])]
    points = np.array([r[1] for r in good], float)
    points /= np.linalg.norm(points, axis=1)[:, None]
    near = points @ points.T >= similarity
    np.fill_diagonal(near, False)
    ids = np.array([r[0] for r in good])
    root = ids.copy()
    while True:
        lower = np.minimum(root, np.where(near, root, root.max() + 1).min(1))
        if (lower == root).all():
            break
        root = lower
    found = {r[0]: (0, r[0]) for r in rows}
    return found | {int(i): (int(n), int(c)) for i, n, c in zip(ids, near.sum(1), root)}


@pytest.mark.parametrize("cell_rows, block", [(5_000, 5_000), (100, 40)])
def test_near_vectors_are_linked_with_nearly_all_of_their_copies(spark, cell_rows, block):
    rows = vector_rows(1_500, 16)
    table = spark.createDataFrame(rows + rows[:20], VECTORS).repartition(5)
    found = {
        r.vec_id: (r.n_links, r.component_id)
        for r in vector_dedup.similar_vectors(table, cell_rows=cell_rows, block=block).collect()
    }
    expected = plain_links(rows, 0.95)
    assert found.keys() == expected.keys()
    if cell_rows > len(rows):  # one cell: every two vectors are compared
        assert found == expected
    links, wanted = sum(n for n, _ in found.values()), sum(n for n, _ in expected.values())
    assert wanted > 500 and 0.98 * wanted <= links <= wanted
    assert all(found[i][0] <= expected[i][0] for i in found)


def test_vectors_of_different_lengths_and_no_vectors(spark):
    mixed = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0]), (4, [5.0]), (5, [-1.0]), (6, [1.0, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, 1, "e", "x") for i, v in mixed], VECTORS)
    found = vector_dedup.similar_vectors(table)
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in found.collect()} == {
        (1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (4, 1, 3, False), (5, 0, 5, True), (6, 0, 6, True)
    }
    assert vector_dedup.similar_vectors(table.limit(0)).isEmpty()


FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
FULL = {"u": "user", "a": "assistant"}


def plain_repair(turns: list[tuple]) -> tuple:
    """The report of one conversation, keeping every cheapest way as text."""
    order = sorted(((n is not None, n or 0, r or " " if r is None else r, " " if t is None else t) for n, r, t in turns))
    seen, counts, marked = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, []
    for _, _, role, text in order:
        words = text.strip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        marked.append((role, text, fault))
        if fault:
            counts[fault] += 1
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))

    def with_inserts(ways):
        for _ in range(4):
            for state, (cost, edits, lines) in list(ways.items()):
                new = FOLLOWS[state]
                way = (cost + 2, edits + "I", lines + (f"{FULL[new]}:",))
                ways[new] = min(ways.get(new, way), way)
        return ways

    # All ways are kept apart by state and by edits, so no order of choices is assumed.
    ways = {("", ""): (0, ())}
    for role, text, fault in marked:
        new = {}
        for (state, edits), (cost, lines) in ways.items():
            for _ in range(4):
                options = [("D", state, 3, ())]
                if fault not in ("blank", "duplicate"):
                    extra, to = int(fault == "truncated"), FOLLOWS[state]
                    options.append(("R", to, 2 + extra, (f"{FULL[to]}:{text}",)))
                    if role[:1] == to or (role[:1] == "s" and state == ""):
                        options.append(("K", role[:1], extra, (f"{role}:{text}",)))
                for edit, to, price, line in options:
                    way = (cost + price, lines + line)
                    key = (to, edits + edit)
                    new[key] = min(new.get(key, way), way)
                state, edits, cost, lines = FOLLOWS[state], edits + "I", cost + 2, lines + (f"{FULL[FOLLOWS[state]]}:",)
        least = {}
        for (state, edits), (cost, lines) in new.items():
            least.setdefault(state, []).append((cost, edits, lines))
        ways = {(s, e): (c, ls) for s, found in least.items() for c, e, ls in found if c == min(found)[0]}
    ends = []
    for (state, edits), (cost, lines) in ways.items():
        while state not in ("", "a"):
            state, edits, cost = FOLLOWS[state], edits + "I", cost + 2
            lines += (f"{FULL[state]}:",)
        ends.append((cost, edits, lines))
    cost, edits, lines = min(ends)
    numbers = [n for n, _, _ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return gaps, *counts.values(), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def conversation_rows() -> list[tuple]:
    """Made-up chat turns of all kinds, in conversations of up to 9 turns and one of 60."""
    random.seed(11)
    rows = []
    for conv in range(400):
        for turn in range(random.randint(1, 9) if conv else 60):
            role = random.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = random.choice(["Hi.", "Why?", "So it goes on", "No!  \n", "\x0b ", "", None, f"Turn {turn}.", "Text. And\x85"])
            rows.append((conv, random.choice([turn, turn, turn, turn + 3, None]), role, text, 1, "x"))
    return rows


def test_repairs_are_the_cheapest_and_least_of_all(spark):
    rows = conversation_rows()
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id int, cost string")
    ids = spark.createDataFrame([(c,) for c in [*range(401), None]], "conv_id long")
    expected = {}
    for conv in range(400):
        expected[conv] = plain_repair([r[1:4] for r in rows if r[0] == conv])
    expected[400] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for block_rows in (50_000, 50):  # 50: every conversation may span partitions
        found = {r[0]: tuple(r[1:]) for r in turn_repair.repair_report(table, ids, block_rows=block_rows).collect()}
        assert found == expected
    assert all(re.fullmatch("[DIKR]*", r[6]) for r in expected.values())
    assert turn_repair.repair_report(table.limit(0)).isEmpty()


def test_repaired_turns_alternate(spark):
    table = spark.createDataFrame([r[:4] for r in conversation_rows()], "conv_id long, turn long, role string, text string")
    whole, _ = turn_repair.repair_turns(table)
    for r in whole.select(F.array_join("repaired.role", ",").alias("roles")).collect():
        assert re.fullmatch("(system,)?(user,assistant,)*", r.roles + "," if r.roles else "")


def test_a_long_conversation_is_repaired_in_halves():
    random.seed(2)
    kinds = bytes(random.choices(range(12), k=20_000))
    edits = turn_repair.least_edits(kinds)
    prices = {"D": 3, "I": 2, "R": 2, "K": 0}
    kept = [k for k, e in zip(kinds, edits.replace("I", "")) if e != "D"]
    assert sum(prices[e] for e in edits) + sum(k & 12 == 4 for k in kept) == turn_repair.backward(kinds, turn_repair.END)[0]
