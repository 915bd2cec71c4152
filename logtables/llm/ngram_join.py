"""Join documents whose sets of word n-grams have a high Jaccard similarity.

Documents of equal sets form one entry. A chosen-path join finds candidates
among the entries: each run samples shared tokens (positions of a min-hash
signature) and splits the entries by the value there, again and again where a
bucket stays large; small buckets are compared by brute force. Runs are
repeated until a pair at the threshold is met with the target recall. Entries
linked by candidates are then compared exactly, in blocks of bounded size, and
no pair ever leaves its block: results are counts and one link to a root.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtables.llm.texts import map_texts, saved
from logtables.operators.graph import connected_components
from logtables.session import fresh_path

WORD = re.compile(r"\w+")
SLOTS = 64  # positions of a signature, two bytes each
MIX = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.random.default_rng(11).integers(1, 2 ** 63, SLOTS, np.uint64) * np.uint64(2) + np.uint64(1)
SETS = "size int, digest binary, shingles binary, signature binary, paths array<long>"
SMALL = 1_000  # entries of a bucket that are compared by brute force
LARGE = 100_000  # entries of a bucket that a task may hold
DEEPEST = 6
BLOCK = 1_000  # entries of a block in the exact comparison


def shingle_set(words: list[str], n: int, known: dict[str, int]) -> np.ndarray:
    """Distinct hashes of the n-grams; fewer words than n make one n-gram."""
    if not words:
        return np.empty(0, np.uint64)
    for word in set(words).difference(known):
        known[word] = xxhash.xxh3_64_intdigest(word)
    codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    n = min(n, len(codes))
    grams = np.zeros(len(codes) - n + 1, np.uint64)
    for i in range(n):
        grams = (grams ^ codes[i:len(codes) - n + 1 + i]) * MIX
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def signature_of(shingles: np.ndarray) -> np.ndarray:
    """Min-hash values of the set, cut to 16 bits."""
    least = np.full(SLOTS, 2 ** 64 - 1, np.uint64)
    for i in range(0, len(shingles), 10_000):
        least = np.minimum(least, (shingles[i:i + 10_000, None] * MULTIPLIERS).min(axis=0))
    return ((least * MIX) >> np.uint64(48)).astype(np.uint16)


def sampled_slots(path: int, similarity: float) -> list[int]:
    """The positions by which the bucket of a path is split: 1 / similarity of
    them on average, so that a similar pair is expected to stay together once."""
    random = (path * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % 2 ** 64
    first, second, chance = random >> 58, (random >> 50) % SLOTS, (random >> 20) % 2 ** 24 / 2 ** 24
    return [first] if chance >= 1 / similarity - 1 or first == second else [first, second]


def child_paths(path: int, slot: int, values: np.ndarray) -> np.ndarray:
    """The paths of the buckets that the values at a position lead to."""
    start = np.uint64((path * 31 + slot + 1) * 0xD1342543DE82EF95 % 2 ** 64)
    mixed = (values.astype(np.uint64) + np.uint64(1)) * MIX + start
    return (mixed ^ (mixed >> np.uint64(31))) * MIX


def runs_needed(similarity: float, recall: float, depth: int = 3) -> int:
    """Runs after which a pair at the threshold has met in a bucket ``depth`` splits deep."""
    met = 1.0
    for _ in range(depth):
        one = similarity * met
        met = (2 - 1 / similarity) * one + (1 / similarity - 1) * (1 - (1 - one) ** 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def roots_of(near: np.ndarray) -> np.ndarray:
    """The smallest member of each member's component in a symmetric matrix of links."""
    near = near | np.eye(len(near), dtype=bool)
    roots = np.arange(len(near))
    while True:
        lower = np.where(near, roots, len(near)).min(axis=1)
        if (lower == roots).all():
            return roots
        roots = lower


class Buckets:
    """Links entries of one bucket that look similar by their signatures."""

    def __init__(self, similarity: float, small: int):
        spread = math.sqrt(similarity * (1 - similarity) / SLOTS)
        self.similarity, self.small, self.cut = similarity, small, similarity - 4 * spread
        # Two entries that are similar to each other lie within these of a common leader.
        self.tight, self.loose = (1 + similarity) / 2, 2 * similarity - 1 - 4 * spread
        self.links: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, ids: np.ndarray, signatures: np.ndarray, path: int, depth: int) -> None:
        if len(ids) < 2:
            return
        if len(ids) <= self.small:
            near = np.empty((len(ids), len(ids)), bool)
            for i in range(0, len(ids), 128):
                near[i:i + 128] = (signatures[i:i + 128, None] == signatures).mean(axis=2) >= self.cut
            self.links.append((ids, ids[roots_of(near)]))
        elif depth >= DEEPEST:
            self.around_leaders(ids, signatures)
        else:
            for slot in sampled_slots(path, self.similarity):
                paths = child_paths(path, slot, signatures[:, slot])
                order = np.argsort(paths, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(paths[order])) + 1):
                    self.add(ids[part], signatures[part], int(paths[part[0]]), depth + 1)

    def around_leaders(self, ids: np.ndarray, signatures: np.ndarray) -> np.ndarray:
        """For buckets of near copies: compare with a few leaders only.

        An entry stops being compared once it is close to a leader; whatever is
        similar to it is still linked with that leader. Returns the leaders.
        """
        left, leaders, parts = np.arange(len(ids)), [], np.arange(len(ids))
        while len(left):
            leaders.append(left[0])
            alike = (signatures == signatures[left[0]]).mean(axis=1)
            joined, members = np.unique(parts[alike >= self.loose], return_index=True)
            if len(joined) > 1:  # one link for each part that is not linked yet
                linked = ids[alike >= self.loose][members]
                self.links.append((linked, np.full(len(linked), ids[left[0]])))
                parts[np.isin(parts, joined)] = joined[0]
            left = left[1:][alike[left[1:]] < self.tight]
        return np.array(leaders)

    def taken(self) -> pa.RecordBatch:
        a, b = (np.concatenate(x) if self.links else np.empty(0, np.int64) for x in (zip(*self.links) if self.links else ((), ())))
        self.links = []
        return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])


def grouped(batches, width: int):
    """(rows of one key, whether the key is over) from batches sorted by their
    first column. Of a key with over ``width`` rows a part comes first; what
    is sent back for it comes again with the rest. Keys of one row are left out."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        table = table.combine_chunks()
        keys = table.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                yield table.slice(a, b - a), True
        held = table.slice(cuts[-1])
        if len(held) > width:
            held = yield held, False
    if held is not None and len(held) > 1:
        yield held, True


def document_sets(docs: DataFrame, words: int, similarity: float, recall: float, id_col: str, text_col: str) -> DataFrame:
    runs = runs_needed(similarity, recall)

    def start():
        known: dict[str, int] = {}

        def one(text):
            shingles = shingle_set(WORD.findall((text or "").lower()), words, known)
            if not len(shingles):
                return 0, None, None, None, []
            signature = signature_of(shingles)
            short = np.unique(shingles.astype(np.uint32)).tobytes()
            paths = [
                child_paths(run, slot, signature[slot:slot + 1]).view(np.int64)[0]
                for run in range(1, runs + 1) for slot in sampled_slots(run, similarity)
            ]
            return len(short) // 4, xxhash.xxh3_128_digest(shingles.tobytes()), short, signature.tobytes(), paths

        def make(texts):
            if len(known) > 1_000_000:
                known.clear()
            return list(zip(*map(one, texts)))

        return make

    return map_texts(docs, id_col, text_col, SETS, start)


def candidate_links(entries: DataFrame, similarity: float, small: int, large: int) -> DataFrame:
    """a, b: links between entries (id, signature, paths) that may be similar."""
    rows = entries.select(F.explode("paths").alias("path"), "id", "signature")

    def deeper(batches):
        for batch in batches:
            paths, ids = batch.column(0).to_numpy(), batch.column(1)
            signatures = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint16).reshape(-1, SLOTS)
            found: tuple[list, list] = ([], [])
            for path in np.unique(paths):
                at = np.flatnonzero(paths == path)
                for slot in sampled_slots(int(path) % 2 ** 64, similarity):
                    found[0].append(child_paths(int(path) % 2 ** 64, slot, signatures[at, slot]).view(np.int64))
                    found[1].append(at)
            if found[0]:
                at = pa.array(np.concatenate(found[1]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found[0])), ids.take(at), batch.column(2).take(at)], ["path", "id", "signature"])

    for _ in range(DEEPEST - 1):
        crowded = saved(rows.groupBy("path").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > large).select("path"))
        if crowded.isEmpty():
            break
        split = rows.join(crowded, "path", "left_semi").select("path", "id", "signature").mapInArrow(deeper, rows.schema)
        rows = saved(rows.join(crowded, "path", "left_anti").unionByName(split))

    def link(batches):
        buckets = Buckets(similarity, small)
        groups = grouped(batches, large)
        group = next(groups, None)
        while group is not None:
            table, over = group
            ids = table.column(1).to_numpy()
            signatures = np.frombuffer(b"".join(table.column(2).to_pylist()), np.uint16).reshape(-1, SLOTS)
            keep = None
            if over:
                buckets.add(ids, signatures, int(table.column(0)[0].as_py()) % 2 ** 64, 1)
            else:
                keep = table.take(pa.array(buckets.around_leaders(ids, signatures)))
            if len(buckets.links) > 1_000:
                yield buckets.taken()
            try:
                group = groups.send(keep)
            except StopIteration:
                group = None
        yield buckets.taken()

    return rows.repartition("path").sortWithinPartitions("path").mapInArrow(link, "a long, b long").distinct()


def overlaps(shingles: list[np.ndarray]) -> np.ndarray:
    """How many shingles every two sets share."""
    flat = np.concatenate(shingles)
    _, codes, counts = np.unique(flat, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(shingles)), [len(s) for s in shingles])
    shared = counts[codes] > 1
    codes, owner = np.unique(codes[shared], return_inverse=True)[1], owner[shared]
    total = np.zeros((len(shingles), len(shingles)), np.float32)
    width = 4_096
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    for low in range(0, int(codes[-1]) + 1 if len(codes) else 0, width):
        a, b = np.searchsorted(codes, [low, low + width])
        has = np.zeros((len(shingles), width), np.float32)
        has[owner[a:b], codes[a:b] - low] = 1
        total += has @ has.T
    return total


def exact_links(clusters: DataFrame, similarity: float, block: int) -> DataFrame:
    """id, root, links of entries (cluster, id, copies, shingles): the entries
    of a cluster are compared block by block, every two of them once."""
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    placed = clusters.join(sizes, "cluster").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other")).alias("pair"),
        "id", "copies", "shingles", "own", (F.col("own") == F.col("other")).alias("alone"),
    )

    def compare(batches):
        for table, _ in grouped(batches, 2 ** 62):
            ids, copies, own = (table.column(i).to_numpy() for i in (1, 2, 4))
            sets = [np.frombuffer(x, np.uint32) for x in table.column(3).to_pylist()]
            if len(ids) < 2:
                continue
            sizes = np.array([len(s) for s in sets])
            shared = overlaps(sets)
            near = shared * (1 + similarity) >= similarity * (sizes[:, None] + sizes) - 1e-3
            np.fill_diagonal(near, False)
            if not table.column(5)[0].as_py():
                near &= own[:, None] != own
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[roots_of(near)]), pa.array(near @ copies)], ["id", "root", "links"])

    return pairs.repartition("pair").sortWithinPartitions("pair").mapInArrow(compare, "id long, root long, links long")


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, similarity: float = 0.8,
    recall: float = 0.999, small: int = SMALL, large: int = LARGE, block: int = BLOCK,
) -> DataFrame:
    """One row for each document: its class, its entry and its number of links.

    A link joins two documents of at least ``similarity``; ``links`` counts
    those of a document, copies included, and ``class_id`` is the smallest id
    that links lead to. ``copy_of`` is the smallest id of equal sets. Words
    are lower-case runs of letters and digits. A text without words is in a
    class of its own. Ids are whole numbers that name one document each; rows
    without an id are left out, and repeated rows count once.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "ngram-sets")
    present = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    document_sets(present, words, similarity, recall, "id", "text").write.parquet(path)
    sets = spark.read.parquet(path)

    members = sets.select("id", "digest").distinct()
    entries = members.where("digest is not null").groupBy("digest").agg(F.min("id").alias("entry"), F.count(F.lit(1)).alias("copies"))
    distinct = saved(
        sets.select("id", "digest", "signature", "paths").join(entries, "digest").where("id = entry")
        .select("id", "copies", "signature", "paths").dropDuplicates(["id"])
    )
    candidates = connected_components(candidate_links(distinct, similarity, small, large), "a", "b")
    clusters = (
        candidates.select(F.col("node").alias("id"), F.col("component").alias("cluster"))
        .join(distinct.select("id", "copies"), "id")
        .join(sets.select("id", "shingles").where("shingles is not null"), "id").dropDuplicates(["id"])
    )
    found = saved(exact_links(clusters, similarity, block))
    classes = connected_components(found, "id", "root").select(F.col("node").alias("entry"), "component")
    links = found.groupBy(F.col("id").alias("entry")).agg(F.sum("links").alias("near"))
    known = entries.join(classes, "entry", "left").join(links, "entry", "left")
    return members.join(known, "digest", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("component", "entry", "id").alias("class_id"),
        F.coalesce("entry", "id").alias("copy_of"),
        (F.coalesce("near", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("links"),
    )
