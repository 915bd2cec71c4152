"""The whole pipeline on small tables of made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, kept int, id string"
LABELS = "doc_id long, quality int, toxic int"


def write(spark, folder, documents, labels) -> str:
    rows = [(i, text, None, "s", len(text or ""), "x", 0, "y") for i, text in documents]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_only_good_harmless_distinct_documents_are_packed(spark, tmp_path):
    rng = random.Random(6)
    words = lambda end="": [f"w{rng.randrange(10_000)}{end}" for _ in range(80)]
    documents = {}
    for i in range(1, 401):
        documents[i] = words("###") if i % 4 == 0 else words() + ["grumbling", "vexora"] * (i % 4 == 1)
    labels = [(i, int(i % 4 > 0), int(i % 4 == 1)) for i in range(1, 300)] + [(302, None, None), (None, 1, 1)]
    rows = [(i, " ".join(text)) for i, text in documents.items()]
    rows += [(1000 + i, " ".join([*documents[i][:-1], "other"])) for i in range(2, 100, 4)]  # near copies
    rows += [(2000 + i, " ".join(documents[i])) for i in range(3, 100, 4)]  # exact copies
    rows += rows[1:3]  # documents 2 and 3 again
    rows += [(3000, None), (3001, ""), (3002, " \n"), (None, " ".join(words()))]
    packed = corpus_pipeline.run(spark, write(spark, tmp_path, rows, labels)).collect()
    assert {r.doc_id for r in packed} == {i for i in documents if i % 4 in (2, 3)} | {None}
    taken = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    for (sequence, offset, length), (following, start, _) in zip(taken, taken[1:]):
        assert start == (offset + length if following == sequence else 0)


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [])).isEmpty()
