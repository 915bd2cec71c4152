"""Keyed-table jobs: creation, dropping, loads that replace a table, order on disk."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from logtables.plans import catalog, jobs
from logtables.sources import keyed_tables as kt
from logtables.sources.tables import read_table

SCHEMA = "row_key string, family string, qualifier string, ts long, value string"


def test_create_declared_tables_twice_keeps_data(spark):
    families = read_table(spark, data_dir(), "table_families")
    db = kt.create_database(spark, "t")
    first = sorted((r.table_name, list(r.families), r.n_cells) for r in catalog.create_declared_tables(spark, families, db).collect())
    assert first == [("WordCount", ["content"], 0), ("profiles", ["contact", "content", "info"], 0), ("test", ["content"], 0)]
    kt.write_cells(spark.createDataFrame([("r", "content", "q", 1, "v")], SCHEMA), "test", db)
    again = sorted((r.table_name, r.n_cells) for r in catalog.create_declared_tables(spark, families, db).collect())
    assert again == [("WordCount", 0), ("profiles", 0), ("test", 1)]


def test_drop_missing_table_fails_and_changes_nothing(spark):
    families = read_table(spark, data_dir(), "table_families")
    db = kt.create_database(spark, "t")
    catalog.create_declared_tables(spark, families, db)
    kt.drop_table(spark, "test", db)
    with pytest.raises(kt.TableNotFound):
        kt.drop_table(spark, "test", db)
    present = {r.table_name: r.present for r in catalog.table_presence(spark, ["WordCount", "profiles", "test"], db).collect()}
    assert present == {"WordCount": True, "profiles": True, "test": False}


def test_impression_load_replaces_table_and_sorts_files(spark):
    db = kt.create_database(spark, "t")
    kt.create_table(spark, "test", {"content": 1}, db)
    kt.write_cells(spark.createDataFrame([("old", "content", "mediaID", 1, "m")], SCHEMA), "test", db)
    lines = read_table(spark, data_dir(), "impression_lines")
    cells = jobs.impression_table_load_job(spark, lines, "test", db).collect()
    assert "old" not in {c.row_key for c in cells}
    per_key = {}
    for c in cells:
        per_key.setdefault(c.row_key, set()).add(c.qualifier)
    assert all(q == {"mediaID", "placeID"} for q in per_key.values())
    assert len({c.ts for c in cells}) == 1
    location = spark.sql(f"DESCRIBE TABLE EXTENDED `{db}`.`{kt.parts_of(spark, 'test', db)[0]}`").where("col_name = 'Location'").first()["data_type"]
    keys = []
    for part in sorted(glob.glob(os.path.join(location.replace("file:", ""), "part-*.parquet"))):
        keys.extend(pq.read_table(part, columns=["row_key"]).column("row_key").to_pylist())
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))


def test_rejected_load_keeps_old_table(spark):
    db = kt.create_database(spark, "t")
    kt.create_table(spark, "test", {"content": 1}, db)
    kt.write_cells(spark.createDataFrame([("keep", "content", "mediaID", 1, "m")], SCHEMA), "test", db)
    with pytest.raises(kt.InvalidCells):
        kt.write_cells(spark.createDataFrame([("", "content", "mediaID", 2, "x")], SCHEMA), "test", db)
    assert [r.row_key for r in kt.read_cells(spark, "test", db).collect()] == ["keep"]


def test_load_needs_an_input(spark):
    with pytest.raises(ValueError):
        jobs.impression_table_load_job(spark, None)


def test_word_count_load(spark):
    db = kt.create_database(spark, "t")
    cells = jobs.word_count_table_load_job(spark, read_table(spark, data_dir(), "text_lines"), "WordCount", db)
    rows = cells.collect()
    assert all(r.row_key != "" and r.value.isdigit() and r.family == "content" and r.qualifier == "count" for r in rows)
    assert kt.declared_families(spark, "WordCount", db) == {"content": 1}
    total = sum(int(r.value) for r in rows)
    words = read_table(spark, data_dir(), "text_lines").select(
        F.explode(F.split(F.btrim("line", F.lit("".join(chr(c) for c in range(33)))), " ")).alias("w")
    ).where("w != ''").count()
    assert total == words


def stored(spark, database, name="t"):
    return sorted(r.value for r in kt.read_cells(spark, name, database).collect())


def cells(spark, *rows):
    return spark.createDataFrame(rows, kt.CELL_SCHEMA)


@pytest.mark.parametrize("step", ["saveAsTable", "CREATE OR REPLACE VIEW", "DROP TABLE"])
@pytest.mark.parametrize("write", ["all", "changes", "recreate"])
def test_a_stop_at_any_step_leaves_one_version_and_nothing_else(spark, monkeypatch, step, write):
    database = kt.create_database(spark)
    kt.create_table(spark, "t", ["f"], database)
    kt.write_cells(cells(spark, ("r", "f", "q", 1, "old")), "t", database)
    new = cells(spark, ("r", "f", "q", 2, "new"))

    def run():
        if write == "all":
            kt.write_cells(new, "t", database)
        elif write == "changes":
            kt.write_changes(new.withColumn("mark", F.lit(kt.REPLACES)), "t", database, most_parts=1)
        else:
            kt.recreate_table(spark, "t", ["f"], database)

    class Stopped(Exception):
        pass

    def stops(call):
        def stopping(self, first, *args, **options):
            if step == "saveAsTable" or step in first:
                raise Stopped
            return call(self, first, *args, **options)
        return stopping

    owner = type(new.write) if step == "saveAsTable" else type(spark)
    name = "saveAsTable" if step == "saveAsTable" else "sql"
    with monkeypatch.context() as patch:
        patch.setattr(owner, name, stops(getattr(owner, name)))
        with pytest.raises(Stopped):
            run()
    after = {"all": ["new"], "changes": ["new"], "recreate": []}[write]
    assert stored(spark, database) in (["old"], after)
    run()
    assert stored(spark, database) == after
    tables = {t for t in kt.tables_like(spark, "t*", database)}
    part = kt.parts_of(spark, "t", database)
    assert len(part) == 1 and tables == {"t", part[0], f"{part[0]}_files"}
    kt.drop_table(spark, "t", database)
    assert not kt.tables_like(spark, "*", database)


def test_a_stop_while_an_ordinary_table_is_replaced_leaves_one(spark):
    database = kt.create_database(spark)
    for i, name in enumerate(("log", "log__previous_1", "log__staging_1")):
        spark.range(i, i + 1).write.saveAsTable(f"{database}.{name}")
    kt.settle(spark, "log", database)
    assert kt.tables_like(spark, "*", database) == ["log"]
    spark.sql(f"ALTER TABLE {database}.log RENAME TO {database}.log__previous_2")
    kt.settle(spark, "log", database)
    assert kt.tables_like(spark, "*", database) == ["log"] and spark.table(f"{database}.log").first()[0] == 0


def test_changes_merge_like_the_operators_and_write_only_themselves(spark):
    database = kt.create_database(spark)
    kt.create_table(spark, "t", {"f": 3}, database)
    kt.write_cells(cells(spark, *[(f"r{i}", "f", q, ts, f"{i}{q}{ts}") for i in range(4) for q in "ab" for ts in (1, 2)]), "t", database)
    first = kt.parts_of(spark, "t", database)

    def change(mark, *rows, **options):
        kt.write_changes(cells(spark, *rows).withColumn("mark", F.lit(mark)), "t", database, **options)

    change(None, ("r0", "f", "a", 2, "same time"), ("r0", "f", "a", 9, "newer"), ("r9", "f", "a", 1, "new row"))
    change(kt.REPLACES, ("r1", "f", "a", 0, "only"))
    kt.write_changes(kt.row_removals(spark.createDataFrame([("r2",), ("r2",), ("none",)], "row_key string")), "t", database)
    change(None, ("r2", "f", "c", 5, "again"))
    change(kt.REMOVES_CELL, ("r3", "f", "b", None, None))
    expected = sorted(
        ["0a1", "same time", "newer", "0b1", "0b2", "new row", "only", "1b1", "1b2", "again", "3a1", "3a2"]
    )
    assert stored(spark, database) == expected
    assert kt.parts_of(spark, "t", database)[:1] == first
    assert sorted(r.value for r in spark.sql(f"SELECT value FROM {database}.t").collect()) == expected
    assert sorted(r.value for r in kt.read_rows(spark, "t", ["r0", "r2", "x"], database).collect()) == sorted(
        ["0a1", "same time", "newer", "0b1", "0b2", "again"]
    )
    with pytest.raises(kt.InvalidCells):
        change(None, ("r0", "undeclared", "a", 1, "x"))
    change(None, ("r9", "f", "a", 2, "last"), most_parts=3)
    assert len(kt.parts_of(spark, "t", database)) == 1 and stored(spark, database) == sorted([*expected, "last"])


def test_reading_changes_moves_each_cell_once(spark):
    database = kt.create_database(spark)
    kt.create_table(spark, "t", ["f"], database)
    for n, value in enumerate(("old", "new")):
        rows = cells(spark, ("r", "f", "q", n, value), (f"r{n}", "f", "q", n, f"kept {n}"))
        kt.write_changes(rows.withColumn("mark", F.lit(kt.REPLACES)), "t", database)
        assert len(kt.parts_of(spark, "t", database)) == n + 1
    assert stored(spark, database) == ["kept 0", "kept 1", "new"]
    plan = kt.read_cells(spark, "t", database)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def files_read(rows) -> int:
    """Files opened by the scans of an executed plan."""
    rows.collect()
    plan, found = rows._jdf.queryExecution().executedPlan(), 0
    if "AdaptiveSparkPlan" in plan.nodeName():
        plan = plan.executedPlan()
    leaves = plan.collectLeaves()
    for i in range(leaves.length()):
        files = leaves.apply(i).metrics().get("numFiles")
        found += files.get().value() if files.isDefined() else 0
    return found


def test_a_lookup_opens_only_files_that_can_hold_its_rows(spark):
    database = kt.create_database(spark)
    kt.create_table(spark, "t", ["f"], database)
    rows = spark.range(4_000).select(
        F.format_string("k%05d", "id").alias("row_key"), F.lit("f").alias("family"), F.lit("").alias("qualifier"),
        F.lit(1).alias("ts"), F.sha2(F.col("id").cast("string"), 512).alias("value"),
    )
    ordered = rows.repartitionByRange(20, "row_key").sortWithinPartitions("row_key")
    kt.write_cells(ordered, "t", database, sort=False)
    found = kt.read_rows(spark, "t", [f"k{i:05d}" for i in range(100, 110)], database)
    assert files_read(found) <= 2 and found.count() == 10
    assert files_read(kt.read_cells(spark, "t", database)) == 20
