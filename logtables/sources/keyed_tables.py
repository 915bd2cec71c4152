"""Keyed wide-column tables: a view over numbered parts that never change.

A keyed table holds one row per cell version:
``row_key, family, qualifier, ts, value``. Its first part holds the cells as
they were last written in full; each later part holds one batch of changes,
some of them marks that remove what earlier parts hold. The view merges them,
so a batch of changes writes its own cells only, and from time to time the
parts are merged into a new first one.

The view also says which parts belong to the table, and replacing it is a
single step in the catalog: a job stopped at any moment leaves the table as it
was or as it should become. Parts that no view names are left over from such a
stop; the next create, write or drop of the table removes them. A table takes
one writer at a time. Declared column families and their version limits are
properties of the view.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.session import fresh_path

CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]
CELL_SCHEMA = "row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING"
DEFAULT_MAX_VERSIONS = 1

# What a row of a change does to the parts before its own. Without a mark it
# adds a version, which hides one of the same cell and time.
REPLACES, REMOVES_CELL, REMOVES_ROW = "replaces", "removes cell", "removes row"
# A table of more parts is merged into one by the next change.
MOST_PARTS = 10


class TableNotFound(LookupError):
    """Raised when an operation names a keyed table that does not exist."""


def qualified(table: str, database: str | None = None) -> str:
    return f"`{database}`.`{table}`" if database else f"`{table}`"


def create_database(spark: SparkSession, name_prefix: str = "keyed") -> str:
    """Create a new database under the shared folder and return its name."""
    name = f"{name_prefix}_{uuid.uuid4().hex[:12]}"
    location = fresh_path(spark, name)
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{location}'")
    return name


def table_exists(spark: SparkSession, table: str, database: str | None = None) -> bool:
    return spark.catalog.tableExists(f"{database}.{table}" if database else table)


def tables_like(spark: SparkSession, pattern: str, database: str | None = None) -> list[str]:
    found = spark.sql(f"SHOW TABLES {f'IN `{database}`' if database else ''} LIKE '{pattern.lower()}'")
    return sorted(r["tableName"] for r in found.where("not isTemporary").collect())


# ------------------------------------------------------------ parts

def _properties(spark: SparkSession, table: str, database: str | None) -> dict[str, str]:
    if not table_exists(spark, table, database):
        raise TableNotFound(table)
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified(table, database)}").collect()}


def parts_of(spark: SparkSession, table: str, database: str | None = None) -> list[str]:
    """The tables that hold the parts of a keyed table, oldest first."""
    return _properties(spark, table, database)["parts"].split(",")


def _drop_leftovers(spark: SparkSession, table: str, database: str | None) -> None:
    """Drop the parts that the table doesn't name, or all of them without a table."""
    used = parts_of(spark, table, database) if table_exists(spark, table, database) else []
    for part in tables_like(spark, f"{table}__part_*", database):
        if part.removesuffix("_files") not in used:
            spark.sql(f"DROP TABLE {qualified(part, database)}")


def _merge_sql(names: list[str]) -> str:
    """The current versions of all parts, oldest first."""
    columns = ", ".join(CELL_COLUMNS)
    if len(names) == 1:
        return f"SELECT {columns} FROM {names[0]}"
    parts = " UNION ALL ".join(f"SELECT *, {i} AS part FROM {name}" for i, name in enumerate(names))
    # One shuffle and one sort serve all three windows.
    return f"""
WITH parts AS (SELECT * FROM ({parts}) DISTRIBUTE BY row_key SORT BY row_key, family, qualifier, ts),
changed AS (SELECT *,
  max(CASE WHEN mark = '{REMOVES_ROW}' THEN part END) OVER (PARTITION BY row_key) AS row_upto,
  max(CASE WHEN mark IN ('{REPLACES}', '{REMOVES_CELL}') THEN part END) OVER (PARTITION BY row_key, family, qualifier) AS cell_upto,
  max(CASE WHEN mark IS NULL AND ts IS NOT NULL THEN part END) OVER (PARTITION BY row_key, family, qualifier, ts) AS version_upto
  FROM parts)
SELECT {columns} FROM changed
WHERE (mark IS NULL OR mark = '{REPLACES}') AND part >= greatest(0, row_upto, cell_upto, version_upto)"""


def _publish(spark: SparkSession, table: str, database: str | None, families: dict[str, int], parts: list[str]) -> None:
    """Make the parts the content of the table, in one step, then drop those that it no longer has."""
    limits = ",".join(f"{f}:{families[f]}" for f in sorted(families))
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified(table, database)} TBLPROPERTIES ('max_versions'='{limits}', 'parts'='{','.join(parts)}') "
        f"AS {_merge_sql([qualified(p, database) for p in parts])}"
    )
    _drop_leftovers(spark, table, database)


def _write_part(rows: DataFrame, table: str, database: str | None, families: dict[str, int] | None, sort: bool = True) -> str:
    """Write cells and marks as a new part; reject new cells that ``families`` doesn't allow.

    Rows are range-partitioned and sorted by row key. A table beside the part
    lists the key range of each of its files, for lookups.
    """
    spark = rows.sparkSession
    rows = rows.select(*[F.col(c).cast("bigint" if c == "ts" else "string").alias(c) for c in [*CELL_COLUMNS, "mark"]])
    _drop_leftovers(spark, table, database)
    used = tables_like(spark, f"{table}__part_*", database)
    number = 1 + max((int(p.removesuffix("_files").rpartition("_")[2]) for p in used), default=0)
    part = f"{table}__part_{number:06d}".lower()
    if sort:
        rows = rows.repartitionByRange("row_key", "family", "qualifier").sortWithinPartitions("row_key", "family", "qualifier", "ts")
    rows.write.format("parquet").saveAsTable(qualified(part, database))
    stored = spark.table(qualified(part, database))
    if families is not None:
        added = stored.where(F.col("mark").isNull() | (F.col("mark") == REPLACES))
        bad = invalid_cells(added, families).select("row_key", "family", "qualifier").limit(1).collect()
        if bad:
            _drop_leftovers(spark, table, database)
            raise InvalidCells(f"cannot store cell {tuple(bad[0])} in table {table}")
    ranges = stored.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.min("row_key").alias("low"), F.max("row_key").alias("high"))
    ranges.coalesce(1).write.format("parquet").saveAsTable(qualified(f"{part}_files", database))
    return part


# ------------------------------------------------------------ tables

def _normalise_families(families) -> dict[str, int]:
    if isinstance(families, dict):
        return {str(f): int(v) for f, v in families.items()}
    return {str(f): DEFAULT_MAX_VERSIONS for f in families}


def create_table(spark: SparkSession, table: str, families, database: str | None = None) -> bool:
    """Create a keyed table unless it exists; an existing one keeps data and families.

    ``families`` is a list of names or a dict of name -> max versions.
    Returns True when the table was created.
    """
    if table_exists(spark, table, database):
        return False
    recreate_table(spark, table, families, database)
    return True


def recreate_table(spark: SparkSession, table: str, families, database: str | None = None) -> None:
    """Replace any existing table with an empty one."""
    write_cells(spark.createDataFrame([], CELL_SCHEMA), table, database, sort=False, families=families)


def declared_families(spark: SparkSession, table: str, database: str | None = None) -> dict[str, int]:
    """Declared families of a table and their version limits."""
    limits = _properties(spark, table, database)["max_versions"]
    return {family: int(n) for family, _, n in (item.rpartition(":") for item in limits.split(","))}


def drop_table(spark: SparkSession, table: str, database: str | None = None) -> None:
    """Drop a table and its data; a missing table is an error."""
    found = table_exists(spark, table, database)
    if found:
        spark.sql(f"DROP VIEW {qualified(table, database)}")
    _drop_leftovers(spark, table, database)
    if not found:
        raise TableNotFound(table)


def read_cells(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    if not table_exists(spark, table, database):
        raise TableNotFound(table)
    return spark.table(qualified(table, database))


def keep_note(spark: SparkSession, note: str, table: str, database: str | None = None) -> None:
    """Keep a note with a table until anything is written to it."""
    spark.sql(f"ALTER VIEW {qualified(table, database)} SET TBLPROPERTIES ('note'='{note}')")


def read_note(spark: SparkSession, table: str, database: str | None = None) -> str | None:
    """The note of a table; None if there is none or the table was written since."""
    return _properties(spark, table, database).get("note")


def read_rows(spark: SparkSession, table: str, keys: list[str], database: str | None = None) -> DataFrame:
    """The cells of a few rows, from the files whose key range holds one of them.

    For many keys, join them with ``read_cells`` instead.
    """
    found = {}
    for i, part in enumerate(parts_of(spark, table, database)):
        ranges = spark.table(qualified(f"{part}_files", database))
        holds = F.exists(F.array(*[F.lit(k) for k in keys]).cast("array<string>"), lambda k: k.between(F.col("low"), F.col("high")))
        paths = [r.path for r in ranges.where(holds).select("path").collect()]
        rows = spark.table(qualified(part, database))
        found[f"p{i}"] = rows.where(F.col("_metadata.file_path").isin(paths) & F.col("row_key").isin(keys))
    return spark.sql(_merge_sql([f"{{{name}}}" for name in found]), **found)


class InvalidCells(ValueError):
    """Raised when a load holds cells a keyed table cannot store."""


def invalid_cells(cells: DataFrame, families) -> DataFrame:
    """Cells of an undeclared family, or with an empty row key or a NULL key part."""
    fams = sorted(_normalise_families(families))
    bad = (
        F.col("family").isNull()
        | ~F.col("family").isin(fams)
        | F.col("row_key").isNull()
        | (F.col("row_key") == "")
        | F.col("qualifier").isNull()
    )
    return cells.where(bad)


def write_cells(cells: DataFrame, table: str, database: str | None = None, sort: bool = True, families=None, validate: bool = True) -> None:
    """Make ``cells`` the whole content of a keyed table.

    Without ``families`` the table must exist and keeps its declared
    families; with them, the table is (re)created with those families.

    The cells are range-partitioned and sorted, so part files in name order
    hold the table in key order. They become the table once all are written
    and checked: an undeclared family or an empty row key rejects the load and
    leaves the table as it was. ``validate=False`` skips the check, for cells
    that come from the table itself.
    """
    spark = cells.sparkSession
    families = declared_families(spark, table, database) if families is None else _normalise_families(families)
    if not families:
        raise ValueError("a keyed table needs at least one column family")
    rows = cells.select(*CELL_COLUMNS, F.lit(None).cast("string").alias("mark"))
    part = _write_part(rows, table, database, families if validate else None, sort)
    _publish(spark, table, database, families, [part])


def write_changes(changes: DataFrame, table: str, database: str | None = None, most_parts: int = MOST_PARTS) -> None:
    """Add a batch of changes to a keyed table; no stored cell is written again.

    A change has the columns of a cell and ``mark``. Null adds a version;
    ``REPLACES`` puts it in place of all stored versions of its cell;
    ``REMOVES_CELL`` and ``REMOVES_ROW`` remove what is stored and add nothing.
    Changes of one batch don't affect each other. New cells of an undeclared
    family or without a row key reject the whole batch. Beyond ``most_parts`` parts,
    the table is merged into one.
    """
    spark = changes.sparkSession
    families = declared_families(spark, table, database)
    stored = parts_of(spark, table, database)
    if len(stored) == 1 and spark.table(qualified(stored[0], database)).isEmpty():
        # Nothing is stored that a change could affect, so readers need no merge.
        write_cells(changes.where(F.col("mark").isNull() | (F.col("mark") == REPLACES)), table, database)
        return
    part = _write_part(changes, table, database, families)
    parts = [*stored, part]
    _publish(spark, table, database, families, parts)
    if len(parts) > most_parts:
        write_cells(read_cells(spark, table, database), table, database, validate=False)


def row_removals(keys: DataFrame) -> DataFrame:
    """Changes that remove the rows of a column ``row_key``."""
    nothing = [F.lit(None).alias(c) for c in CELL_COLUMNS[1:]]
    return keys.select("row_key").distinct().select("row_key", *nothing, F.lit(REMOVES_ROW).alias("mark"))


# ------------------------------------------------------------ ordinary tables

def settle(spark: SparkSession, table: str, database: str | None = None) -> None:
    """Finish or undo the replacement of an ordinary table that a stop cut short."""
    old = tables_like(spark, f"{table}__previous_*", database)
    if old and not table_exists(spark, table, database):
        _rename(spark, old.pop(), table, database)
    for name in old + tables_like(spark, f"{table}__staging_*", database):
        spark.sql(f"DROP TABLE {qualified(name, database)}")


def _rename(spark: SparkSession, table: str, name: str, database: str | None) -> None:
    spark.sql(f"ALTER TABLE {qualified(table, database)} RENAME TO {qualified(name, database)}")


def stage(rows: DataFrame, table: str, database: str | None = None) -> str:
    """Write the new content of an ordinary table beside it."""
    staging = f"{table}__staging_{uuid.uuid4().hex[:8]}"
    rows.write.saveAsTable(qualified(staging, database))
    return staging


def swap_in(spark: SparkSession, staging: str, table: str, database: str | None = None) -> None:
    """Give a complete staging table the name of an ordinary ``table``, then drop the old one.

    After a stop in between, ``settle`` leaves exactly one of the two.
    """
    previous = f"{table}__previous_{uuid.uuid4().hex[:8]}"
    _rename(spark, table, previous, database)
    _rename(spark, staging, table, database)
    spark.sql(f"DROP TABLE {qualified(previous, database)}")


def family_limits(table_families: DataFrame, table: str) -> dict[str, int]:
    """Declared families of ``table`` from a (table_name, family, max_versions) table.

    Declarations are schema, a handful of rows per table, so they are read on
    the driver.
    """
    rows = (
        table_families.where(F.col("table_name") == table)
        .groupBy("family")
        .agg(F.max("max_versions").alias("max_versions"))
        .collect()
    )
    return {r["family"]: int(r["max_versions"]) for r in rows}


def declared_tables(table_families: DataFrame) -> dict[str, dict[str, int]]:
    """All declared tables with their families and version limits."""
    rows = (
        table_families.groupBy("table_name", "family")
        .agg(F.max("max_versions").alias("max_versions"))
        .collect()
    )
    out: dict[str, dict[str, int]] = {}
    for r in rows:
        out.setdefault(r["table_name"], {})[r["family"]] = int(r["max_versions"])
    return out


def scan_table(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """All cells of a keyed table in byte order of row key, family and qualifier."""
    return read_cells(spark, table, database).orderBy("row_key", "family", "qualifier")
