"""Creating and dropping the declared keyed tables.

``table_families`` (table_name, family, max_versions) declares every keyed
table. These are catalog (DDL) operations: the declarations are a handful of
rows of schema, read on the driver; cell data never is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.sources import keyed_tables as kt
from logtables.sources.tables import read_table


def create_declared_tables(spark: SparkSession, table_families: DataFrame, database: str | None = None) -> DataFrame:
    """Create each declared table unless it exists; report every table's state.

    An existing table keeps its cells and its own families. Output: one row
    per declared table: table_name, families (ascending), n_cells.
    """
    for table, fams in sorted(kt.declared_tables(table_families).items()):
        kt.create_table(spark, table, fams, database)
    return describe_tables(spark, sorted(kt.declared_tables(table_families)), database)


def describe_tables(spark: SparkSession, tables, database: str | None = None) -> DataFrame:
    """table_name, families and n_cells of existing keyed tables."""
    parts = []
    for table in tables:
        fams = sorted(kt.declared_families(spark, table, database))
        cells = kt.read_cells(spark, table, database)
        parts.append(
            cells.agg(F.count(F.lit(1)).alias("n_cells")).select(
                F.lit(table).alias("table_name"),
                F.array(*[F.lit(f) for f in fams]).cast("array<string>").alias("families"),
                "n_cells",
            )
        )
    if not parts:
        return spark.createDataFrame([], "table_name string, families array<string>, n_cells bigint")
    return reduce(DataFrame.unionByName, parts)


def keyed_table_create(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the declared keyed tables in a new database and describe them."""
    database = kt.create_database(spark, "keyed")
    return create_declared_tables(spark, read_table(spark, base_dir, "table_families"), database)


def table_presence(spark: SparkSession, tables, database: str | None = None) -> DataFrame:
    rows = [(t, kt.table_exists(spark, t, database)) for t in sorted(tables)]
    return spark.createDataFrame(rows, "table_name string, present boolean")


DROPPED_TABLE = "test"


def keyed_table_drop(spark: SparkSession, base_dir: str, table: str = DROPPED_TABLE) -> DataFrame:
    """With every declared table present, drop ``table``; report which tables remain."""
    families = read_table(spark, base_dir, "table_families")
    database = kt.create_database(spark, "keyed")
    create_declared_tables(spark, families, database)
    kt.drop_table(spark, table, database)
    return table_presence(spark, kt.declared_tables(families), database)


# ------------------------------------------------------------ the same, as SQL
# Plain-SQL statements (DuckDB dialect) of the two reports above, over
# table_families; the test suite checks the catalog operations against them.

KEYED_TABLE_CREATE_SQL = """
SELECT table_name, list(DISTINCT family ORDER BY family) AS families, CAST(0 AS BIGINT) AS n_cells
FROM table_families GROUP BY table_name"""

KEYED_TABLE_DROP_SQL = """
SELECT DISTINCT table_name, table_name <> 'test' AS present FROM table_families"""
