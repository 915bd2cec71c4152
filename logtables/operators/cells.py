"""Bulk operators on keyed-table cells.

Cells are rows ``row_key, family, qualifier, ts, value``; a table may hold
several versions of a cell. Single-row calls of a key-value store (put,
delete, get) become joins and windows over batches of changes or keys.

Skew: one row (the all-zero cookie) may hold thousands of cells. Row-level
operations therefore join on ``row_key`` against a side that has one row per
key, so adaptive execution can split the hot key's partition, and per-cell
choices group by the full cell coordinate, never by row alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtables.sources.keyed_tables import CELL_COLUMNS

CELL_KEY = ["row_key", "family", "qualifier"]

# Origin of a version when two versions of a cell carry the same timestamp:
# a change from the feed beats a stored version.
STORED, FEED = 0, 1


def current_cells(versions: DataFrame) -> DataFrame:
    """The newest version of each cell (greatest ts, then greatest value)."""
    best = F.max(F.struct("ts", "value")).alias("_best")
    return versions.groupBy(*CELL_KEY).agg(best).select(
        *CELL_KEY, F.col("_best.ts").alias("ts"), F.col("_best.value").alias("value")
    )


def upsert_cells(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert or replace single cells; the row's other cells survive.

    The newest timestamp wins; on equal timestamps the update wins over the
    stored cell, then the greater value.
    """
    tagged = cells.select(*CELL_COLUMNS, F.lit(STORED).alias("_src")).unionByName(
        updates.select(*CELL_COLUMNS, F.lit(FEED).alias("_src"))
    )
    best = F.max(F.struct("ts", "_src", "value")).alias("_best")
    return tagged.groupBy(*CELL_KEY).agg(best).select(
        *CELL_KEY, F.col("_best.ts").alias("ts"), F.col("_best.value").alias("value")
    )


def put_cells(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Every version of each put cell replaced by the put, whatever their timestamps."""
    others = cells.join(puts.select(*CELL_KEY), CELL_KEY, "left_anti")
    return others.select(*CELL_COLUMNS).unionByName(puts.select(*CELL_COLUMNS))


def delete_rows(cells: DataFrame, keys: DataFrame, key_col: str = "row_key") -> DataFrame:
    """Every cell of the given rows removed; unknown and repeated keys are harmless."""
    wanted = keys.select(F.col(key_col).alias("row_key")).distinct()
    return cells.join(wanted, "row_key", "left_anti")


def get_rows(cells: DataFrame, requests: DataFrame, key_col: str = "row_key") -> DataFrame:
    """Every cell of each requested row, one copy per request (exact key match)."""
    return requests.withColumnRenamed(key_col, "row_key").join(cells, "row_key", "inner")


def scan_cells(cells: DataFrame) -> DataFrame:
    """Cells in byte order of row key, family and qualifier."""
    return cells.orderBy(*CELL_KEY)


def cell_lines(cells: DataFrame) -> DataFrame:
    """Render cells as ``row family:qualifier ts value`` text lines."""
    line = F.concat(
        F.col("row_key"), F.lit(" "), F.col("family"), F.lit(":"), F.col("qualifier"),
        F.lit(" "), F.col("ts").cast("string"), F.lit(" "), F.col("value"),
    )
    return cells.withColumn("line", line)


def to_cells(df: DataFrame, family: str, qualifiers: dict[str, str], ts) -> DataFrame:
    """Unpivot columns into string cells of one family.

    ``qualifiers`` maps qualifier -> source column. ``ts`` is a number or a
    column. NULL values give no cell.
    """
    ts_col = ts if not isinstance(ts, int) else F.lit(ts)
    cols = {q: F.col(c).cast("string") for q, c in qualifiers.items()}
    wide = df.select("row_key", ts_col.cast("long").alias("_ts"), *[v.alias(q) for q, v in cols.items()])
    long = wide.unpivot(["row_key", "_ts"], list(cols), "qualifier", "value")
    return long.where(F.col("value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "qualifier", F.col("_ts").alias("ts"), "value"
    )


def retain_versions(versions: DataFrame, limits: DataFrame) -> DataFrame:
    """Keep each cell's newest ``max_versions`` versions; undeclared families go.

    ``limits`` has one row per declared family: family, max_versions. It is a
    table's schema, a handful of rows, so it is broadcast.
    """
    w = Window.partitionBy(*CELL_KEY).orderBy(F.col("ts").desc(), F.col("value").desc())
    return (
        versions.join(F.broadcast(limits.select("family", "max_versions")), "family")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= F.col("max_versions"))
        .select(*CELL_COLUMNS)
    )


def apply_changes(versions: DataFrame, changes: DataFrame, limits: DataFrame, once_per_id: bool = True, in_key_order: bool = False) -> tuple[DataFrame, DataFrame]:
    """Apply a change feed of puts and deletes to stored versions.

    Returns ``(kept, quarantine)``. ``kept`` holds every surviving version of
    a declared family, one per (cell, ts), trimmed to the family's
    ``max_versions``; ``quarantine`` the stored versions and puts of
    undeclared families, and puts lacking a family, qualifier or value, each
    with its ``reason``.

    Rules: each change_id applies once (the feed is at-least-once). A put adds
    a version. A delete with a NULL family removes all versions of its row
    with ts at most its own; with a family, only that family's versions, so a
    delete masks a put of equal ts. On equal ts a feed put beats a stored
    version, then the greater value. The result does not depend on the order
    of the feed. ``once_per_id=False`` skips the per-id dedup, for feeds that
    are already unique (such as aggregated delete markers).

    ``in_key_order=True`` deals ``kept`` out by ranges of the cell key and sorts
    it, as a keyed table stores it, in the shuffle that the versions need anyway.
    """
    once = changes.dropDuplicates(["change_id"]) if once_per_id else changes
    stored = versions.select(*CELL_COLUMNS, F.lit(STORED).alias("_src"), F.lit(None).cast("long").alias("change_id"))
    puts = once.where(F.col("kind") == "put").select(
        *CELL_COLUMNS, F.lit(FEED).alias("_src"), "change_id"
    )
    incomplete = F.col("row_key").isNull() | F.col("qualifier").isNull() | F.col("value").isNull() | F.col("ts").isNull()
    candidates = stored.unionByName(puts).withColumn(
        "_reason", F.when(F.col("family").isNull(), "incomplete").when(incomplete, "incomplete")
    )
    declared = F.broadcast(limits.select("family", "max_versions"))
    checked = candidates.join(F.broadcast(limits.select("family", F.lit(True).alias("_declared"))), "family", "left").withColumn(
        "_reason", F.coalesce("_reason", F.when(F.col("_declared").isNull(), "undeclared_family"))
    )
    quarantine = checked.where(F.col("_reason").isNotNull()).select(
        F.when(F.col("_src") == STORED, "stored").otherwise("change").alias("source"),
        "change_id", *CELL_COLUMNS, F.col("_reason").alias("reason"),
    )
    candidates = candidates.where(F.col("_reason").isNull()).drop("_reason")
    deletes = once.where(F.col("kind") == "delete")
    row_deletes = deletes.where(F.col("family").isNull()).groupBy("row_key").agg(
        F.max("ts").alias("_row_del")
    )
    family_deletes = deletes.where(F.col("family").isNotNull()).groupBy("row_key", "family").agg(
        F.max("ts").alias("_fam_del")
    )
    survivors = (
        candidates.join(declared, "family")
        .join(row_deletes, "row_key", "left")
        .join(family_deletes, ["row_key", "family"], "left")
        .where(
            (F.col("_row_del").isNull() | (F.col("ts") > F.col("_row_del")))
            & (F.col("_fam_del").isNull() | (F.col("ts") > F.col("_fam_del")))
        )
    )
    if in_key_order:
        survivors = survivors.repartitionByRange(*CELL_KEY)
    # One sort serves both steps: the best row of each ts, then the newest of those.
    newest_first = Window.partitionBy(*CELL_KEY).orderBy(F.desc("ts"), F.desc("_src"), F.desc("value"))
    kept = (
        survivors.withColumn("_before", F.lag("ts").over(newest_first))
        .where(F.col("_before").isNull() | (F.col("_before") != F.col("ts")))
        .withColumn("_rn", F.row_number().over(newest_first))
        .where(F.col("_rn") <= F.col("max_versions"))
        .select(*CELL_COLUMNS)
    )
    return kept, quarantine


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Cells added, removed or changed in value between two current snapshots."""
    b = before.select(*CELL_KEY, F.col("value").alias("old_value"), F.lit(True).alias("_b"))
    a = after.select(*CELL_KEY, F.col("value").alias("new_value"), F.lit(True).alias("_a"))
    joined = b.join(a, CELL_KEY, "full_outer")
    change = (
        F.when(F.col("_b").isNull(), "added")
        .when(F.col("_a").isNull(), "removed")
        .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "changed")
    )
    return joined.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *CELL_KEY, "change", "old_value", "new_value"
    )


def with_row_key(df: DataFrame, cols, sep: str = "", name: str = "row_key") -> DataFrame:
    """Key rows by joining ``cols`` with ``sep`` (no separator by default).

    With no separator, different tuples can make the same key ("u1" + "23"
    equals "u12" + "3"); pass a separator that cannot occur to avoid that.
    A NULL part would silently vanish from the key, so it fails the job.
    """
    cols = list(cols)
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    checked = df.where(F.when(any_null, F.raise_error(F.lit("NULL part in a row key"))).otherwise(F.lit(True)))
    return checked.withColumn(name, F.concat_ws(sep, *[F.col(c).cast("string") for c in cols]))
