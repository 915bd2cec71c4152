"""Reports and maintenance jobs for the keyed table ``profiles``.

``cell_versions`` is the stored content of ``profiles``: one row per cell
version. Read-only reports take it as a DataFrame; maintenance jobs work on a
catalog table (see ``sources.keyed_tables``) and replace it by staging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.operators.cells import (
    CELL_KEY,
    apply_changes,
    cell_lines,
    current_cells,
    get_rows,
    retain_versions,
    snapshot_diff,
    to_cells,
    upsert_cells,
)
from logtables.operators.ordering import with_global_position
from logtables.plans.connections import connections
from logtables.session import fresh_path
from logtables.sources import keyed_tables as kt
from logtables.sources.log_sql import CELL_CTES, CONNECTION_CTES, IMPRESSION_CTES, with_ctes
from logtables.sources.logs import impressions
from logtables.sources.tables import read_lines, read_table

PROFILES = "profiles"


def _versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cell_versions").select(*kt.CELL_COLUMNS)


def _limits(spark: SparkSession, table_families: DataFrame, table: str) -> DataFrame:
    """Declared (family, max_versions) of one table, as a small DataFrame."""
    return (
        table_families.where(F.col("table_name") == table)
        .groupBy("family")
        .agg(F.max("max_versions").cast("int").alias("max_versions"))
    )


# ------------------------------------------------------------ read-only reports

def profile_scan_of(versions: DataFrame) -> DataFrame:
    numbered = with_global_position(current_cells(versions), CELL_KEY, "seq")
    return numbered.select(*kt.CELL_COLUMNS, "seq")


def profile_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current cell of profiles with its position in row/family/qualifier order."""
    return profile_scan_of(_versions(spark, base_dir))


def profile_row_lookup_of(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Current cells of each requested row.

    The versions are first cut down to the requested rows with a semi-join on
    the distinct keys, so the current-cell aggregation touches only those rows;
    adaptive execution broadcasts the key list when it is small.
    """
    keys = requests.select("row_key").distinct()
    wanted = versions.join(keys, "row_key", "left_semi")
    found = get_rows(current_cells(wanted), requests.select("request_id", "row_key"))
    return found.select("request_id", "row_key", "family", "qualifier", "ts", "value")


def profile_row_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """All current cells of each requested row (exact key match), per request."""
    return profile_row_lookup_of(
        _versions(spark, base_dir), read_table(spark, base_dir, "row_requests")
    )


def profile_table_stats_of(versions: DataFrame) -> DataFrame:
    per_cell = versions.groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("_versions"), F.max_by("value", "ts").alias("_current")
    )
    return per_cell.groupBy("family", "qualifier").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("_versions").alias("n_versions"),
        F.sum(F.octet_length("_current")).cast("long").alias("value_bytes"),
    )


def profile_table_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (family, qualifier): rows having the cell, stored versions, current value bytes."""
    return profile_table_stats_of(_versions(spark, base_dir))


# The cells shown as columns by the wide-row view, as (family, qualifier).
WIDE_ROW_CELLS = [
    ("info", ""),
    ("info", "segment"),
    ("contact", ""),
    ("contact", "email"),
    ("contact", "phone"),
    ("content", "mediaID"),
    ("content", "placeID"),
    ("content", "count"),
]


def profile_wide_rows_of(versions: DataFrame, cells=WIDE_ROW_CELLS) -> DataFrame:
    names = [f"{fam}_{q}" for fam, q in cells]
    wanted = F.lit(False)
    for fam, q in cells:
        wanted = wanted | ((F.col("family") == fam) & (F.col("qualifier") == q))
    current = current_cells(versions.where(wanted))
    named = current.withColumn("_col", F.concat_ws("_", "family", "qualifier"))
    wide = named.groupBy("row_key").pivot("_col", names).agg(F.first("value"))
    return wide.select("row_key", *names)


def profile_wide_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per profile with one column per listed cell (NULL where absent)."""
    return profile_wide_rows_of(_versions(spark, base_dir))


def profile_family_validation_of(versions: DataFrame, changes: DataFrame, table_families: DataFrame, table: str = PROFILES) -> DataFrame:
    declared = F.broadcast(_limits(versions.sparkSession, table_families, table).select("family"))
    stored = versions.join(declared, "family", "left_anti").select(
        F.lit("stored").alias("source"), F.lit(None).cast("long").alias("change_id"),
        "row_key", "family", "qualifier", "ts",
    )
    feed = (
        changes.where(F.col("family").isNotNull())
        .dropDuplicates(["change_id"])
        .join(declared, "family", "left_anti")
        .select(F.lit("change").alias("source"), "change_id", "row_key", "family", "qualifier", "ts")
    )
    return stored.unionByName(feed)


def profile_family_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored cells and change-feed entries of profiles naming an undeclared family."""
    return profile_family_validation_of(
        _versions(spark, base_dir),
        read_table(spark, base_dir, "cell_changes"),
        read_table(spark, base_dir, "table_families"),
    )


def profile_snapshot_diff_of(versions: DataFrame, changes: DataFrame, table_families: DataFrame, table: str = PROFILES) -> DataFrame:
    limits = _limits(versions.sparkSession, table_families, table)
    kept, _ = apply_changes(versions, changes, limits)
    return snapshot_diff(current_cells(versions), current_cells(kept))


def profile_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells added, changed or removed by applying the change feed to profiles."""
    return profile_snapshot_diff_of(
        _versions(spark, base_dir),
        read_table(spark, base_dir, "cell_changes"),
        read_table(spark, base_dir, "table_families"),
    )


# ------------------------------------------------------------ export

def export_cells(cells: DataFrame, path: str) -> DataFrame:
    """Write cells as ``row family:qualifier ts value`` text in scan order.

    Part files in name order hold the lines in scan order. Returns the lines
    with their 0-based position ``seq``.
    """
    numbered = with_global_position(cell_lines(cells).select(*CELL_KEY, "line"), CELL_KEY, "seq")
    numbered.select("line").write.text(path)
    return numbered.select("seq", "line")


def profile_cell_export_of(versions: DataFrame, path: str) -> DataFrame:
    return export_cells(current_cells(versions), path)


def profile_cell_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current cells of profiles exported as text lines to a new folder."""
    return profile_cell_export_of(_versions(spark, base_dir), fresh_path(spark, "profile-export"))


# ------------------------------------------------------------ maintenance jobs

def apply_changes_job(spark: SparkSession, changes: DataFrame, table_families: DataFrame, table: str = PROFILES, database: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Apply a change feed to a keyed table and return its current cells.

    Creates the table if absent (keeping existing data), applies each change
    once, writes puts and stored versions of undeclared families to
    ``quarantine_path`` (Parquet) and replaces the table with the surviving
    versions, at most ``max_versions`` per cell.
    """
    limits_map = kt.family_limits(table_families, table)
    kt.create_table(spark, table, limits_map, database)
    stored = kt.read_cells(spark, table, database)
    limits = _limits(spark, table_families, table)
    kept, quarantine = apply_changes(stored, changes, limits, in_key_order=True)
    if quarantine_path:
        quarantine.write.parquet(quarantine_path)
    kt.write_cells(kept, table, database, sort=False)
    return current_cells(kt.read_cells(spark, table, database))


def activity_upsert_job(spark: SparkSession, impression_lines: DataFrame, ts: int, families=None, table: str = PROFILES, database: str | None = None) -> DataFrame:
    """Put each cookie's latest media and placement and its number of impressions
    into its row, as one batch of changes; other cells stay, undeclared families included.

    Creates the table if absent. Returns its current cells.
    """
    kt.create_table(spark, table, families or {"content": 1}, database)
    latest = (
        impressions(impression_lines, "cookie", "event_ts", "media_id", "place_id").where(F.col("cookie") != "")
        .groupBy(F.col("cookie").alias("row_key"))
        .agg(F.max(F.struct("event_ts", "media_id", "place_id")).alias("_last"), F.count(F.lit(1)).alias("n"))
    )
    puts = to_cells(latest, "content", {"mediaID": "_last.media_id", "placeID": "_last.place_id", "count": "n"}, ts)
    kt.write_changes(puts.withColumn("mark", F.lit(kt.REPLACES)), table, database)
    return current_cells(kt.read_cells(spark, table, database))


# The cell that holds a cookie's last known IP address.
ADDRESS = ("contact", "ip")


def address_upsert_job(spark: SparkSession, connection_lines: DataFrame, families=None, table: str = PROFILES, database: str | None = None) -> DataFrame:
    """Keep each cookie's last known IP address current, as cell ``contact:ip``.

    The newest time stamp wins; at equal times the log beats the stored cell,
    then the greater address. Only cells that change are written, so the order
    and repeats of lines don't matter and a second run writes nothing. Creates
    the table if absent. Returns its current cells.
    """
    family, qualifier = ADDRESS
    kt.create_table(spark, table, families or {family: 1}, database)
    puts = connections(connection_lines).groupBy("cookie").agg(F.max(F.struct("ts", "ip")).alias("_last")).select(
        F.col("cookie").alias("row_key"), F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"),
        F.unix_millis("_last.ts").alias("ts"), F.col("_last.ip").alias("value"),
    )
    stored = kt.read_cells(spark, table, database).where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    changed = upsert_cells(current_cells(stored), puts).join(stored, kt.CELL_COLUMNS, "left_anti")
    kt.write_changes(changed.withColumn("mark", F.lit(None)), table, database)
    return current_cells(kt.read_cells(spark, table, database))


def delete_rows_job(spark: SparkSession, keys: DataFrame, table: str = PROFILES, database: str | None = None) -> DataFrame:
    """Delete every cell of the named rows from a keyed table; return what remains.

    Only whole rows are removed; every other stored version stays exactly as
    it was, undeclared families included.
    """
    kt.write_changes(kt.row_removals(keys.where("row_key is not null")), table, database)
    return kt.read_cells(spark, table, database)


def retain_versions_job(spark: SparkSession, table: str = PROFILES, database: str | None = None) -> DataFrame:
    """Trim a keyed table to each declared family's version limit; return it."""
    limits = kt.declared_families(spark, table, database)
    limits_df = spark.createDataFrame(list(limits.items()), "family string, max_versions int")
    trimmed = retain_versions(kt.read_cells(spark, table, database), limits_df)
    kt.write_cells(trimmed, table, database)
    return kt.read_cells(spark, table, database)


def read_exported_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of an export folder (newline-separated; other characters kept)."""
    return read_lines(spark, path, line_sep="\n")


# ------------------------------------------------------------ the same, as SQL
# Plain-SQL statements of the reports above (DuckDB dialect, tables registered
# under their own names); the test suite checks the Spark plans against them.

PROFILE_SCAN_SQL = with_ctes(CELL_CTES) + """
SELECT row_key, family, qualifier, ts, value,
       row_number() OVER (ORDER BY row_key, family, qualifier) - 1 AS seq
FROM cv_current"""

PROFILE_ROW_LOOKUP_SQL = with_ctes(CELL_CTES) + """
SELECT r.request_id, c.row_key, c.family, c.qualifier, c.ts, c.value
FROM row_requests r JOIN cv_current c ON r.row_key = c.row_key"""

PROFILE_TABLE_STATS_SQL = """
SELECT family, qualifier, count(DISTINCT row_key) AS n_rows, count(*) AS n_versions,
       sum(CASE WHEN ts = max_ts THEN strlen(value) ELSE 0 END)::BIGINT AS value_bytes
FROM (SELECT *, max(ts) OVER (PARTITION BY row_key, family, qualifier) AS max_ts FROM cell_versions)
GROUP BY family, qualifier"""

PROFILE_WIDE_ROWS_SQL = with_ctes(CELL_CTES) + """
SELECT row_key,
  max(value) FILTER (WHERE family = 'info' AND qualifier = '') AS info_,
  max(value) FILTER (WHERE family = 'info' AND qualifier = 'segment') AS info_segment,
  max(value) FILTER (WHERE family = 'contact' AND qualifier = '') AS contact_,
  max(value) FILTER (WHERE family = 'contact' AND qualifier = 'email') AS contact_email,
  max(value) FILTER (WHERE family = 'contact' AND qualifier = 'phone') AS contact_phone,
  max(value) FILTER (WHERE family = 'content' AND qualifier = 'mediaID') AS "content_mediaID",
  max(value) FILTER (WHERE family = 'content' AND qualifier = 'placeID') AS "content_placeID",
  max(value) FILTER (WHERE family = 'content' AND qualifier = 'count') AS content_count
FROM cv_current
WHERE (family, qualifier) IN (('info', ''), ('info', 'segment'), ('contact', ''), ('contact', 'email'),
      ('contact', 'phone'), ('content', 'mediaID'), ('content', 'placeID'), ('content', 'count'))
GROUP BY row_key"""

PROFILE_FAMILY_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT family FROM table_families WHERE table_name = 'profiles')
SELECT 'stored' AS source, NULL::BIGINT AS change_id, row_key, family, qualifier, ts
FROM cell_versions WHERE family NOT IN (SELECT family FROM d)
UNION ALL
SELECT DISTINCT ON (change_id) 'change', change_id, row_key, family, qualifier, ts
FROM cell_changes WHERE family IS NOT NULL AND family NOT IN (SELECT family FROM d)"""

PROFILE_ROW_DELETE_SQL = """
SELECT * FROM cell_versions WHERE row_key NOT IN (SELECT row_key FROM row_requests)"""

PROFILE_VERSION_RETENTION_SQL = """
WITH d AS (SELECT family, max(max_versions) AS m FROM table_families WHERE table_name = 'profiles' GROUP BY family)
SELECT v.row_key, v.family, v.qualifier, v.ts, v.value FROM cell_versions v JOIN d USING (family)
QUALIFY row_number() OVER (PARTITION BY v.row_key, v.family, v.qualifier ORDER BY v.ts DESC) <= d.m"""

PROFILE_CELL_EXPORT_SQL = with_ctes(CELL_CTES) + """
SELECT row_number() OVER (ORDER BY row_key, family, qualifier) - 1 AS seq,
       row_key || ' ' || family || ':' || qualifier || ' ' || CAST(ts AS VARCHAR) || ' ' || value AS line
FROM cv_current"""

# The change feed applied to the stored versions, as current cells after it.
PROFILE_CHANGES_APPLIED_SQL = """
WITH d AS (SELECT family FROM table_families WHERE table_name = 'profiles' GROUP BY family),
ch AS (SELECT DISTINCT ON (change_id) * FROM cell_changes),
cand AS (SELECT row_key, family, qualifier, ts, value, 0 AS src FROM cell_versions
         UNION ALL
         SELECT row_key, family, qualifier, ts, value, 1 AS src FROM ch
         WHERE kind = 'put' AND qualifier IS NOT NULL AND value IS NOT NULL),
rd AS (SELECT row_key, max(ts) AS t FROM ch WHERE kind = 'delete' AND family IS NULL GROUP BY row_key),
fd AS (SELECT row_key, family, max(ts) AS t FROM ch WHERE kind = 'delete' AND family IS NOT NULL GROUP BY row_key, family),
surv AS (SELECT c.* FROM cand c
         LEFT JOIN rd ON c.row_key = rd.row_key
         LEFT JOIN fd ON c.row_key = fd.row_key AND c.family = fd.family
         WHERE c.family IN (SELECT family FROM d)
           AND (rd.t IS NULL OR c.ts > rd.t) AND (fd.t IS NULL OR c.ts > fd.t))
SELECT row_key, family, qualifier, ts, value FROM surv
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, src DESC, value DESC) = 1"""

PROFILE_SNAPSHOT_DIFF_SQL = "WITH after AS (" + PROFILE_CHANGES_APPLIED_SQL + "), " + CELL_CTES.strip() + """
SELECT coalesce(b.row_key, a.row_key) AS row_key, coalesce(b.family, a.family) AS family,
       coalesce(b.qualifier, a.qualifier) AS qualifier,
       CASE WHEN b.row_key IS NULL THEN 'added' WHEN a.row_key IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.value AS old_value, a.value AS new_value
FROM cv_current b FULL OUTER JOIN after a
  ON b.row_key = a.row_key AND b.family = a.family AND b.qualifier = a.qualifier
WHERE b.row_key IS NULL OR a.row_key IS NULL OR b.value IS DISTINCT FROM a.value"""


# Current cells after the activity upsert, without ts, which is clock-stamped for puts.
PROFILE_ACTIVITY_UPSERTED_SQL = with_ctes(IMPRESSION_CTES, CELL_CTES) + """,
latest AS (SELECT cookie AS row_key, max({'ts': ts, 'm': f[23], 'p': f[26]}) AS last, count(*) AS n
           FROM (SELECT DISTINCT tline, cookie, f, ts FROM il_wide WHERE ts IS NOT NULL AND cookie <> '') GROUP BY 1),
puts AS (SELECT row_key, 'content' AS family, unnest(['mediaID', 'placeID', 'count']) AS qualifier,
                unnest([last.m, last.p, n::VARCHAR]) AS value FROM latest)
SELECT * FROM puts
UNION ALL
SELECT row_key, family, qualifier, value FROM cv_current c
WHERE NOT EXISTS (FROM puts p WHERE (p.row_key, p.family, p.qualifier) = (c.row_key, c.family, c.qualifier))"""


# Current cells once every connection has put its cookie's address.
PROFILE_ADDRESSES_UPSERTED_SQL = with_ctes(CONNECTION_CTES) + """,
cells AS (SELECT row_key, family, qualifier, ts, value, 0 AS put FROM cell_versions
          UNION ALL SELECT cookie, 'contact', 'ip', epoch_ms(ts), ip, 1 FROM connections)
SELECT row_key, family, qualifier, ts, value FROM cells
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, put DESC, value DESC) = 1"""
