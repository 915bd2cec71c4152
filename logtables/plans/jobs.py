"""End-to-end batch jobs: log lines in, text files or keyed tables out.

Each job takes a DataFrame of raw lines (from ``sources.tables.read_lines``
over text files, or from a Parquet table of lines) and output locations. Text
outputs are ``key<TAB>value`` part files, with no header or quoting, that
read in part-file name order give the sorted result; an existing output
folder is refused. Rejected lines go to a quarantine folder instead of
failing the job.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.operators.aggregates import count_by_key, latest_by_key, one_per_row_key, word_count
from logtables.operators.cells import to_cells
from logtables.operators.ordering import ordered_partitions, with_global_position
from logtables.session import fresh_path
from logtables.sources import keyed_tables as kt
from logtables.sources.logs import (
    IMPRESSION_MIN_FIELDS,
    cookie_days,
    cookie_keys,
    int_pairs,
    parse_cookie_lines,
    parse_impression_lines,
    parse_int_pairs,
    impression_columns,
    line_words,
)
from logtables.sources.log_sql import IMPRESSION_CTES, WORD_CTES, with_ctes
from logtables.sources.tables import read_lines, read_table

# The separator line written before every group of the pair report: 48 hyphens.
REPORT_SEPARATOR = "-" * 48


# ------------------------------------------------------------ text sinks

def write_tsv(df: DataFrame, cols, path: str, order=None) -> None:
    """Write ``col1<TAB>col2...`` lines; fails if ``path`` exists.

    With ``order``, rows are range-partitioned and sorted so that part files
    in name order are in that order. NULL values are written as empty fields.
    """
    out = df
    if order:
        out = ordered_partitions(df, order)
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    out.select(line.alias("value")).write.text(path)


def read_tsv(spark: SparkSession, path: str, names, types=None) -> DataFrame:
    """Read back ``key<TAB>value`` lines written by ``write_tsv`` (two columns)."""
    key, value = names
    lines = read_lines(spark, path, line_sep="\n")
    df = lines.select(
        F.regexp_extract("line", r"(?s)^(.*)\t[^\t]*\z", 1).alias(key),
        F.substring_index("line", "\t", -1).alias(value),
    )
    if types:
        for name, typ in zip(names, types):
            if typ:
                df = df.withColumn(name, F.col(name).cast(typ))
    return df


# ------------------------------------------------------------ cookie jobs

def cookie_count_job(lines: DataFrame, out: str, quarantine_out: str | None = None) -> DataFrame:
    """Lines per cookie written as sorted ``cookie<TAB>count`` files.

    Lines with no field (only tabs) go to ``quarantine_out``; blank lines
    count under the empty cookie. Returns the counts read back from ``out``.
    """
    counts = count_by_key(cookie_keys(lines), "cookie")
    write_tsv(counts, ["cookie", "n"], out, order=["cookie"])
    if quarantine_out:
        parse_cookie_lines(lines).where(F.col("n_fields") < 1).drop("cookie", "day").write.parquet(quarantine_out)
    return read_tsv(lines.sparkSession, out, ["cookie", "n"], [None, "bigint"])


def last_seen_day_job(lines: DataFrame, out: str, quarantine_out: str | None = None, latest_out: str | None = None) -> DataFrame:
    """Cookies per last-seen day written as sorted ``day<TAB>count`` files.

    A cookie's last-seen day is its greatest day string (never parsed). Lines
    with fewer than two fields go to ``quarantine_out``. ``latest_out``
    optionally receives the ``day<TAB>cookie`` intermediate. One Spark plan:
    any failure fails the job.
    """
    latest = latest_by_key(cookie_days(lines), "cookie", "day")
    if latest_out:
        latest = latest.checkpoint(eager=True)
    per_day = latest.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    write_tsv(per_day, ["day", "n"], out, order=["day"])
    if latest_out:
        write_tsv(latest, ["day", "cookie"], latest_out, order=["day", "cookie"])
    if quarantine_out:
        parse_cookie_lines(lines).where(F.col("n_fields") < 2).drop("cookie", "day").write.parquet(quarantine_out)
    return read_tsv(lines.sparkSession, out, ["day", "n"], [None, "bigint"])


# ------------------------------------------------------------ pair report

def write_grouped_report(df: DataFrame, key: str, order: str, path: str, num_partitions: int | None = None, separator: str = REPORT_SEPARATOR) -> DataFrame:
    """Write a separator line before every group, then ``key<TAB>value`` per member.

    Groups appear in ascending ``key`` order and members in ascending
    ``order``; part files read in name order give the whole report in order,
    whatever ``num_partitions`` is. Returns the lines with their position.

    Separators are extra rows that sort before their group's members, and the
    range partitioning is on (key, kind, order), so a hot key spreads over
    several partitions while the concatenated partitions stay in report order.
    """
    separators = df.select(key).distinct().select(
        F.col(key).alias("_k"), F.lit(0).alias("_kind"), F.lit(None).cast(df.schema[order].dataType).alias("_o"),
        F.lit(separator).alias("line"),
    )
    members = df.select(
        F.col(key).alias("_k"), F.lit(1).alias("_kind"), F.col(order).alias("_o"),
        F.concat_ws("\t", F.col(key).cast("string"), F.col(order).cast("string")).alias("line"),
    )
    numbered = with_global_position(separators.unionByName(members), ["_k", "_kind", "_o"], "seq", num_partitions)
    report = numbered.select("seq", "line")
    report.select("line").write.text(path)
    return report


def pair_group_report_job(lines: DataFrame, out: str, quarantine_out: str | None = None) -> DataFrame:
    """Integer pairs grouped by key into a text report; returns (seq, line).

    Lines with a malformed integer go to ``quarantine_out``; other lines with
    fewer than two tokens are dropped.
    """
    report = write_grouped_report(int_pairs(lines), "k", "v", out)
    if quarantine_out:
        parse_int_pairs(lines).where(F.col("status") == "malformed").drop("k", "v").write.parquet(quarantine_out)
    return report


# ------------------------------------------------------------ table loads

IMPRESSION_TABLE = "test"
WORD_COUNT_TABLE = "WordCount"
WORD_INDEX_TABLE = "WordIndex"
CONTENT = "content"


def clock_ms() -> int:
    """One clock reading, shared by every cell of a load."""
    return int(time.time() * 1000)


def impression_cells(lines: DataFrame, ts: int) -> tuple[DataFrame, DataFrame]:
    """(cells, quarantine) of the impression load.

    Short lines, empty place ids and empty row keys are quarantined. The row
    key is cookie followed directly by event time. Where records share a row
    key, the greatest (media_id, place_id) wins, so both cells of a row come
    from one record.
    """
    parsed = impression_columns(parse_impression_lines(lines))
    row_key = F.concat(F.col("cookie"), F.col("event_time"))
    reason = (
        F.when(F.col("n_fields") < IMPRESSION_MIN_FIELDS, "short")
        .when(F.col("place_id") == "", "empty_place")
        .when(row_key == "", "empty_row_key")
    )
    checked = parsed.withColumn("reason", reason).withColumn("row_key", row_key)
    quarantine = checked.where(F.col("reason").isNotNull()).select(
        *[c for c in lines.columns], "reason", F.col("n_fields").cast("int")
    )
    records = checked.where(F.col("reason").isNull()).select("row_key", "media_id", "place_id")
    winners = one_per_row_key(records, ["media_id", "place_id"])
    cells = to_cells(winners, CONTENT, {"mediaID": "media_id", "placeID": "place_id"}, ts)
    return cells, quarantine


def impression_table_load_job(spark: SparkSession, lines: DataFrame, table: str = IMPRESSION_TABLE, database: str | None = None, quarantine_out: str | None = None, families=None) -> DataFrame:
    """Load the impression log into a freshly recreated keyed table.

    The old table stays until the new content is completely written. Returns
    the table's cells.
    """
    if lines is None:
        raise ValueError("the impression load needs an input")
    ts = clock_ms()
    cells, quarantine = impression_cells(lines, ts)
    if quarantine_out:
        quarantine.write.parquet(quarantine_out)
    kt.write_cells(cells, table, database, families=families or {CONTENT: 1})
    return kt.read_cells(spark, table, database)


def word_count_cells(lines: DataFrame, ts: int) -> DataFrame:
    """One ``content:count`` cell per non-empty word, the count as a decimal string."""
    counts = word_count(lines, keep_empty=False)
    keyed = counts.select(F.col("word").alias("row_key"), "n")
    return to_cells(keyed, CONTENT, {"count": "n"}, ts)


def word_count_table_load_job(spark: SparkSession, lines: DataFrame, table: str = WORD_COUNT_TABLE, database: str | None = None, families=None) -> DataFrame:
    """Count words and load them into a freshly recreated keyed table."""
    if lines is None:
        raise ValueError("the word-count load needs an input")
    cells = word_count_cells(lines, clock_ms())
    kt.write_cells(cells, table, database, families=families or {CONTENT: 1})
    return kt.read_cells(spark, table, database)


def word_index_cells(lines: DataFrame, ts: int) -> DataFrame:
    """One cell per word and file: the ids of the file's lines that hold the word."""
    held = line_words(lines).select("file", "line_id", F.explode(F.array_distinct("words")).alias("row_key"))
    ids = F.sort_array(F.collect_list("line_id")).cast("array<string>")
    return held.groupBy("row_key", "file").agg(F.array_join(ids, ",").alias("value")).select(
        "row_key", F.lit(CONTENT).alias("family"), F.col("file").alias("qualifier"), F.lit(ts).cast("long").alias("ts"), "value"
    )


def word_index_table_load_job(spark: SparkSession, lines: DataFrame, table: str = WORD_INDEX_TABLE, database: str | None = None, families=None) -> DataFrame:
    """Load a search index, from words to files and lines, into a freshly recreated keyed table."""
    kt.write_cells(word_index_cells(lines, clock_ms()), table, database, families=families or {CONTENT: 1})
    return kt.read_cells(spark, table, database)


# ------------------------------------------------------------ table-level runs

def cookie_count_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count cookie-log lines per cookie into a new text folder; return the read-back."""
    return cookie_count_job(
        read_table(spark, base_dir, "cookie_lines"),
        fresh_path(spark, "cookie-count"),
        fresh_path(spark, "cookie-count-quarantine"),
    )


def last_seen_day_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count cookies per last-seen day into a new text folder; return the read-back."""
    return last_seen_day_job(
        read_table(spark, base_dir, "cookie_lines"),
        fresh_path(spark, "last-seen"),
        fresh_path(spark, "last-seen-quarantine"),
    )


def pair_group_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the grouped pair report to a new text folder; return its numbered lines."""
    return pair_group_report_job(
        read_table(spark, base_dir, "pair_lines"),
        fresh_path(spark, "pair-report"),
        fresh_path(spark, "pair-report-quarantine"),
    )


def _declared(spark: SparkSession, base_dir: str, table: str):
    fams = kt.family_limits(read_table(spark, base_dir, "table_families"), table)
    return fams or {CONTENT: 1}


def impression_table_load_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load impression_lines into keyed table ``test`` of a new database."""
    database = kt.create_database(spark, "keyed")
    return impression_table_load_job(
        spark, read_table(spark, base_dir, "impression_lines"), IMPRESSION_TABLE, database,
        fresh_path(spark, "impression-load-quarantine"),
        _declared(spark, base_dir, IMPRESSION_TABLE),
    )


def word_count_table_load_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load word counts of text_lines into keyed table ``WordCount`` of a new database."""
    database = kt.create_database(spark, "keyed")
    return word_count_table_load_job(
        spark, read_table(spark, base_dir, "text_lines"), WORD_COUNT_TABLE, database,
        _declared(spark, base_dir, WORD_COUNT_TABLE),
    )


def word_index_table_load_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the search index of text_lines into keyed table ``WordIndex`` of a new database."""
    return word_index_table_load_job(
        spark, read_table(spark, base_dir, "text_lines"), WORD_INDEX_TABLE, kt.create_database(spark, "keyed")
    )


# ------------------------------------------------------------ loads, as SQL
# Plain-SQL statements (DuckDB dialect) of the cells each load writes, without
# the clock-stamped ts; the tests compare the loaded tables with them.

IMPRESSION_TABLE_CELLS_SQL = with_ctes(IMPRESSION_CTES) + """,
r AS (SELECT f[1] || f[13] AS row_key, f[23] AS media_id, f[26] AS place_id FROM il_parsed
      WHERE len(f) >= 26 AND f[26] <> '' AND f[1] || f[13] <> ''),
w AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY media_id DESC, place_id DESC) = 1)
SELECT row_key, 'content' AS family, 'mediaID' AS qualifier, media_id AS value FROM w
UNION ALL
SELECT row_key, 'content', 'placeID', place_id FROM w"""

WORD_COUNT_CELLS_SQL = with_ctes(WORD_CTES) + """
SELECT word AS row_key, 'content' AS family, 'count' AS qualifier, CAST(count(*) AS VARCHAR) AS value
FROM tl_tokens GROUP BY word"""

WORD_INDEX_CELLS_SQL = with_ctes(WORD_CTES) + """,
held AS (SELECT DISTINCT word, file, line_id FROM tl_tokens)
SELECT word AS row_key, 'content' AS family, file AS qualifier, string_agg(line_id, ',' ORDER BY line_id) AS value
FROM held GROUP BY word, file"""
