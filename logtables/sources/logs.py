"""Parsers that turn raw log lines into typed records.

Every parser takes a DataFrame with one row per raw text line (a ``line``
column, plus whatever else the caller carries, such as ``line_id`` or
``file``) and adds parsed columns. Validity is expressed as columns rather
than by dropping rows, so one parse feeds both the main result and the
quarantine of rejected lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtables.functions.text import (
    compact_time_utc,
    field,
    is_strict_int,
    iso_day,
    jsplit,
    jtrim,
    nonempty,
    split_words,
    strict_int,
    tokens,
    utc_day,
    utc_hour,
)

# Zero-based positions of the named fields of the comma-separated impression log.
IMPRESSION_FIELDS = {
    "cookie": 0,
    "ip": 1,
    "device": 9,
    "event_time": 12,
    "event_type": 13,
    "campaign": 14,
    "creative": 15,
    "advertiser": 16,
    "win_price": 18,
    "currency": 19,
    "media_id": 22,
    "place_id": 25,
}
IMPRESSION_MIN_FIELDS = 26


def with_parsed(lines: DataFrame, **exprs) -> DataFrame:
    """Add columns computed once per row, even when later filters test them.

    Catalyst pushes a filter below the projection that defines its columns by
    copying their expressions into the condition, so an expensive parse (a
    split, a regex) would run again for every test. Columns produced by a
    one-row generator are not copied that way: each is computed once.
    """
    keep = [c for c in lines.columns if c not in exprs]
    parsed = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return lines.select(*keep, F.inline(F.array(parsed)))


# ---------------------------------------------------------------- cookie log

def parse_cookie_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Tab-separated cookie log: split first, then trim each field.

    Adds ``n_fields`` (after dropping trailing empty fields), ``cookie`` (field
    0) and ``day`` (field 1), both trimmed; absent fields are NULL.
    """
    parsed = with_parsed(lines, _fields=jsplit(F.col(line_col), "\t"))
    return (
        parsed.withColumn("n_fields", F.size("_fields"))
        .withColumn("cookie", jtrim(field("_fields", 0)))
        .withColumn("day", jtrim(field("_fields", 1)))
        .drop("_fields")
    )


def cookie_keys(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Cookie of every line with at least one field (blank lines give "")."""
    return read_keyed_log(lines, ["cookie"], "drop", line_col)


def cookie_days(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(cookie, day) of every line with at least two fields; days stay strings."""
    return read_keyed_log(lines, ["cookie", "day"], "drop", line_col)


def cookie_visits(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Visits: two or more fields, a non-empty cookie and a valid yyyy-MM-dd day.

    ``day`` becomes a DATE column.
    """
    return (
        cookie_days(lines, line_col)
        .withColumn("day", iso_day("day"))
        .where((F.col("cookie") != "") & F.col("day").isNotNull())
    )


# ------------------------------------------------------------ impression log

def parse_impression_lines(lines: DataFrame, line_col: str = "line", sep: str = ",") -> DataFrame:
    """Comma-separated impression log: trim the line, then split; fields stay raw.

    Adds ``tline`` (the trimmed line), ``fields`` and ``n_fields``, each
    computed once per line (see ``with_parsed``).
    """
    trimmed = with_parsed(lines, tline=jtrim(F.col(line_col)))
    parsed = with_parsed(trimmed, fields=jsplit("tline", sep))
    return parsed.withColumn("n_fields", F.size("fields"))


def impression_columns(df: DataFrame, fields_col: str = "fields") -> DataFrame:
    """Name the fields of a parsed impression line and derive event time columns."""
    named = df
    for name, pos in IMPRESSION_FIELDS.items():
        named = named.withColumn(name, field(fields_col, pos))
    return (
        named.withColumn("event_ts", compact_time_utc("event_time"))
        .withColumn("day", utc_day("event_ts"))
        .withColumn("hour", utc_hour("event_ts"))
    )


def wide_impressions(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines with at least 26 fields, named; no time check and no dedup."""
    return impression_columns(read_delimited_log(lines, on_error="drop", line_col=line_col))


IMPRESSION_COLUMNS = [*IMPRESSION_FIELDS, "event_ts", "day", "hour"]


def impressions(lines: DataFrame, *columns: str, line_col: str = "line", repeats: bool = False) -> DataFrame:
    """Distinct impressions of the ad-server log.

    An impression is a line with at least 26 fields whose event time (field
    12) is a valid ``yyyyMMddHHmmss`` UTC time. Lines equal after trimming are
    one impression, so re-delivered copies count once. ``columns`` names the
    parsed columns wanted (default: all of ``IMPRESSION_COLUMNS``).

    Lines are parsed where they are read. Every parsed column is a function of
    the trimmed line, so a key-only ``distinct`` over a digest of the line and
    the wanted columns equals a dedup by line; it stays a hash aggregation (no
    per-column buffers), leaves no parsing for after the shuffle, and shuffles
    16 bytes for each line beside the columns the caller uses. With
    ``repeats`` re-delivered copies stay, for results that they don't change.
    """
    wanted = list(columns) or IMPRESSION_COLUMNS
    unknown = [c for c in wanted if c not in IMPRESSION_COLUMNS]
    if unknown:
        raise ValueError(f"unknown impression columns: {unknown}")
    named = wide_impressions(lines, line_col).where(F.col("event_ts").isNotNull())
    if repeats:
        return named.select(*wanted)
    return named.select(F.unhex(F.md5("tline")).alias("line_digest"), *wanted).distinct()


# ---------------------------------------------------------------- int pairs

def parse_int_pairs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Whitespace-separated integer pairs.

    Adds ``k`` and ``v`` (NULL when absent or malformed) and ``status``:
    ``ok``, ``malformed`` (the first or second token exists and is not a
    32-bit integer) or ``incomplete`` (fewer than two tokens).
    """
    tokenised = with_parsed(lines, _toks=tokens(F.col(line_col)))
    t0, t1 = F.get("_toks", 0), F.get("_toks", 1)
    bad0 = t0.isNotNull() & ~is_strict_int(t0)
    bad1 = t1.isNotNull() & ~is_strict_int(t1)
    status = (
        F.when(bad0 | bad1, "malformed").when(t1.isNull(), "incomplete").otherwise("ok")
    )
    return (
        tokenised.withColumn("k", strict_int(t0))
        .withColumn("v", strict_int(t1))
        .withColumn("status", status)
        .drop("_toks")
    )


def int_pairs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid (k, v) pairs; lines that give no pair are left out."""
    return drop_incomplete_pairs(read_int_pairs(lines, "drop", line_col))


# ---------------------------------------------------------------- free text

def words(lines: DataFrame, line_col: str = "line", keep_empty: bool = False) -> DataFrame:
    """One row per word: the trimmed line split on single spaces.

    Case, punctuation and Unicode form are kept. With ``keep_empty`` a doubled
    space or blank line yields the empty word.
    """
    parts = split_words(F.col(line_col))
    if not keep_empty:
        parts = nonempty(parts)
    return lines.withColumn("word", F.explode(parts))


def line_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``words``: the non-empty words of each line, in order."""
    return lines.withColumn("words", nonempty(split_words(F.col(line_col))))


# ---------------------------------------------------------------- readers with error policy

ON_ERROR = ("fail", "drop")


def _enforce(df: DataFrame, ok, on_error: str, what: str, line_col: str) -> DataFrame:
    """Keep rows where ``ok`` holds; on ``fail``, a violating row fails the job."""
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    if on_error == "drop":
        return df.where(ok)
    message = F.concat(F.lit(f"{what}: "), F.coalesce(F.col(line_col), F.lit("NULL")))
    return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message)))


def read_keyed_log(lines: DataFrame, names=("cookie", "day"), on_error: str = "fail", line_col: str = "line") -> DataFrame:
    """The leading tab-separated fields of a log, trimmed and named.

    Splits first, then trims each field. A line with fewer fields than
    ``names`` fails the job (``on_error="fail"``) or is left out (``"drop"``).
    """
    parsed = with_parsed(lines, _fields=jsplit(F.col(line_col), "\t"))
    checked = _enforce(parsed, F.size("_fields") >= len(names), on_error, "too few fields", line_col)
    return checked.select(*[jtrim(field("_fields", i)).alias(n) for i, n in enumerate(names)])


def read_delimited_log(lines: DataFrame, sep: str = ",", min_fields: int = IMPRESSION_MIN_FIELDS, on_error: str = "fail", line_col: str = "line") -> DataFrame:
    """A wide delimited log as ``fields`` (array): trim the line, then split.

    Fields stay untrimmed; no quoting or header. A line with fewer than
    ``min_fields`` fields fails the job or is left out. ``tline`` is the
    trimmed line and ``n_fields`` the number of its fields.
    """
    parsed = parse_impression_lines(lines, line_col, sep)
    return _enforce(parsed, F.col("n_fields") >= min_fields, on_error, "too few fields", line_col)


def select_fields(df: DataFrame, positions: dict[str, int], fields_col: str = "fields") -> DataFrame:
    """Pick and name fields by zero-based position, e.g. ``{"cookie": 0, "place_id": 25}``."""
    return df.select(*[field(fields_col, i).alias(name) for name, i in positions.items()])


def read_int_pairs(lines: DataFrame, on_error: str = "fail", line_col: str = "line") -> DataFrame:
    """(k, v) from the first two whitespace tokens; later tokens are ignored.

    A malformed first or second token fails the job (or is left out with
    ``"drop"``). An absent token gives NULL; ``drop_incomplete_pairs`` removes
    such rows.
    """
    parsed = parse_int_pairs(lines, line_col)
    checked = _enforce(parsed, F.col("status") != "malformed", on_error, "malformed integer", line_col)
    return checked.select("k", "v")


def drop_incomplete_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs with both integers present."""
    return pairs.dropna(subset=["k", "v"])


def explode_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per space-separated token of each trimmed line, empty tokens kept."""
    return words(lines, line_col, keep_empty=True).select("word")
