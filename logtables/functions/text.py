"""Column expressions for the parsing rules of line-oriented logs.

Log files written by JVM tools are usually parsed with ``String.trim`` and
``String.split``. Both differ from Spark's ``trim`` and ``split``:

* ``jtrim`` strips every character from U+0000 to U+0020 from both ends
  (Spark's ``trim`` strips spaces only).
* ``jsplit`` drops trailing empty fields; an empty string yields one empty
  field and a string made only of delimiters yields no field at all (Spark's
  ``split`` keeps trailing empties).

Every helper here returns a Column built from Spark's own functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters String.trim removes: every code point from U+0000 to U+0020.
JAVA_TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# Characters that separate tokens in StringTokenizer's default set:
# space, tab, line feed, carriage return and form feed.
TOKEN_PATTERN = "[^ \t\n\r\f]+"

# A 32-bit integer as Integer.parseInt reads it, restricted to ASCII digits.
INT_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jtrim(c) -> Column:
    """Strip every character up to U+0020 from both ends of a string."""
    return F.btrim(_col(c), F.lit(JAVA_TRIM_CHARS))


def jsplit(c, delimiter: str) -> Column:
    """Split on a single-character delimiter, dropping trailing empty fields.

    ``""`` gives ``[""]``; a string of delimiters only gives ``[]``; ``"a,,"``
    gives ``["a"]``; ``"a,,b"`` gives ``["a", "", "b"]``.
    """
    if len(delimiter) != 1:
        raise ValueError("jsplit takes a one-character delimiter")
    s = _col(c)
    # Trimming a set of characters walks the whole string; few end in a delimiter.
    stripped = F.when(s.endswith(delimiter), F.rtrim(s, F.lit(delimiter))).otherwise(s)
    parts = F.split(stripped, re.escape(delimiter), -1)
    return (
        F.when(s.isNull(), F.lit(None))
        .when((F.length(s) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>"))
        .otherwise(parts)
    )


def field(fields, i: int) -> Column:
    """Field ``i`` (zero-based) of an array, NULL when absent."""
    return F.get(_col(fields), i)


def tokens(c) -> Column:
    """Runs of characters other than space, TAB, LF, CR and form feed."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def strict_int(c) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit int; NULL otherwise."""
    s = _col(c)
    return F.when(s.rlike(INT_PATTERN), s.try_cast("int"))


def is_strict_int(c) -> Column:
    """True when ``strict_int`` would succeed."""
    s = _col(c)
    return s.rlike(INT_PATTERN) & s.try_cast("int").isNotNull()


def compact_time_utc(c) -> Column:
    """Read ``yyyyMMddHHmmss`` (exactly 14 ASCII digits) as a UTC instant.

    Invalid or differently formatted values give NULL. The zone is explicit, so
    the result does not depend on the session time zone.
    """
    s = _col(c)
    return F.when(
        s.rlike(r"^[0-9]{14}\z"),
        F.try_to_timestamp(F.concat(s, F.lit("+0000")), F.lit("yyyyMMddHHmmssZ")),
    )


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_hour(ts) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)) * F.lit(3600))


def utc_hour_of_day(ts) -> Column:
    """Hour of day (0-23) of a timestamp in UTC, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)), F.lit(24)).cast("int")


def compact_time_day(c) -> Column:
    """UTC calendar date of a ``yyyyMMddHHmmss`` value (valid values only)."""
    return utc_day(compact_time_utc(c))


def compact_time_hour(c) -> Column:
    """A ``yyyyMMddHHmmss`` value truncated to its UTC hour, as a timestamp."""
    return utc_hour(compact_time_utc(c))


def iso_day(c) -> Column:
    """A ``yyyy-MM-dd`` string as a date; NULL unless it is a valid date."""
    s = _col(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(s, "yyyy-MM-dd"))


def split_words(c) -> Column:
    """Trim a line and split it on the single character U+0020.

    Empty tokens are kept: a doubled space or a blank line gives an empty word.
    """
    return F.split(jtrim(c), " ", -1)


def nonempty(arr) -> Column:
    """Drop empty strings from an array of strings."""
    return F.filter(_col(arr), lambda x: F.length(x) > 0)
