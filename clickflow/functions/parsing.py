"""Strict parsing of untrusted click text.

Spark's own casts are lenient (they trim spaces and accept non-ASCII digits),
so every field is first matched against the exact accepted form and only
then converted with a ``try_`` function, which turns out-of-range or
impossible calendar values into null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^-?[0-9]+\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]X"
QUOTED_PATTERN = r'(?s)^".*"\z'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(text) -> Column:
    """True when the text is an optional minus followed by ASCII digits."""
    return _col(text).rlike(INTEGER_PATTERN)


def strict_int(text, bits: int = 32) -> Column:
    """Integer value of the text, or null unless it is well formed and in range."""
    target = {32: "int", 64: "bigint"}[bits]
    t = _col(text)
    return F.when(is_integer_text(t), t.try_cast(target))


def strict_timestamp(text) -> Column:
    """UTC instant of ``YYYY-MM-DD HH:MM:SS[.ffffff]`` text, or null.

    The pattern check rejects padding and other layouts; the parse rejects
    impossible calendar times such as 30 February or hour 24.  A ``Z`` suffix
    makes the result independent of the session time zone.
    """
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit(TIMESTAMP_FORMAT))
    return F.when(t.rlike(TIMESTAMP_PATTERN), parsed)


def unquote(text) -> Column:
    """Remove the double quotes around a field that is wholly quoted."""
    t = _col(text)
    return F.when(t.rlike(QUOTED_PATTERN), t.substr(F.lit(2), F.length(t) - F.lit(2))).otherwise(t)


def strip_trailing_cr(text) -> Column:
    """Drop one carriage return at the end of a line."""
    return F.regexp_replace(_col(text), r"\r\z", "")


def strip_line_end(text) -> Column:
    """Drop one trailing CR LF, LF or CR."""
    return F.regexp_replace(_col(text), r"(\r\n|\n|\r)\z", "")


def csv_field(fields, position: int) -> Column:
    """Field ``position`` (0-based) of a split line: unquoted, empty as null, missing as null."""
    raw = unquote(F.get(_col(fields), position))
    return F.when(raw != F.lit(""), raw)
