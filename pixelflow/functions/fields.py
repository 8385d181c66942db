"""Cleaning of logged fields: the `-` marker, labels, epochs and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "-"
#: How characters that would split a line or a field are logged.
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r", "\0": "\\0"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_dash(c) -> Column:
    """NULL where the log wrote the missing marker `-`, else the value unchanged."""
    c = _col(c)
    return F.when(c != F.lit(MISSING), c)


def strip_label(c, label: str) -> Column:
    """Removes a leading field label such as `GID: `; `-` or empty text after it is NULL."""
    c = _col(c)
    v = F.when(c.startswith(label), F.substring(c, len(label) + 1, 1 << 30)).otherwise(c)
    return F.when((v != F.lit(MISSING)) & (v != F.lit("")), v)


def is_digits(c) -> Column:
    """True when the text is one or more ASCII digits."""
    return _col(c).rlike("^[0-9]+$")


def epoch_seconds(at_ms) -> Column:
    """Whole seconds of an epoch-millisecond time, floored."""
    return F.floor(_col(at_ms) / F.lit(1000)).cast("long")


def epoch_day(at_ms) -> Column:
    """UTC date of an epoch-millisecond time, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(at_ms) / F.lit(86_400_000)).cast("int"))


def hour_start(at_ms) -> Column:
    """Start of the UTC hour of an epoch-millisecond time, in epoch seconds."""
    return (F.floor(_col(at_ms) / F.lit(3_600_000)) * F.lit(3600)).cast("long")


def date_of_text(c, pattern: str = "yyyy-MM-dd", length: int = 10) -> Column:
    """The date written at the start of a text, with no zone shift; NULL if it is not one."""
    return F.try_to_date(F.substring(_col(c), 1, length), pattern)


def escape_field(c) -> Column:
    """Text as one field of a tab-separated line: tabs, line breaks, NUL and backslashes escaped."""
    out = F.replace(_col(c), F.lit("\\"), F.lit("\\\\"))
    for raw, escaped in ESCAPES.items():
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def unescape_field(c) -> Column:
    """The text that `escape_field` was given. Other escapes lie between escaped backslashes."""

    def plain(part: Column) -> Column:
        for raw, escaped in ESCAPES.items():
            part = F.replace(part, F.lit(escaped), F.lit(raw))
        return part

    return F.array_join(F.transform(F.split(_col(c), r"\\\\", -1), plain), "\\")
