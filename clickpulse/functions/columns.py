"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Times are epoch milliseconds; calendar values are derived
arithmetically in UTC so that results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(ms: str | Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP_NTZ holding the UTC wall-clock time."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_day(ms: str | Column = "ts") -> Column:
    """The UTC calendar date of an epoch-ms value as ``yyyyMMdd`` text."""
    days = F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyyMMdd")


def utc_text(ms: str | Column) -> Column:
    """Epoch milliseconds as UTC text ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(utc_wall_clock(ms), "yyyy-MM-dd HH:mm:ss")


def window_floor(ms: str | Column, size_ms: int) -> Column:
    """Start of the epoch-aligned window ``[k*size, (k+1)*size)`` holding ``ms``."""
    c = _col(ms)
    return c - F.pmod(c, F.lit(size_ms).cast("bigint"))


def is_valid_record() -> Column:
    """A record usable by the analytics: it has a time, a device and is a launch or a page."""
    return (
        F.col("ts").isNotNull()
        & F.col("common").isNotNull()
        & F.col("common.mid").isNotNull()
        & (F.col("start").isNotNull() | F.col("page").isNotNull())
    )


def is_page_record() -> Column:
    """A page view: no launch block and a page block."""
    return F.col("start").isNull() & F.col("page").isNotNull()


def is_entry_page() -> Column:
    """A page view that begins a session: no previous page, or an empty one."""
    return is_page_record() & (F.coalesce(F.col("page.last_page_id"), F.lit("")) == F.lit(""))


def space_words(text: str | Column) -> Column:
    """Words separated by single U+0020 spaces, with empty pieces dropped.

    Tabs and line breaks stay inside words; case and Unicode form are kept.
    """
    pieces = F.split(_col(text), " ")
    return F.filter(pieces, lambda w: w != F.lit(""))
