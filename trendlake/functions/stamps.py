"""Extraction stamps and landed date columns.

Every landed row carries ``extraction_at``, the fetch's logical run time as an ISO 8601
string in local time with its offset and an optional fraction of up to six digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stamp_instant(c: str | Column = "extraction_at") -> Column:
    """The stamp as an instant (``timestamp``); the offset is honoured, not the session zone."""
    return _col(c).cast("timestamp")


def snapshot_date(c: str | Column = "extraction_at") -> Column:
    """The local calendar date written in the stamp's first ten characters."""
    return F.to_date(F.substring(_col(c), 1, 10))


def local_wall_time(c: str | Column = "extraction_at") -> Column:
    """The stamp's local wall-clock time, offset dropped, as ``timestamp_ntz``."""
    return F.regexp_replace(_col(c), r"([+-]\d{2}:\d{2}|Z)$", "").cast("timestamp_ntz")


def bar_date(c: str | Column = "date") -> Column:
    """Calendar date of a zone-less bar or series timestamp."""
    return _col(c).cast("date")


def month_start(c: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def epoch_millis_utc(c: str | Column) -> Column:
    """Milliseconds since 1970-01-01 UTC as the zone-less UTC wall time (negative allowed)."""
    return F.timestamp_add("MILLISECOND", _col(c).cast("long"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
