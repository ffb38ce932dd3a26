"""Strict timestamp parsing and whole-day differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw extracts carry timestamps as 'yyyy-MM-dd HH:mm:ss' text with no zone.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

SECONDS_PER_DAY = 86400


def parse_timestamp(col: str | Column) -> Column:
    """Text in exactly 'yyyy-MM-dd HH:mm:ss' as TIMESTAMP_NTZ; anything else NULL.

    The shape test rejects other layouts that a cast would accept; ``try_cast``
    then rejects impossible values such as '0000-00-00 00:00:00'.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def floor_days_between(start: str | Column, end: str | Column) -> Column:
    """floor((end - start) / 1 day): 12 hours late is 0, 12 hours early is -1."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    seconds = F.timestamp_diff("SECOND", s, e)
    return F.floor(seconds / F.lit(SECONDS_PER_DAY))
