"""Local hhmm clock times of the flight extract."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clock_is_valid(col: Column | str) -> Column:
    """1-4 digits, minutes below 60 and value at most 2400 ('530' and '2400' are valid)."""
    c = F.col(col) if isinstance(col, str) else col
    v = c.try_cast("int")
    return c.rlike(r"\A\d{1,4}\z") & (v % 100 < 60) & (v <= 2400)


def clock_minutes(col: Column | str) -> Column:
    """Minutes after local midnight: '530' is 330, '2400' is 1440; invalid text is null."""
    c = F.col(col) if isinstance(col, str) else col
    v = c.try_cast("int")
    return F.when(clock_is_valid(c), (F.floor(v / 100) * 60 + v % 100).cast("int"))


def clock_is_unpadded(col: Column | str) -> Column:
    """A clock text written with fewer than four digits ('530' for 05:30)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"\A\d{1,3}\z")
