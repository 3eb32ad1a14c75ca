"""Timestamp parsing and whole-second arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export writes UTC times as 'YYYY-MM-DD HH:MM:SS' with an optional fraction of one to
# six digits, followed by ' UTC'. Anything else (ISO text, junk, null) does not parse.
UTC_EXPORT_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})? UTC\z"


def parse_utc_export(col: Column | str) -> Column:
    """Parse export text to a timestamp; null when the text is not in the export format.

    The pattern's zone field reads the literal 'UTC', so the instant does not depend on
    the session time zone; the pattern keeps other zone names and longer years out. Impossible dates
    (month 13, April 31), seven-digit fractions, ISO texts and stray spaces give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(UTC_EXPORT_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS] VV")))


def to_instant(value: str | dt.datetime) -> dt.datetime:
    """Turn a bound given as UTC text ('2022-04-03 15:00', '2022-04-03 15', ISO) or a
    datetime into an aware UTC datetime, so Spark literals never pick up a local zone."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value.astimezone(dt.timezone.utc)
    text = str(value).strip().replace("T", " ").removesuffix("Z").removesuffix(" UTC")
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d %H", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt).replace(tzinfo=dt.timezone.utc)
        except ValueError:
            continue
    raise ValueError(f"cannot read {value!r} as a UTC time")


def whole_seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero (900.9 s is 900).

    Integer microsecond arithmetic keeps the result exact.
    """
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return F.when(diff >= 0, F.floor(diff / 1_000_000)).otherwise(-F.floor(-diff / 1_000_000)).cast("bigint")


def hour_of(ts: Column | str) -> Column:
    """The UTC hour an instant falls in, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / 3600) * 3600)
