"""Table-level cleaning steps: each takes a DataFrame and returns it with columns kept,
parsed or derived. All are projections of native expressions, so they fuse into the scan
stage and never shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.clock import clock_minutes
from tessera.functions.colors import hex_channel
from tessera.functions.flags import flag_over as _flag_over
from tessera.functions.flags import is_one
from tessera.functions.text import coordinate_part, user_key
from tessera.functions.timestamps import parse_utc_export


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Iterable[str] = ()) -> DataFrame:
    """Keep the named columns (in that order), then drop others by name."""
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop)


def parse_timestamps(df: DataFrame, col: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """Parse export-format UTC text into a timestamp. Unparseable text gives null, or
    fails the job when ``strict``."""
    parsed = parse_utc_export(col)
    if strict:
        parsed = F.when(F.col(col).isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit("bad timestamp: "), F.col(col)))).otherwise(parsed)
    return df.withColumn(out or col, parsed)


def hash_ids(df: DataFrame, col: str, out: str | None = None, method: str = "xxhash64") -> DataFrame:
    """Replace a text id with a 64-bit key (null stays null)."""
    return df.withColumn(out or col, user_key(col, method))


def split_coordinates(df: DataFrame, col: str = "coordinate", strict: bool = True) -> DataFrame:
    """Add integer ``x`` and ``y`` from 'x,y' text; later parts are ignored. A text whose
    first two parts are not integers fails the job, or gives nulls when not ``strict``."""
    x, y = coordinate_part(col, 0), coordinate_part(col, 1)
    if strict:
        bad = F.col(col).isNotNull() & (x.isNull() | y.isNull())
        fail = F.raise_error(F.concat(F.lit("bad coordinate: "), F.col(col)))
        x = F.when(bad, fail).otherwise(x)
    return df.withColumn("x", x.cast("int")).withColumn("y", y)


def assemble_date(df: DataFrame, year: str, month: str, day: str, out: str) -> DataFrame:
    """A date from three integer columns; an impossible date fails the job."""
    built = F.make_date(F.col(year), F.col(month), F.col(day))
    present = F.col(year).isNotNull() & F.col(month).isNotNull() & F.col(day).isNotNull()
    return df.withColumn(out, F.when(present & built.isNull(), F.raise_error(F.lit("impossible calendar date"))).otherwise(built))


def parse_hhmm(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Local hhmm clock texts to minutes after midnight (null when invalid)."""
    for c in cols:
        df = df.withColumn(c, clock_minutes(c))
    return df


def to_flags(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """1 becomes true; anything else, null included, false."""
    for c in cols:
        df = df.withColumn(c, is_one(c))
    return df


def flag_over(df: DataFrame, col: str, out: str, threshold: float = 15) -> DataFrame:
    """True when strictly above ``threshold``; null gives false."""
    return df.withColumn(out, _flag_over(col, threshold))


def decode_colors(df: DataFrame, col: str = "pixel_color") -> DataFrame:
    """Add ``r``, ``g`` and ``b`` in 0-1 from '#RRGGBB' text."""
    return df.withColumn("r", hex_channel(col, 0)).withColumn("g", hex_channel(col, 1)).withColumn("b", hex_channel(col, 2))
