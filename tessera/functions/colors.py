"""Colour texts '#RRGGBB'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hex_channel(col: Column | str, channel: int) -> Column:
    """Channel 0, 1 or 2 of '#RRGGBB' (either case) as a fraction 0-1."""
    c = F.col(col) if isinstance(col, str) else col
    pair = F.substring(c, 2 + 2 * channel, 2)
    return F.when(pair.rlike("^[0-9A-Fa-f]{2}$"), F.conv(pair, 16, 10).cast("int") / F.lit(255.0))
