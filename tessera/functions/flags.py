"""Boolean flags and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_one(col: Column | str) -> Column:
    """1 becomes true; anything else, null included, false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c == 1, F.lit(False))


def flag_over(col: Column | str, threshold: float = 15) -> Column:
    """True when strictly above ``threshold``; null gives false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c > threshold, F.lit(False))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, null when den is 0 or null (ANSI division would raise)."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))
