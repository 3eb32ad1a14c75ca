"""Text columns of the placement export: user keys and cell coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = r"\A[+-]?\d+\z"


def user_key(col: Column | str, method: str = "xxhash64") -> Column:
    """A 64-bit key for a text id; null stays null (Spark's xxhash64 maps null to 42).

    ``md5`` reads the first 15 hex digits of the MD5 digest as a long, which other engines
    can reproduce exactly.
    """
    c = F.col(col) if isinstance(col, str) else col
    if method == "xxhash64":
        key = F.xxhash64(c)
    elif method == "md5":
        key = F.conv(F.substring(F.md5(c), 1, 15), 16, 10).cast("bigint")
    else:
        raise ValueError(f"unknown key method {method!r}")
    return F.when(c.isNotNull(), key)


def user_digest(col: Column | str) -> Column:
    """Two 64-bit hashes that tell users apart, in a third of the room of a text id; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.struct(*[F.xxhash64(F.lit(k), c).alias(f"h{k}") for k in (1, 2)]))


def coordinate_part(col: Column | str, index: int) -> Column:
    """The ``index``-th comma-separated integer of an 'x,y' text, or null if it is not one."""
    c = F.col(col) if isinstance(col, str) else col
    part = F.get(F.split(c, ","), index)
    return F.when(part.rlike(_INT), part.try_cast("int"))


def coordinate_parts_ok(col: Column | str) -> Column:
    """True when the first two comma-separated parts are both integers."""
    return coordinate_part(col, 0).isNotNull() & coordinate_part(col, 1).isNotNull()
