"""Filters, joins, aggregates and top-k used by the jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.flags import safe_ratio
from tessera.functions.timestamps import to_instant

CLOSED_CHOICES = ("both", "left", "none")

# Canvas phases: (region test, deadline). Each arm keeps a placement on or before its
# deadline inside its region: anywhere up to ten minutes after launch, then the x > 1000
# half up to ten minutes after the first expansion, then the y > 1000 half after the second.
DEFAULT_PHASES = (
    ("true", "2022-04-01 13:10:00"),
    ("x > 1000", "2022-04-02 16:35:00"),
    ("y > 1000", "2022-04-03 19:10:00"),
)


def check_window(start, end) -> tuple[dt.datetime, dt.datetime]:
    """Validate a window's bounds (UTC text or datetimes); ``end <= start`` is an error."""
    s, e = to_instant(start), to_instant(end)
    if e <= s:
        raise ValueError(f"window end {e} is not after start {s}")
    return s, e


def time_window(df: DataFrame, ts: str, start, end, closed: str = "left") -> DataFrame:
    """Keep rows with ``ts`` in the window. ``closed`` says which bounds belong to it:
    'both' [start, end], 'left' [start, end) or 'none' (start, end). Bounds are literals,
    so the filter reaches the Parquet scan."""
    if closed not in CLOSED_CHOICES:
        raise ValueError(f"closed must be one of {CLOSED_CHOICES}")
    s, e = check_window(start, end)
    c = F.col(ts)
    lo = c >= F.lit(s) if closed in ("both", "left") else c > F.lit(s)
    hi = c <= F.lit(e) if closed == "both" else c < F.lit(e)
    return df.where(lo & hi)


def exclude_flagged(df: DataFrame, flags: Iterable[str]) -> DataFrame:
    """Drop rows with any of the boolean ``flags`` set."""
    cond = F.lit(True)
    for f in flags:
        cond = cond & ~F.coalesce(F.col(f), F.lit(False))
    return df.where(cond)


def phase_filter(df: DataFrame, ts: str, phases=DEFAULT_PHASES) -> DataFrame:
    """Keep rows matching any (region, deadline) arm; deadlines are inclusive and there is
    no lower time bound."""
    cond = F.lit(False)
    for region, deadline in phases:
        cond = cond | (F.expr(region) & (F.col(ts) <= F.lit(to_instant(deadline))))
    return df.where(cond)


def above_median(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is strictly above the column's median (the mean of the two middle
    values when their number is even). The median is a scalar subquery, computed once."""
    med = df.agg(F.median(col))
    return df.where(F.col(col) > med.scalar())


def join_on(left: DataFrame, right: DataFrame, left_on: str, right_on: str, how: str = "inner") -> DataFrame:
    """Equi-join on differently named keys, keeping the left key only."""
    return left.join(right, left[left_on] == right[right_on], how).drop(right[right_on])


def label_colors(df: DataFrame, palette: DataFrame, col: str = "pixel_color") -> DataFrame:
    """Attach ``color_name`` by exact hex text. The palette is a fixed 32-row dimension, so
    it is broadcast; unknown colours get a null name."""
    names = palette.select(F.col("pixel_color").alias(col), "color_name").dropDuplicates([col])
    return df.join(F.broadcast(names), on=col, how="left")


def value_counts(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The most frequent non-null value of each column, independently, with its count.

    One row with ``<col>`` and ``<col>_count`` per column; ties go to the smallest value.
    All columns are counted in one pass: the rows are unpivoted to (column, value) pairs
    and counted with a partial aggregate, so only distinct values cross the shuffle and
    no global frequency map is built. An empty input gives nulls and 0.
    """
    types = {c: df.schema[c].dataType for c in cols}
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in cols])
    ).alias("_p")
    counted = (
        df.select(pairs)
        .select("_p.name", "_p.value")
        .where(F.col("value").isNotNull())
        .groupBy("name", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    best = counted.groupBy("name").agg(
        F.min_by("value", F.struct(-F.col("_n"), F.col("value"))).alias("value"), F.max("_n").alias("_n")
    )
    out = []
    for c in cols:
        out.append(F.max(F.when(F.col("name") == c, F.col("value"))).cast(types[c]).alias(c))
        out.append(F.coalesce(F.max(F.when(F.col("name") == c, F.col("_n"))), F.lit(0)).cast("bigint").alias(f"{c}_count"))
    return best.agg(*out)


def distinct_counts(df: DataFrame, keys: Sequence[str], col: str, name: str, count_null: bool = False) -> DataFrame:
    """Exact distinct values of ``col`` per key; with ``count_null`` a null counts as one
    more value (wrapping in a struct makes the null a value)."""
    target = F.struct(F.col(col)) if count_null else F.col(col)
    return df.groupBy(*keys).agg(F.count_distinct(target).alias(name))


def flag_counts(df: DataFrame, keys: Sequence[str | Column], condition: Column, total: str, hits: str) -> DataFrame:
    """Rows and rows matching ``condition`` per key (or globally with no keys)."""
    aggs = [F.count(F.lit(1)).alias(total), F.count_if(F.coalesce(condition, F.lit(False))).alias(hits)]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def first_seen(df: DataFrame, key: str, ts: str, name: str = "first_seen") -> DataFrame:
    return df.groupBy(key).agg(F.min(ts).alias(name))


def with_ratio(df: DataFrame, num: str, den: str, out: str) -> DataFrame:
    return df.withColumn(out, safe_ratio(num, den))


def top_k(df: DataFrame, by: str, tie_break: Sequence[str], k: int | None = None, rank_col: str | None = None) -> DataFrame:
    """Sort by ``by`` descending, then ``tie_break`` ascending, keeping ``k`` rows.

    With ``rank_col`` a 1..k position is added; the window then runs over at most k rows
    (Spark plans it as a per-partition top-k before one small global sort).
    """
    order = [F.col(by).desc(), *[F.col(c).asc() for c in tie_break]]
    if rank_col is None:
        out = df.orderBy(*order)
        return out.limit(k) if k is not None else out
    limited = df.orderBy(*order).limit(k) if k is not None else df
    ranked = limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *[c for c in df.columns])


def rank_desc(df: DataFrame, col: str, out: str) -> DataFrame:
    """1 + number of rows with a strictly greater ``col`` (ties share a rank). Meant for
    reduced tables such as per-airport results."""
    return df.withColumn(out, F.rank().over(Window.orderBy(F.col(col).desc())).cast("int"))
