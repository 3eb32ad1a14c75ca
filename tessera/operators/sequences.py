"""Per-key ordered sequences (previous row, running sums) that survive hot keys.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to one task. When
one user, cell or aircraft holds a large share of all rows, that task carries the whole
job. ``ordered_steps`` therefore cuts every key into fixed slices of time:

1. The window runs per (key, slice), so a task holds one key's rows of one slice only.
2. One summary row per slice (its first and last row, its sums) stitches the slices: the
   first row of a slice takes the previous slice's last row as its predecessor, and running
   sums get the totals of the earlier slices added. A key has no more summary rows than the
   time range has slices.
3. Summaries are joined back on (key, slice), by which the rows are already partitioned.

The result equals the plain window exactly; the tests compare both.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

Term = Callable[[Mapping[str, Column], Mapping[str, Column]], Column]

_SLICE = "_slice"
_LROW = "_lrow"

#: Seconds in a slice of time; a date column has a slice for each day.
SLICE_SECONDS = 3600


def _slice_number(df: DataFrame, time_col: str, slice_s: int) -> Column:
    """The slice of a row's time; rows without a time come first, as in the order."""
    if isinstance(df.schema[time_col].dataType, T.DateType):
        number = F.unix_date(time_col).cast("long")
    else:
        number = F.floor(F.unix_micros(F.col(time_col).cast("timestamp")) / F.lit(slice_s * 1_000_000))
    return F.coalesce(number, F.lit(-(1 << 62)))


def ordered_steps(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    terms: Mapping[str, Term] | None = None,
    slice_s: int = SLICE_SECONDS,
    descending: Sequence[str] = (),
) -> DataFrame:
    """Walk each key's rows in ``order`` (ascending, nulls first; reversed for the columns
    also named in ``descending``, which the first one can't be).

    The first ``order`` column is a timestamp or a date. Rows with a null key belong to no
    sequence and are left out. Adds:

    * ``seq``: 1-based position of the row within its key.
    * ``prev_<c>`` for each ``carry`` column: the value on the previous row (null on the first).
    * for each ``terms`` entry ``name -> f(prev, cur)``: ``name``, the term of this row, and
      ``cum_<name>``, its running sum up to and including the row (nulls count as 0).
      ``prev`` and ``cur`` map carry column names to the previous and current values.
    """
    terms = dict(terms or {})
    keys, order, carry = list(keys), list(order), list(carry)
    x = df.dropna(subset=keys).withColumn(_SLICE, _slice_number(df, order[0], slice_s))

    directed = [F.col(c).desc_nulls_last() if c in descending else F.col(c).asc_nulls_first() for c in order]
    w = Window.partitionBy(*keys, _SLICE).orderBy(*directed)
    x = x.withColumn(_LROW, F.row_number().over(w))
    for c in carry:
        x = x.withColumn(f"_lp_{c}", F.lag(c).over(w))
    cur = {c: F.col(c) for c in carry}
    lprev = {c: F.col(f"_lp_{c}") for c in carry}
    for name, fn in terms.items():
        x = x.withColumn(f"_lt_{name}", fn(lprev, cur))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name in terms:
        x = x.withColumn(f"_lc_{name}", F.coalesce(F.sum(f"_lt_{name}").over(running), F.lit(0)))

    carried = F.struct(*[F.col(c).alias(c) for c in carry]) if carry else F.struct(F.lit(0).alias("_"))
    aggs = [
        F.count(F.lit(1)).alias("_n"),
        F.max_by(carried, F.col(_LROW)).alias("_last"),
        F.min_by(carried, F.col(_LROW)).alias("_first"),
    ]
    for name in terms:
        aggs.append(F.coalesce(F.sum(f"_lt_{name}"), F.lit(0)).alias(f"_tot_{name}"))
        aggs.append(F.coalesce(F.max(F.when(F.col(_LROW) == 1, F.col(f"_lt_{name}"))), F.lit(0)).alias(f"_f_{name}"))
    summary = x.groupBy(*keys, _SLICE).agg(*aggs)
    wb = Window.partitionBy(*keys).orderBy(_SLICE)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_plast", F.lag("_last").over(wb))
    sprev = {c: F.col("_plast")[c] for c in carry}
    sfirst = {c: F.col("_first")[c] for c in carry}
    cols = [*keys, _SLICE, "_plast", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before")]
    for name, fn in terms.items():
        summary = summary.withColumn(f"_d_{name}", F.coalesce(fn(sprev, sfirst), F.lit(0)) - F.col(f"_f_{name}"))
        summary = summary.withColumn(f"_bt_{name}", F.col(f"_tot_{name}") + F.col(f"_d_{name}"))
        cols.append(F.col(f"_d_{name}"))
        cols.append(F.coalesce(F.sum(f"_bt_{name}").over(before), F.lit(0)).alias(f"_b_{name}"))
    summary = summary.select(*cols)

    out = x.join(summary, on=[*keys, _SLICE], how="left")
    out = out.withColumn("seq", (F.col(_LROW) + F.coalesce(F.col("_rows_before"), F.lit(0))).cast("bigint"))
    for c in carry:
        out = out.withColumn(
            f"prev_{c}", F.when(F.col(_LROW) == 1, F.col("_plast")[c]).otherwise(F.col(f"_lp_{c}"))
        )
    fprev = {c: F.col(f"prev_{c}") for c in carry}
    for name, fn in terms.items():
        out = out.withColumn(name, fn(fprev, cur)).withColumn(
            f"cum_{name}",
            F.col(f"_lc_{name}") + F.coalesce(F.col(f"_b_{name}"), F.lit(0)) + F.coalesce(F.col(f"_d_{name}"), F.lit(0)),
        )
    return _drop_work(out, carry, terms)


def step_totals(df: DataFrame, keys: Sequence[str], time: str, terms: Mapping[str, Term], slice_s: int = SLICE_SECONDS) -> DataFrame:
    """What ``ordered_steps`` adds up over each whole key, where no single row is needed.

    Gives ``rows``, the ``first`` and ``last`` time, and the sum of each of ``terms`` (nulls count as
    0), which may use the time only. ``time`` is never null; rows with a null key are left out. Only
    keys and times are shuffled, and after that a row for each slice.
    """
    x = df.dropna(subset=list(keys)).select(*keys, F.col(time).alias("_at"), _slice_number(df, time, slice_s).alias(_SLICE))
    x = x.withColumn("_before", F.lag("_at").over(Window.partitionBy(*keys, _SLICE).orderBy("_at")))

    def term(fn: Term, cur: str) -> Column:
        return F.coalesce(fn({time: F.col("_before")}, {time: F.col(cur)}), F.lit(0))

    inner = [F.sum(F.when(F.col("_before").isNotNull(), term(fn, "_at")).otherwise(0)).alias(name) for name, fn in terms.items()]
    slices = x.groupBy(*keys, _SLICE).agg(
        F.count(F.lit(1)).alias("rows"), F.min("_at").alias("first"), F.max("_at").alias("last"), *inner
    )
    slices = slices.withColumn("_before", F.lag("last").over(Window.partitionBy(*keys).orderBy(_SLICE)))
    return slices.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), F.min("first").alias("first"), F.max("last").alias("last"),
        *[F.sum(F.col(name) + term(fn, "first")).alias(name) for name, fn in terms.items()],
    )


def _drop_work(df: DataFrame, carry: Sequence[str], terms: Mapping[str, Term]) -> DataFrame:
    work = [c for c in df.columns if c.startswith("_lp_") or c.startswith("_lt_") or c.startswith("_lc_")]
    work += [c for c in df.columns if c.startswith("_d_") or c.startswith("_b_")]
    work += [c for c in (_SLICE, _LROW, "_plast", "_rows_before") if c in df.columns]
    return df.drop(*work)


def min_group_size(df: DataFrame, keys: Sequence[str], n: int = 2) -> DataFrame:
    """Keep rows whose key has at least ``n`` rows (a semi join on a partial aggregate, so a
    hot key never lands in one task)."""
    big = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= n).select(*keys)
    return df.join(big, on=list(keys), how="left_semi")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key in ``order``, as an aggregate (``min_by``) so it combines
    map-side instead of sorting a hot key in one task."""
    others = [c for c in df.columns if c not in keys]
    best = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def event_gaps(df: DataFrame, key: str, ts: str, tie_break: Sequence[str] = (), out: str = "gap_s", **split) -> DataFrame:
    """Whole seconds (truncated) since the key's previous row; null on its first row."""
    from tessera.functions.timestamps import whole_seconds_between

    steps = ordered_steps(
        df, [key], [ts, *tie_break], carry=[ts],
        terms={out: lambda prev, cur: whole_seconds_between(prev[ts], cur[ts])}, **split,
    )
    return steps.drop(f"prev_{ts}", f"cum_{out}", "seq")


def sessionize(df: DataFrame, key: str, ts: str, gap_s: int = 900, tie_break: Sequence[str] = (), out: str = "session", **split) -> DataFrame:
    """Number each key's sessions from 1; a row opens a session when it has no previous
    row or its truncated gap exceeds ``gap_s`` seconds."""
    from tessera.functions.timestamps import whole_seconds_between

    def opens(prev, cur):
        gap = whole_seconds_between(prev[ts], cur[ts])
        return F.when(prev[ts].isNull() | (gap > gap_s), F.lit(1)).otherwise(F.lit(0))

    steps = ordered_steps(df, [key], [ts, *tie_break], carry=[ts], terms={"_opens": opens}, **split)
    return steps.withColumn(out, F.col("cum__opens").cast("int")).drop(f"prev_{ts}", "_opens", "cum__opens", "seq")


def with_previous(df: DataFrame, key: str, order: Sequence[str], col: str, out: str, drop_first: bool = True, **split) -> DataFrame:
    """Add the previous row's ``col`` within the key; rows without one are dropped unless
    ``drop_first`` is false."""
    steps = ordered_steps(df.where(F.col(key).isNotNull()), [key], order, carry=[col], **split)
    steps = steps.withColumnRenamed(f"prev_{col}", out).drop("seq")
    return steps.where(F.col(out).isNotNull()) if drop_first else steps
