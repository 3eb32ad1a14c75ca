"""Exact nearest-rank quantiles that always return observed values."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nearest_quantiles(
    df: DataFrame,
    col: str,
    probs: Sequence[float],
    prob_col: str = "prob",
    value_col: str | None = None,
    buckets: int = 64,
) -> DataFrame:
    """For each prob p: the sorted value at zero-based index round((n - 1) * p), halves
    rounded up, over the non-null values of ``col`` (repeats count). With no values every
    prob gets null.

    The values are reduced to a histogram (value, count) with a partial aggregate. The
    histogram is cut into ``buckets`` value ranges at approximate quantiles of its distinct
    values; per-range totals give each range's starting rank, which locates the range that
    holds each wanted index. Only those few ranges are then ordered, each in its own task,
    so no task ever sorts the whole histogram. The index is computed in decimal
    arithmetic, so 0.5 * 3 = 1.5 rounds to 2 exactly.
    """
    value_col = value_col or col
    spark: SparkSession = df.sparkSession
    probs_df = spark.createDataFrame(
        [(float(p), Decimal(str(p))) for p in probs],
        T.StructType([T.StructField(prob_col, T.DoubleType()), T.StructField("_p", T.DecimalType(20, 10))]),
    )
    hist = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = hist.agg(F.percentile_approx(col, cuts, 10_000)).scalar()
    ranged = hist.withColumn("_bounds", bounds).withColumn(
        "_k", F.coalesce(F.size(F.filter("_bounds", lambda b: b < F.col(col))), F.lit(0))
    ).drop("_bounds")
    # One row per value range: a small table, ordered in one window.
    ranges = ranged.groupBy("_k").agg(F.sum("_c").alias("_t"))
    ranges = ranges.withColumn(
        "_off", F.coalesce(F.sum("_t").over(Window.orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    n = hist.agg(F.sum("_c")).scalar()
    targets = probs_df.withColumn("_n", n).withColumn(
        "_idx",
        F.when(
            F.col("_n") > 0,
            F.floor((F.col("_n") - 1).cast(T.DecimalType(38, 10)) * F.col("_p") + F.lit(Decimal("0.5"))),
        ).cast("bigint"),
    )
    located = targets.join(
        ranges, (F.col("_idx") >= F.col("_off")) & (F.col("_idx") < F.col("_off") + F.col("_t"))
    ).select(prob_col, "_k", (F.col("_idx") - F.col("_off")).alias("_local"))
    wanted = ranged.join(located.select("_k").distinct(), on="_k", how="left_semi")
    local = Window.partitionBy("_k").orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = wanted.withColumn("_cum", F.sum("_c").over(local))
    hits = (
        located.join(cum, on="_k")
        .where(F.col("_cum") > F.col("_local"))
        .groupBy(prob_col)
        .agg(F.min(col).alias(value_col))
    )
    return probs_df.select(prob_col).join(hits, on=prob_col, how="left").select(prob_col, value_col).orderBy(prob_col)
