"""A stored delay study that monthly deliveries keep up to date.

A store folder holds, for every delivery, its completed legs, the last leg of each aircraft in
that month, and the rates of the months that it changed. A log names the delivery that is valid
for each month. It is written last, so a delivery that fails changes nothing and can be
repeated; earlier deliveries stay on disk. One delivery may be applied at a time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.flight_sequences import TAIL_ORDER
from tessera.plans.flights import clean_legs
from tessera.session import use_utc
from tessera.sources.files import sink_parquet

#: What a leg needs for the study.
STUDIED = ["TAIL_NUM", *TAIL_ORDER]
RATES = "year int, month int, airport_id long, departures long, late_departures long, source_delays long"
LOG = "number int, delivery string, part string, month int"


def create_store(spark: SparkSession, store: str) -> None:
    """An empty study in a new folder; fails if there is one already."""
    spark.createDataFrame([], LOG).write.parquet(os.path.join(store, "log"))


class _Log:
    """The deliveries that are valid for each part and month; a few rows for each delivery."""

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.spark, self.store = spark, store
        rows = spark.read.schema(LOG).parquet(os.path.join(store, "log")).collect()
        self.number = max((r.number for r in rows), default=0)
        self.valid = {(r.part, r.month): r.delivery for r in sorted(rows, key=lambda r: r.number)}

    def months(self, part: str) -> list[int]:
        return [month for known, month in self.valid if known == part]

    def path(self, part: str, month: int) -> str:
        return os.path.join(self.store, part, self.valid[part, month])

    def read(self, part: str, months) -> DataFrame | None:
        paths = sorted({self.path(part, m) for m in months if (part, m) in self.valid})
        return self.spark.read.parquet(*paths) if paths else None

    def commit(self, delivery: str, changed: list[tuple[str, int]]) -> None:
        lines = [F.struct(F.lit(part).alias("part"), F.lit(month).alias("month")) for part, month in changed]
        rows = self.spark.range(1).select(
            F.lit(self.number + 1).alias("number"), F.lit(delivery).alias("delivery"), F.inline(F.array(*lines))
        )
        rows.coalesce(1).write.mode("append").parquet(os.path.join(self.store, "log"))


def _followers(before: DataFrame | None, now: DataFrame, later: DataFrame | None) -> list[int]:
    """The months in which aircraft fly next whose last arrival of the delivered month changed."""
    if later is None:
        return []
    late = now.select("TAIL_NUM", F.col("ARR_DEL_15").alias("now"))
    if before is None:
        changed = late
    else:
        old = before.select("TAIL_NUM", F.col("ARR_DEL_15").alias("before"))
        changed = late.join(old, "TAIL_NUM", "full").where(~F.col("now").eqNullSafe(F.col("before")))
    following = later.groupBy("TAIL_NUM").agg(F.min("month").alias("month"))
    return [r.month for r in following.join(changed, "TAIL_NUM", "left_semi").select("month").distinct().collect()]


def deliver_month(spark: SparkSession, raw: DataFrame, store: str, year: int, month: int) -> list[int]:
    """Replace a month of the study by the extract ``raw``; returns the months computed anew.

    Those (as ``year * 100 + month``) are the delivered one and each later one in which an
    aircraft's first leg follows a leg of the delivered month whose lateness changed. Other
    months keep their stored rates, and their legs aren't read. An extract with rows of another
    month fails; one without completed legs empties its month. A repeated delivery leaves the
    same result.
    """
    use_utc(spark)
    log, delivery, key = _Log(spark, store), uuid.uuid4().hex, year * 100 + month
    own = (F.col("YEAR") == year) & (F.col("MONTH") == month)
    checked = raw.where(F.assert_true(F.coalesce(own, F.lit(False)), f"The extract has rows outside {year}-{month}").isNull())
    delivered = sink_parquet(clean_legs(checked), os.path.join(store, "legs", delivery))

    flown = spark.read.parquet(delivered).select(*STUDIED).where(F.col("TAIL_NUM").isNotNull())
    last = flown.groupBy("TAIL_NUM").agg(F.max_by(F.struct(*STUDIED[1:]), F.struct(*TAIL_ORDER)).alias("last"))
    last = last.select("TAIL_NUM", F.lit(key).alias("month"), "last.*")
    ends = spark.read.parquet(sink_parquet(last, os.path.join(store, "ends", delivery)))

    before = log.read("ends", [key])
    changed = sorted({key, *_followers(before, ends, log.read("ends", [m for m in log.months("ends") if m > key]))})
    log.valid |= {("legs", key): delivery, ("ends", key): delivery}
    # The leg before a month's first one is the aircraft's last leg of some earlier month.
    earlier = log.read("ends", [m for m in log.months("ends") if m not in changed and m < changed[-1]])
    rates = _rates(log.read("legs", changed).select(*STUDIED), earlier)
    sink_parquet(rates.withColumn("delivery", F.lit(delivery)), os.path.join(store, "rates", delivery))
    log.commit(delivery, [("legs", key), ("ends", key), *(("rates", m) for m in changed)])
    return changed


def _rates(legs: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Departures, late ones and delays that began there, by month and origin of ``legs``.

    An aircraft flies some hundred legs a month, so its window stays small. Legs without a tail
    number follow none; they are spread by what else they hold.
    """
    sequence = legs.withColumn("counts", F.lit(True))
    if earlier is not None:
        sequence = sequence.unionByName(earlier.select(*STUDIED, F.lit(False).alias("counts")))
    known = F.col("TAIL_NUM").isNotNull()
    aircraft = Window.partitionBy("TAIL_NUM", F.when(~known, F.hash(*TAIL_ORDER)))
    order = aircraft.orderBy(*(F.col(c).asc_nulls_first() for c in TAIL_ORDER))
    place = [F.year("FL_DATE").alias("year"), F.month("FL_DATE").alias("month"), F.col("ORIGIN_AIRPORT_ID").alias("airport_id")]
    on_time_before = known & ~F.lag("ARR_DEL_15").over(order)
    return sequence.withColumn("on_time_before", on_time_before).where("counts").groupBy(*place).agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_if("DEP_DEL_15").alias("late_departures"),
        F.count_if(F.col("DEP_DEL_15") & F.col("on_time_before")).alias("source_delays"),
    )


def stored_rates(spark: SparkSession, store: str) -> DataFrame:
    """(year, month, airport_id, departures, late_departures, source_delays) as they stand.

    A source delay is a late departure whose aircraft had arrived on time on its leg before,
    in whichever month that was.
    """
    log = _Log(spark, store)
    months = log.months("rates")
    if not months:
        return spark.createDataFrame([], RATES)
    valid = spark.createDataFrame(
        [(m // 100, m % 100, log.valid["rates", m]) for m in months], "year int, month int, delivery string"
    )
    return log.read("rates", months).join(valid, ["year", "month", "delivery"]).drop("delivery")
