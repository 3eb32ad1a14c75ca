"""Flight legs: cleaning the monthly extract and airport delay rates.

"Completed legs" are the rows whose CANCELLED and DIVERTED are not 1. Cleaning keeps 41
columns by name, folds YEAR/MONTH/DAY_OF_MONTH into FL_DATE, turns the local hhmm clock
texts DEP_TIME and ARR_TIME into minutes after midnight, and flags departures and arrivals
more than 15 minutes late. The airport rates keep the "busier half": airports whose count
is strictly above the median of all airports' counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.clock import clock_minutes
from tessera.functions.flags import safe_ratio
from tessera.operators.cleaning import assemble_date, flag_over, parse_hhmm, project, to_flags
from tessera.operators.quantiles import nearest_quantiles
from tessera.operators.relational import above_median, exclude_flagged, flag_counts, with_ratio
from tessera.schemas import FLIGHT_CLEAN_COLUMNS, FLIGHT_KEPT_COLUMNS, FLIGHT_RAW, FLIGHT_RAW_NAMES
from tessera.session import shared_dir, use_utc
from tessera.sources.files import scan_csv, sink_parquet
from tessera.sources.tables import table

LATE_MINUTES = 15


def read_raw_legs(spark: SparkSession, folder: str, name: str = "flight_legs") -> DataFrame:
    """The raw extract with its declared column types, columns taken by name.

    Columns that the extract lacks are left out; a job that needs one of them fails.
    """
    raw = table(spark, folder, name)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FLIGHT_RAW.fields if f.name in raw.columns])


def read_legs_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw extract from headed CSV files of one layout, in any column order.

    Columns are taken by name; those unknown to the extract are ignored.
    """
    types = {f.name: f.dataType for f in FLIGHT_RAW.fields}
    header = scan_csv(spark, path).columns
    schema = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header])
    return scan_csv(spark, path, schema, [c for c in types if c in header])


def clean_legs(raw: DataFrame, late_min: float = LATE_MINUTES) -> DataFrame:
    """Completed legs with the cleaned 41 columns; a map-only projection and filter."""
    completed = exclude_flagged(to_flags(raw, ["CANCELLED", "DIVERTED"]), ["CANCELLED", "DIVERTED"])
    cleaned = parse_hhmm(completed, ["DEP_TIME", "ARR_TIME"])
    cleaned = assemble_date(cleaned, "YEAR", "MONTH", "DAY_OF_MONTH", "FL_DATE")
    cleaned = flag_over(cleaned, "DEP_DELAY", "DEP_DEL_15", late_min)
    cleaned = flag_over(cleaned, "ARR_DELAY", "ARR_DEL_15", late_min)
    return project(cleaned, FLIGHT_CLEAN_COLUMNS)


def legs(spark: SparkSession, folder: str) -> DataFrame:
    """Completed, cleaned legs of ``<folder>/flight_legs.parquet``."""
    use_utc(spark)
    return clean_legs(read_raw_legs(spark, folder))


def ingest(raw: DataFrame, output: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write the cleaned legs as Parquet (no shuffle) and return the written table."""
    sink_parquet(clean_legs(raw), output, partition_by)
    return raw.sparkSession.read.parquet(output).select(*FLIGHT_CLEAN_COLUMNS)


def ingest_flights(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Clean the concatenated extract into the completed-legs table."""
    use_utc(spark)
    return ingest(read_raw_legs(spark, folder), output or shared_dir(spark, "legs"))


def departure_rates(l: DataFrame) -> DataFrame:
    origin = F.col("ORIGIN_AIRPORT_ID").alias("airport_id")
    per_airport = flag_counts(l, [origin], F.col("DEP_DEL_15"), "departures", "late_departures")
    return with_ratio(above_median(per_airport, "departures"), "late_departures", "departures", "dep_rate")


def arrival_rates(l: DataFrame) -> DataFrame:
    destination = F.col("DEST_AIRPORT_ID").alias("airport_id")
    per_airport = flag_counts(l, [destination], F.col("ARR_DEL_15"), "arrivals", "late_arrivals")
    return with_ratio(above_median(per_airport, "arrivals"), "late_arrivals", "arrivals", "arr_rate")


def departure_delay_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Late-departure rate per origin, busier half of origins, highest rate first."""
    return departure_rates(legs(spark, folder)).orderBy(F.col("dep_rate").desc(), "airport_id")


def arrival_delay_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Late-arrival rate per destination, busier half by arrivals (its own median)."""
    return arrival_rates(legs(spark, folder)).orderBy(F.col("arr_rate").desc(), "airport_id")


def delay_rate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Both rates for airports in both busier halves. Both sides hold one row per airport."""
    l = legs(spark, folder)
    return departure_rates(l).join(arrival_rates(l), on="airport_id").select(
        "airport_id", "departures", "late_departures", "dep_rate", "arrivals", "late_arrivals", "arr_rate"
    )


def delay_distribution(spark: SparkSession, folder: str, probs: Sequence[float] = (0.75, 0.9, 0.95)) -> DataFrame:
    """Nearest-rank percentiles of arrival delay over completed legs."""
    return nearest_quantiles(legs(spark, folder), "ARR_DELAY", probs, value_col="arr_delay")


def approx_arrival_delay_percentiles(
    spark: SparkSession, folder: str, probs: Sequence[float] = (0.5, 0.75, 0.9, 0.95, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Arrival-delay percentiles from Spark's mergeable quantile sketch in one pass."""
    l = legs(spark, folder).where(F.col("ARR_DELAY").isNotNull())
    est = l.agg(F.percentile_approx("ARR_DELAY", list(probs), accuracy).alias("_q"))
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    return est.select(F.posexplode(probs_col).alias("_i", "prob"), "_q").select(
        "prob", F.col("_q")[F.col("_i")].cast("double").alias("arr_delay")
    )


def longest_air_times(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Raw legs (diversions included) whose air time ranks in the top ``k``, ties kept.

    The k-th largest air time is found with a top-k (a per-partition limit, then one small
    sort); the rows at or above it are the answer, and their ranks come from the at most k
    distinct values involved.
    """
    raw = read_raw_legs(spark, folder).where(F.col("AIR_TIME").isNotNull())
    cut = raw.select("AIR_TIME").orderBy(F.col("AIR_TIME").desc()).limit(k).agg(F.min("AIR_TIME")).scalar()
    top = raw.where(F.col("AIR_TIME") >= cut)
    values = top.groupBy("AIR_TIME").agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window

    ranked = values.withColumn(
        "rank",
        (F.coalesce(F.sum("_n").over(Window.orderBy(F.col("AIR_TIME").desc()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1).cast("int"),
    ).select("AIR_TIME", "rank")
    return top.join(F.broadcast(ranked), on="AIR_TIME").select(
        "rank", "YEAR", "MONTH", "DAY_OF_MONTH", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "TAIL_NUM",
        "ORIGIN", "DEST", "CRS_ELAPSED_TIME", "AIR_TIME", "DIVERTED",
    )


def monthly_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Completed legs and late-departure and late-arrival rates per month."""
    l = legs(spark, folder)
    out = l.groupBy(F.year("FL_DATE").alias("year"), F.month("FL_DATE").alias("month")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if("DEP_DEL_15").alias("late_departures"),
        F.count_if("ARR_DEL_15").alias("late_arrivals"),
    )
    return out.withColumn("dep_rate", safe_ratio("late_departures", "legs")).withColumn(
        "arr_rate", safe_ratio("late_arrivals", "legs")
    )


def carrier_delay_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per operating carrier: legs, late rates and mean arrival delay."""
    l = legs(spark, folder)
    out = l.groupBy(F.col("OP_UNIQUE_CARRIER").alias("carrier")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if("DEP_DEL_15").alias("late_departures"),
        F.count_if("ARR_DEL_15").alias("late_arrivals"),
        F.avg("ARR_DELAY").alias("mean_arr_delay"),
    )
    return out.select(
        "carrier", "legs", "late_departures", "late_arrivals",
        safe_ratio("late_departures", "legs").alias("dep_rate"),
        safe_ratio("late_arrivals", "legs").alias("arr_rate"),
        "mean_arr_delay",
    )


def route_delay_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per directed route: legs, late-arrival rate, mean arrival delay and distance."""
    l = legs(spark, folder)
    out = l.groupBy(F.col("ORIGIN_AIRPORT_ID").alias("origin_id"), F.col("DEST_AIRPORT_ID").alias("dest_id")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if("ARR_DEL_15").alias("late_arrivals"),
        F.avg("ARR_DELAY").alias("mean_arr_delay"),
        F.avg("DISTANCE").alias("mean_distance"),
    )
    return out.select(
        "origin_id", "dest_id", "legs", "late_arrivals", safe_ratio("late_arrivals", "legs").alias("arr_rate"),
        "mean_arr_delay", "mean_distance",
    )


def delay_cause_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin: legs, legs with any cause reported, and minutes by cause."""
    l = legs(spark, folder)
    causes = ["CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY"]
    names = ["carrier_min", "weather_min", "nas_min", "security_min", "late_aircraft_min"]
    any_cause = F.lit(False)
    for c in causes:
        any_cause = any_cause | F.col(c).isNotNull()
    return l.groupBy(F.col("ORIGIN_AIRPORT_ID").alias("airport_id")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(any_cause).alias("caused_legs"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(n) for c, n in zip(causes, names)],
    )


def cancellation_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin and month of the raw extract: scheduled, cancelled and diverted legs."""
    raw = read_raw_legs(spark, folder)
    out = raw.groupBy(F.col("ORIGIN_AIRPORT_ID").alias("airport_id"), F.col("YEAR").alias("year"), F.col("MONTH").alias("month")).agg(
        F.count(F.lit(1)).alias("scheduled"),
        F.count_if(F.col("CANCELLED") == 1).alias("cancelled"),
        F.count_if(F.col("DIVERTED") == 1).alias("diverted"),
        F.count_if((F.col("CANCELLED") == 1) & (F.col("CANCELLATION_CODE") == "B")).alias("weather_cancelled"),
    )
    return out.withColumn("cancel_rate", safe_ratio("cancelled", "scheduled")).withColumn(
        "divert_rate", safe_ratio("diverted", "scheduled")
    )


def aircraft_daily_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Each aircraft's day: legs, late departures, first departure, last arrival, airports."""
    l = legs(spark, folder).where(F.col("TAIL_NUM").isNotNull())
    return l.groupBy(F.col("TAIL_NUM").alias("tail_num"), F.col("FL_DATE").alias("fl_date")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if("DEP_DEL_15").alias("late_legs"),
        F.min("DEP_TIME").alias("first_dep"),
        F.max("ARR_TIME").alias("last_arr"),
        F.size(F.array_distinct(F.flatten(F.collect_set(F.array("ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID"))))).cast("bigint").alias("airports"),
    )


def airport_daily_delay_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin and day: departures, late departures, rate and mean departure delay."""
    l = legs(spark, folder)
    out = l.groupBy(F.col("ORIGIN_AIRPORT_ID").alias("airport_id"), F.col("FL_DATE").alias("fl_date")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_if("DEP_DEL_15").alias("late_departures"),
        F.avg("DEP_DELAY").alias("mean_dep_delay"),
    )
    return out.select(
        "airport_id", "fl_date", "departures", "late_departures",
        safe_ratio("late_departures", "departures").alias("dep_rate"), "mean_dep_delay",
    )


def hub_size_delay_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Airports in ten traffic groups (by departures) with each group's late rate.

    Per-airport totals are one row per airport, so the ordered window that numbers them
    runs on a small table.
    """
    from pyspark.sql import Window

    l = legs(spark, folder)
    per_airport = l.groupBy(F.col("ORIGIN_AIRPORT_ID").alias("airport_id")).agg(
        F.count(F.lit(1)).alias("departures"), F.count_if("DEP_DEL_15").alias("late_departures")
    )
    w = Window.orderBy("departures", "airport_id")
    numbered = per_airport.withColumn("_p", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
    decile = (F.floor(F.lit(10) * (F.col("_p") - 1) / F.col("_n")) + 1).cast("int")
    out = numbered.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("airports"),
        F.min("departures").alias("min_departures"),
        F.max("departures").alias("max_departures"),
        F.sum("departures").alias("departures"),
        F.sum("late_departures").alias("late_departures"),
    )
    return out.withColumn("dep_rate", safe_ratio("late_departures", "departures"))


def unmatched_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Airport ids used by legs but missing from the airport table, with their traffic."""
    raw = read_raw_legs(spark, folder)
    known = table(spark, folder, "airports").select(F.col("airport_id").alias("id")).distinct()
    ends = raw.select(
        F.explode(
            F.array(
                F.struct(F.col("ORIGIN_AIRPORT_ID").alias("id"), F.col("ORIGIN").alias("code"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("DEST_AIRPORT_ID").alias("id"), F.col("DEST").alias("code"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ).alias("e")
    ).select("e.*")
    per_id = ends.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min("code").alias("code"), F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals")
    )
    # The airport table is a fixed dimension (one row per airport), so it is broadcast.
    return per_id.join(F.broadcast(known), on="id", how="left_anti").select(
        F.col("id").alias("airport_id"), "code", "departures", "arrivals"
    )


def dedupe(raw: DataFrame) -> DataFrame:
    """Distinct rows over all columns (nulls equal)."""
    return raw.dropDuplicates()


def dedupe_flight_legs(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Remove exact repeated rows of the extract and write the result as a table."""
    out = output or shared_dir(spark, "legs_deduped")
    sink_parquet(dedupe(read_raw_legs(spark, folder)), out)
    return spark.read.parquet(out).select(*FLIGHT_RAW_NAMES)


def flights_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of data problems in the raw extract, one row per issue (always all six)."""
    from tessera.functions.clock import clock_is_unpadded, clock_is_valid
    from tessera.schemas import CLOCK_COLUMNS, DELAY_CAUSE_COLUMNS

    raw = read_raw_legs(spark, folder)
    known = table(spark, folder, "airports").select("airport_id").distinct()
    ko = known.select(F.col("airport_id").alias("_ko"))
    kd = known.select(F.col("airport_id").alias("_kd"))
    j = raw.join(F.broadcast(ko), raw["ORIGIN_AIRPORT_ID"] == F.col("_ko"), "left").join(
        F.broadcast(kd), raw["DEST_AIRPORT_ID"] == F.col("_kd"), "left"
    )
    bad_clock = F.lit(False)
    unpadded = F.lit(False)
    for c in CLOCK_COLUMNS:
        bad_clock = bad_clock | (F.col(c).isNotNull() & ~F.coalesce(clock_is_valid(c), F.lit(False)))
        unpadded = unpadded | F.coalesce(clock_is_unpadded(c), F.lit(False))
    cause_sum = sum((F.col(c) for c in DELAY_CAUSE_COLUMNS[1:]), F.col(DELAY_CAUSE_COLUMNS[0]))
    any_null = F.lit(False)
    for c in DELAY_CAUSE_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    mismatch = F.coalesce(F.col("ARR_DELAY") >= 15, F.lit(False)) & (any_null | (F.abs(cause_sum - F.col("ARR_DELAY")) > 1e-9))
    per_row = j.agg(
        F.count_if(F.col("TAIL_NUM").isNull()).alias("null_tail"),
        F.count_if(bad_clock).alias("bad_clock"),
        F.count_if(unpadded).alias("unpadded_clock"),
        F.count_if(
            (F.col("ORIGIN_AIRPORT_ID").isNotNull() & F.col("_ko").isNull()) | (F.col("DEST_AIRPORT_ID").isNotNull() & F.col("_kd").isNull())
            | F.col("ORIGIN_AIRPORT_ID").isNull() | F.col("DEST_AIRPORT_ID").isNull()
        ).alias("unknown_airport"),
        F.count_if(mismatch).alias("cause_mismatch"),
    )
    repeats = raw.groupBy(*FLIGHT_RAW_NAMES).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint")
    )
    issues = ["null_tail", "bad_clock", "unpadded_clock", "unknown_airport", "cause_mismatch", "repeated_row"]
    return per_row.withColumn("repeated_row", repeats.scalar()).unpivot([], issues, "issue", "rows").select("issue", F.col("rows").cast("bigint"))


def departure_hour_delay_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Late departures by scheduled local departure hour: completed legs, late departures,
    their rate and the mean departure delay, showing how delays build up over the day."""
    l = legs(spark, folder)
    hour = F.floor(clock_minutes("CRS_DEP_TIME") / 60).cast("int")
    out = l.where(hour.isNotNull()).groupBy(hour.alias("dep_hour")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if("DEP_DEL_15").alias("late_departures"),
        F.avg("DEP_DELAY").alias("mean_dep_delay"),
    )
    return out.select("dep_hour", "legs", "late_departures", safe_ratio("late_departures", "legs").alias("dep_rate"), "mean_dep_delay")

# Reference SQL (DuckDB) for the completed legs, over a view named flight_legs; the query
# constants below build on it with default parameters.
def _clock_sql(c: str) -> str:
    v = f"TRY_CAST({c} AS INTEGER)"
    return (
        f"CASE WHEN regexp_full_match({c}, '\\d{{1,4}}') AND {v} % 100 < 60 AND {v} <= 2400 "
        f"THEN CAST(({v} // 100) * 60 + {v} % 100 AS INTEGER) END"
    )


COMPLETED_LEGS_SQL = (
    "SELECT "
    + ", ".join(
        _clock_sql(c) + f" AS {c}" if c in ("DEP_TIME", "ARR_TIME")
        else f"coalesce({c} = 1, false) AS {c}" if c in ("CANCELLED", "DIVERTED")
        else c
        for c in FLIGHT_KEPT_COLUMNS
    )
    + ", make_date(YEAR, MONTH, DAY_OF_MONTH) AS FL_DATE, coalesce(DEP_DELAY > 15, false) AS DEP_DEL_15,"
    + " coalesce(ARR_DELAY > 15, false) AS ARR_DEL_15"
    + " FROM flight_legs WHERE NOT coalesce(CANCELLED = 1, false) AND NOT coalesce(DIVERTED = 1, false)"
)

_L = "WITH l AS (" + COMPLETED_LEGS_SQL + ")\n"

INGEST_FLIGHTS_SQL = _L + "SELECT * FROM l"

DEPARTURE_DELAY_RATES_SQL = _L + """
, a AS (SELECT ORIGIN_AIRPORT_ID AS airport_id, count(*) AS departures, count(*) FILTER (WHERE DEP_DEL_15) AS late_departures FROM l GROUP BY 1)
SELECT airport_id, CAST(departures AS BIGINT) AS departures, CAST(late_departures AS BIGINT) AS late_departures,
       late_departures / departures AS dep_rate
FROM a WHERE departures > (SELECT median(departures) FROM a)
"""

ARRIVAL_DELAY_RATES_SQL = _L + """
, a AS (SELECT DEST_AIRPORT_ID AS airport_id, count(*) AS arrivals, count(*) FILTER (WHERE ARR_DEL_15) AS late_arrivals FROM l GROUP BY 1)
SELECT airport_id, CAST(arrivals AS BIGINT) AS arrivals, CAST(late_arrivals AS BIGINT) AS late_arrivals,
       late_arrivals / arrivals AS arr_rate
FROM a WHERE arrivals > (SELECT median(arrivals) FROM a)
"""

DELAY_RATE_PAIRS_SQL = _L + """
, d AS (SELECT ORIGIN_AIRPORT_ID AS airport_id, count(*) AS departures, count(*) FILTER (WHERE DEP_DEL_15) AS late_departures FROM l GROUP BY 1)
, a AS (SELECT DEST_AIRPORT_ID AS airport_id, count(*) AS arrivals, count(*) FILTER (WHERE ARR_DEL_15) AS late_arrivals FROM l GROUP BY 1)
SELECT d.airport_id, CAST(departures AS BIGINT) AS departures, CAST(late_departures AS BIGINT) AS late_departures,
       late_departures / departures AS dep_rate, CAST(arrivals AS BIGINT) AS arrivals,
       CAST(late_arrivals AS BIGINT) AS late_arrivals, late_arrivals / arrivals AS arr_rate
FROM d JOIN a ON d.airport_id = a.airport_id
WHERE departures > (SELECT median(departures) FROM d) AND arrivals > (SELECT median(arrivals) FROM a)
"""

DELAY_DISTRIBUTION_SQL = _L + """
, s AS (SELECT list_sort(list(ARR_DELAY)) AS v, count(*) AS n FROM l WHERE ARR_DELAY IS NOT NULL)
SELECT p.prob, CASE WHEN n > 0 THEN v[CAST(floor((n - 1) * p.pd + 0.5) AS BIGINT) + 1] END AS arr_delay
FROM s, (VALUES (0.75::DOUBLE, 0.75::DECIMAL(10,4)), (0.9, 0.9::DECIMAL(10,4)), (0.95, 0.95::DECIMAL(10,4))) p(prob, pd)
"""

LONGEST_AIR_TIMES_SQL = """
SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY AIR_TIME DESC) AS INTEGER) AS rank, YEAR, MONTH, DAY_OF_MONTH, OP_UNIQUE_CARRIER,
         OP_CARRIER_FL_NUM, TAIL_NUM, ORIGIN, DEST, CRS_ELAPSED_TIME, AIR_TIME, DIVERTED
  FROM flight_legs WHERE AIR_TIME IS NOT NULL) WHERE rank <= 10
"""

MONTHLY_DELAY_TREND_SQL = _L + """
SELECT CAST(year(FL_DATE) AS INTEGER) AS year, CAST(month(FL_DATE) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS legs,
       CAST(count(*) FILTER (WHERE DEP_DEL_15) AS BIGINT) AS late_departures,
       CAST(count(*) FILTER (WHERE ARR_DEL_15) AS BIGINT) AS late_arrivals,
       count(*) FILTER (WHERE DEP_DEL_15) / count(*) AS dep_rate, count(*) FILTER (WHERE ARR_DEL_15) / count(*) AS arr_rate
FROM l GROUP BY 1, 2
"""

CARRIER_DELAY_RATES_SQL = _L + """
SELECT OP_UNIQUE_CARRIER AS carrier, CAST(count(*) AS BIGINT) AS legs,
       CAST(count(*) FILTER (WHERE DEP_DEL_15) AS BIGINT) AS late_departures,
       CAST(count(*) FILTER (WHERE ARR_DEL_15) AS BIGINT) AS late_arrivals,
       count(*) FILTER (WHERE DEP_DEL_15) / count(*) AS dep_rate, count(*) FILTER (WHERE ARR_DEL_15) / count(*) AS arr_rate,
       avg(ARR_DELAY) AS mean_arr_delay
FROM l GROUP BY 1
"""

ROUTE_DELAY_RATES_SQL = _L + """
SELECT ORIGIN_AIRPORT_ID AS origin_id, DEST_AIRPORT_ID AS dest_id, CAST(count(*) AS BIGINT) AS legs,
       CAST(count(*) FILTER (WHERE ARR_DEL_15) AS BIGINT) AS late_arrivals, count(*) FILTER (WHERE ARR_DEL_15) / count(*) AS arr_rate,
       avg(ARR_DELAY) AS mean_arr_delay, avg(DISTANCE) AS mean_distance
FROM l GROUP BY 1, 2
"""

DELAY_CAUSE_TOTALS_SQL = _L + """
SELECT ORIGIN_AIRPORT_ID AS airport_id, CAST(count(*) AS BIGINT) AS legs,
       CAST(count(*) FILTER (WHERE CARRIER_DELAY IS NOT NULL OR WEATHER_DELAY IS NOT NULL OR NAS_DELAY IS NOT NULL
                                OR SECURITY_DELAY IS NOT NULL OR LATE_AIRCRAFT_DELAY IS NOT NULL) AS BIGINT) AS caused_legs,
       coalesce(sum(CARRIER_DELAY), 0) AS carrier_min, coalesce(sum(WEATHER_DELAY), 0) AS weather_min,
       coalesce(sum(NAS_DELAY), 0) AS nas_min, coalesce(sum(SECURITY_DELAY), 0) AS security_min,
       coalesce(sum(LATE_AIRCRAFT_DELAY), 0) AS late_aircraft_min
FROM l GROUP BY 1
"""

CANCELLATION_RATES_SQL = """
SELECT ORIGIN_AIRPORT_ID AS airport_id, YEAR AS year, MONTH AS month, CAST(count(*) AS BIGINT) AS scheduled,
       CAST(count(*) FILTER (WHERE CANCELLED = 1) AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE DIVERTED = 1) AS BIGINT) AS diverted,
       CAST(count(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_CODE = 'B') AS BIGINT) AS weather_cancelled,
       count(*) FILTER (WHERE CANCELLED = 1) / count(*) AS cancel_rate, count(*) FILTER (WHERE DIVERTED = 1) / count(*) AS divert_rate
FROM flight_legs GROUP BY 1, 2, 3
"""

AIRCRAFT_DAILY_LEGS_SQL = _L + """
, e AS (SELECT TAIL_NUM, FL_DATE, ORIGIN_AIRPORT_ID AS a FROM l WHERE TAIL_NUM IS NOT NULL
        UNION ALL SELECT TAIL_NUM, FL_DATE, DEST_AIRPORT_ID FROM l WHERE TAIL_NUM IS NOT NULL)
, ap AS (SELECT TAIL_NUM, FL_DATE, count(DISTINCT a) AS airports FROM e GROUP BY 1, 2)
SELECT l.TAIL_NUM AS tail_num, l.FL_DATE AS fl_date, CAST(count(*) AS BIGINT) AS legs,
       CAST(count(*) FILTER (WHERE DEP_DEL_15) AS BIGINT) AS late_legs, min(DEP_TIME) AS first_dep, max(ARR_TIME) AS last_arr,
       CAST(any_value(ap.airports) AS BIGINT) AS airports
FROM l JOIN ap ON l.TAIL_NUM = ap.TAIL_NUM AND l.FL_DATE = ap.FL_DATE GROUP BY 1, 2
"""

AIRPORT_DAILY_DELAY_RATES_SQL = _L + """
SELECT ORIGIN_AIRPORT_ID AS airport_id, FL_DATE AS fl_date, CAST(count(*) AS BIGINT) AS departures,
       CAST(count(*) FILTER (WHERE DEP_DEL_15) AS BIGINT) AS late_departures,
       count(*) FILTER (WHERE DEP_DEL_15) / count(*) AS dep_rate, avg(DEP_DELAY) AS mean_dep_delay
FROM l GROUP BY 1, 2
"""

HUB_SIZE_DELAY_DECILES_SQL = _L + """
, a AS (SELECT ORIGIN_AIRPORT_ID AS airport_id, count(*) AS departures, count(*) FILTER (WHERE DEP_DEL_15) AS late_departures FROM l GROUP BY 1)
, p AS (SELECT *, row_number() OVER (ORDER BY departures, airport_id) AS pos, count(*) OVER () AS n FROM a)
SELECT CAST(floor(10 * (pos - 1) / n) + 1 AS INTEGER) AS decile, CAST(count(*) AS BIGINT) AS airports,
       CAST(min(departures) AS BIGINT) AS min_departures, CAST(max(departures) AS BIGINT) AS max_departures,
       CAST(sum(departures) AS BIGINT) AS departures, CAST(sum(late_departures) AS BIGINT) AS late_departures,
       sum(late_departures) / sum(departures) AS dep_rate
FROM p GROUP BY 1
"""

UNMATCHED_AIRPORTS_SQL = """
WITH e AS (SELECT ORIGIN_AIRPORT_ID AS id, ORIGIN AS code, 1 AS dep, 0 AS arr FROM flight_legs
           UNION ALL SELECT DEST_AIRPORT_ID, DEST, 0, 1 FROM flight_legs)
SELECT id AS airport_id, min(code) AS code, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
FROM e WHERE id NOT IN (SELECT airport_id FROM airports) GROUP BY 1
"""

DEDUPE_FLIGHT_LEGS_SQL = "SELECT DISTINCT * FROM flight_legs"

FLIGHTS_QUALITY_REPORT_SQL = r"""
WITH r AS (
  SELECT *,
    (CRS_DEP_TIME IS NOT NULL AND NOT coalesce(regexp_full_match(CRS_DEP_TIME, '\d{1,4}') AND TRY_CAST(CRS_DEP_TIME AS INT) % 100 < 60 AND TRY_CAST(CRS_DEP_TIME AS INT) <= 2400, false))
    OR (DEP_TIME IS NOT NULL AND NOT coalesce(regexp_full_match(DEP_TIME, '\d{1,4}') AND TRY_CAST(DEP_TIME AS INT) % 100 < 60 AND TRY_CAST(DEP_TIME AS INT) <= 2400, false))
    OR (CRS_ARR_TIME IS NOT NULL AND NOT coalesce(regexp_full_match(CRS_ARR_TIME, '\d{1,4}') AND TRY_CAST(CRS_ARR_TIME AS INT) % 100 < 60 AND TRY_CAST(CRS_ARR_TIME AS INT) <= 2400, false))
    OR (ARR_TIME IS NOT NULL AND NOT coalesce(regexp_full_match(ARR_TIME, '\d{1,4}') AND TRY_CAST(ARR_TIME AS INT) % 100 < 60 AND TRY_CAST(ARR_TIME AS INT) <= 2400, false)) AS bad_clock,
    coalesce(regexp_full_match(CRS_DEP_TIME, '\d{1,3}'), false) OR coalesce(regexp_full_match(DEP_TIME, '\d{1,3}'), false)
    OR coalesce(regexp_full_match(CRS_ARR_TIME, '\d{1,3}'), false) OR coalesce(regexp_full_match(ARR_TIME, '\d{1,3}'), false) AS unpadded,
    ORIGIN_AIRPORT_ID NOT IN (SELECT airport_id FROM airports) OR DEST_AIRPORT_ID NOT IN (SELECT airport_id FROM airports) AS unknown,
    coalesce(ARR_DELAY >= 15, false) AND (CARRIER_DELAY IS NULL OR WEATHER_DELAY IS NULL OR NAS_DELAY IS NULL OR SECURITY_DELAY IS NULL
      OR LATE_AIRCRAFT_DELAY IS NULL
      OR abs(CARRIER_DELAY + WEATHER_DELAY + NAS_DELAY + SECURITY_DELAY + LATE_AIRCRAFT_DELAY - ARR_DELAY) > 1e-9) AS mismatch
  FROM flight_legs),
g AS (SELECT count(*) AS n FROM flight_legs GROUP BY ALL_COLUMNS)
SELECT 'null_tail' AS issue, CAST(count(*) FILTER (WHERE TAIL_NUM IS NULL) AS BIGINT) AS rows FROM r
UNION ALL SELECT 'bad_clock', CAST(count(*) FILTER (WHERE bad_clock) AS BIGINT) FROM r
UNION ALL SELECT 'unpadded_clock', CAST(count(*) FILTER (WHERE unpadded) AS BIGINT) FROM r
UNION ALL SELECT 'unknown_airport', CAST(count(*) FILTER (WHERE unknown) AS BIGINT) FROM r
UNION ALL SELECT 'cause_mismatch', CAST(count(*) FILTER (WHERE mismatch) AS BIGINT) FROM r
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM g
""".replace("ALL_COLUMNS", ", ".join(FLIGHT_RAW_NAMES))

DEPARTURE_HOUR_DELAY_RATES_SQL = _L + """
, h AS (SELECT (TRY_CAST(CRS_DEP_TIME AS INTEGER) // 100) AS dep_hour, * FROM l
        WHERE regexp_full_match(CRS_DEP_TIME, '\\d{1,4}') AND TRY_CAST(CRS_DEP_TIME AS INTEGER) % 100 < 60
          AND TRY_CAST(CRS_DEP_TIME AS INTEGER) <= 2400)
SELECT CAST(dep_hour AS INTEGER) AS dep_hour, CAST(count(*) AS BIGINT) AS legs,
       CAST(count(*) FILTER (WHERE DEP_DEL_15) AS BIGINT) AS late_departures,
       count(*) FILTER (WHERE DEP_DEL_15) / count(*) AS dep_rate, avg(DEP_DELAY) AS mean_dep_delay
FROM h GROUP BY 1
"""
