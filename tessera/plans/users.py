"""Per-user placement sequences: gaps, sessions, cadence and profiles.

Every job here walks each user's placements in time order (ties by colour, then
coordinate text) with ``ordered_steps``, or adds them up with ``step_totals``. Both split hot
accounts into time slices. Jobs with a row per user go by digests of the ids until the end.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.flags import safe_ratio
from tessera.functions.text import user_digest
from tessera.functions.timestamps import hour_of, whole_seconds_between
from tessera.operators.sequences import ordered_steps, step_totals
from tessera.plans.placements import VALID_PLACEMENTS_SQL, placements
from tessera.session import shared_dir

USER_ORDER = ["timestamp", "pixel_color", "coordinate"]
SESSION_GAP_S = 900


def _gap(prev, cur):
    return whole_seconds_between(prev["timestamp"], cur["timestamp"])


def _opens(gap_s: int):
    def term(prev, cur):
        gap = whole_seconds_between(prev["timestamp"], cur["timestamp"])
        return F.when(prev["timestamp"].isNull() | (gap > gap_s), F.lit(1)).otherwise(F.lit(0))

    return term


def _by_digest(p: DataFrame, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``reduce(p)``, which has a row per ``user_id``, with text ids replaced by digests until then."""
    if dict(p.dtypes)["user_id"] != "string":
        return reduce(p)
    names = p.select(user_digest("user_id").alias("_user"), F.col("user_id").alias("_name")).distinct()
    found = reduce(p.withColumn("user_id", user_digest("user_id")))
    return found.join(names, found["user_id"] == names["_user"], "left").select(
        *[F.col("_name").alias(c) if c == "user_id" else found[c] for c in found.columns]
    )


def with_gaps(p: DataFrame, **split) -> DataFrame:
    """Each placement with ``gap_s``: whole seconds since the user's previous placement
    (truncated; null on the user's first)."""
    steps = ordered_steps(p, ["user_id"], USER_ORDER, carry=["timestamp"], terms={"gap_s": _gap}, **split)
    return steps.drop("prev_timestamp", "cum_gap_s")


def with_sessions(p: DataFrame, gap_s: int = SESSION_GAP_S, by: Sequence[str] = (), **split) -> DataFrame:
    """Each placement with ``gap_s``, ``opens`` (1 when it starts a session: no previous
    placement, or a gap over ``gap_s``) and ``session`` (1, 2, ... per user, and per value of
    the columns in ``by``)."""
    steps = ordered_steps(
        p,
        [*by, "user_id"],
        USER_ORDER,
        carry=["timestamp"],
        terms={"gap_s": _gap, "opens": _opens(gap_s)},
        **split,
    )
    return steps.withColumn("session", F.col("cum_opens").cast("int")).drop("prev_timestamp", "cum_gap_s", "cum_opens")


def session_table(p: DataFrame, gap_s: int = SESSION_GAP_S, **split) -> DataFrame:
    """One row per (user_id, session): start, end, placements, active_s (gaps inside the
    session) and idle_before_s (the gap that opened it; null for a user's first session)."""
    rows = with_sessions(p, gap_s, **split)
    return rows.groupBy("user_id", "session").agg(
        F.min("timestamp").alias("start"),
        F.max("timestamp").alias("end"),
        F.count(F.lit(1)).alias("placements"),
        F.coalesce(F.sum(F.when(F.col("opens") == 0, F.col("gap_s"))), F.lit(0)).cast("bigint").alias("active_s"),
        F.max(F.when(F.col("opens") == 1, F.col("gap_s"))).cast("bigint").alias("idle_before_s"),
    )


def user_event_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid placement with the whole seconds since the same user's previous one."""
    p = placements(spark, folder)
    return with_gaps(p).select("user_id", "timestamp", "pixel_color", "x", "y", "gap_s")


def user_sessions(spark: SparkSession, folder: str, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Each user's whole history split into sessions at gaps over ``gap_s`` seconds."""
    return session_table(placements(spark, folder), gap_s).select(
        "user_id", "session", "start", "end", "placements", "active_s", "idle_before_s"
    )


def fast_cadence(p: DataFrame, min_pixels: int = 50, max_mean_gap_s: float = 305, **split) -> DataFrame:
    """Users with more than ``min_pixels`` placements whose mean gap (over the n - 1
    truncated gaps) is at most ``max_mean_gap_s``."""
    per_user = step_totals(p, ["user_id"], "timestamp", {"_gaps": _gap}, **split).withColumnRenamed("rows", "num_pixels")
    return (
        per_user.where(F.col("num_pixels") > min_pixels)
        .withColumn("mean_gap_s", safe_ratio("_gaps", F.col("num_pixels") - 1))
        .where(F.col("mean_gap_s") <= max_mean_gap_s)
        .select("user_id", "num_pixels", "mean_gap_s")
    )


def same_spot(p: DataFrame, min_pixels: int = 50, max_ratio: float = 0.05) -> DataFrame:
    """Users with more than ``min_pixels`` placements on few cells: distinct coordinate
    texts / placements strictly below ``max_ratio``."""
    per_user = p.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_pixels"), F.count_distinct("coordinate").alias("num_coords")
    )
    return (
        per_user.where(F.col("num_pixels") > min_pixels)
        .withColumn("ratio", safe_ratio("num_coords", "num_pixels"))
        .where(F.col("ratio") < max_ratio)
        .select("user_id", "num_pixels", "num_coords", "ratio")
    )


def fast_cadence_users(spark: SparkSession, folder: str, min_pixels: int = 50, max_mean_gap_s: float = 305) -> DataFrame:
    """Accounts placing at a scripted cadence over their whole history."""
    return _by_digest(placements(spark, folder), lambda p: fast_cadence(p, min_pixels, max_mean_gap_s))


def same_spot_users(spark: SparkSession, folder: str, min_pixels: int = 50, max_ratio: float = 0.05) -> DataFrame:
    """Accounts that keep placing on the same few cells."""
    return _by_digest(placements(spark, folder), lambda p: same_spot(p, min_pixels, max_ratio))


def _irregular(p: DataFrame) -> DataFrame:
    fast = fast_cadence(p).select("user_id", F.col("num_pixels").alias("_n1"), "mean_gap_s")
    spot = same_spot(p).select("user_id", F.col("num_pixels").alias("_n2"), "ratio")
    both = fast.join(spot, on="user_id", how="full_outer")
    return both.select(
        "user_id",
        F.coalesce("_n1", "_n2").alias("num_pixels"),
        F.col("_n1").isNotNull().alias("fast_cadence"),
        F.col("_n2").isNotNull().alias("same_spot"),
        "mean_gap_s",
        "ratio",
    )


def irregular(p: DataFrame) -> DataFrame:
    """Users caught by either irregularity rule, with which rules caught them."""
    return _by_digest(p, _irregular)


def irregular_users(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that place at a scripted cadence or keep to the same few cells."""
    return irregular(placements(spark, folder))


def _activity(p: DataFrame, gap_s: int, **split) -> DataFrame:
    totals = step_totals(p, ["user_id"], "timestamp", {"sessions": _opens(gap_s), "gaps_s": _gap}, **split)
    spread = p.groupBy("user_id").agg(F.count_distinct("x", "y").alias("cells"), F.count_distinct("pixel_color").alias("colors"))
    return totals.join(spread, "user_id")


def activity(p: DataFrame, gap_s: int = SESSION_GAP_S, **split) -> DataFrame:
    """(user_id, rows, first, last, sessions, gaps_s, cells, colors) of every user."""
    return _by_digest(p, lambda q: _activity(q, gap_s, **split))


def user_activity_summary(spark: SparkSession, folder: str, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """One profile row per user: volume, first and last placement, distinct cells and
    colours, and number of sessions."""
    return activity(placements(spark, folder), gap_s).select(
        "user_id", F.col("rows").alias("pixels"), F.col("first").alias("first_seen"), F.col("last").alias("last_seen"),
        "cells", "colors", "sessions",
    )


def top_users(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` users with most placements and their share of all placements."""
    p = placements(spark, folder)
    per_user = p.groupBy("user_id").agg(F.count(F.lit(1)).alias("placements"))
    # The total comes from the per-user counts, reusing their shuffle instead of a rescan.
    total = per_user.agg(F.sum("placements")).scalar()
    top = per_user.orderBy(F.col("placements").desc(), F.col("user_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("placements").desc(), F.col("user_id").asc())).cast("int")
    )
    return ranked.select("rank", "user_id", "placements", safe_ratio(F.col("placements"), total).alias("share"))


def gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between a user's consecutive placements in one-minute buckets; 3600 s and more
    share the last bucket."""
    gaps = with_gaps(placements(spark, folder)).where(F.col("gap_s").isNotNull())
    bucket = F.when(F.col("gap_s") >= 3600, F.lit(3600)).otherwise(F.floor(F.col("gap_s") / 60) * 60).cast("bigint")
    return gaps.groupBy(bucket.alias("bucket_s")).agg(
        F.count(F.lit(1)).alias("gaps"), F.count_distinct("user_id").alias("users")
    )


def hourly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: placements, distinct users, and users placing for the first time."""
    p = placements(spark, folder).withColumn("hour", hour_of("timestamp"))
    per_hour = p.groupBy("hour").agg(F.count(F.lit(1)).alias("placements"), F.count_distinct("user_id").alias("users"))
    firsts = p.groupBy("user_id").agg(F.min("timestamp").alias("_first"))
    new = firsts.groupBy(hour_of("_first").alias("hour")).agg(F.count(F.lit(1)).alias("new_users"))
    return per_hour.join(new, on="hour", how="left").select(
        "hour", "placements", "users", F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users")
    )


def user_retention_by_first_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Cohorts by first hour: how many of a cohort placed in each later hour."""
    p = placements(spark, folder)
    user_hours = p.select("user_id", hour_of("timestamp").alias("hour")).distinct()
    cohort = user_hours.groupBy("user_id").agg(F.min("hour").alias("cohort"))
    joined = user_hours.join(cohort, on="user_id")
    offset = ((F.unix_seconds("hour") - F.unix_seconds("cohort")) / 3600).cast("int")
    return joined.groupBy("cohort", offset.alias("offset_h")).agg(F.count(F.lit(1)).alias("users"))


# Reference SQL (DuckDB) over the view placement_log, with default parameters.
_GAPS = (
    "WITH p AS (" + VALID_PLACEMENTS_SQL + "),\n"
    """g AS (SELECT user_id, "timestamp", pixel_color, coordinate, x, y,
  (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp", pixel_color, coordinate))) // 1000000 AS gap_s
  FROM p),
s AS (SELECT *, CASE WHEN gap_s IS NULL OR gap_s > 900 THEN 1 ELSE 0 END AS opens FROM g),
n AS (SELECT *, CAST(sum(opens) OVER (PARTITION BY user_id ORDER BY "timestamp", pixel_color, coordinate ROWS UNBOUNDED PRECEDING) AS INTEGER) AS session FROM s)
"""
)

USER_EVENT_GAPS_SQL = _GAPS + """SELECT user_id, "timestamp", pixel_color, x, y, CAST(gap_s AS BIGINT) AS gap_s FROM g"""

USER_SESSIONS_SQL = _GAPS + """
SELECT user_id, session, min("timestamp") AS start, max("timestamp") AS "end", CAST(count(*) AS BIGINT) AS placements,
       CAST(coalesce(sum(CASE WHEN opens = 0 THEN gap_s END), 0) AS BIGINT) AS active_s,
       CAST(max(CASE WHEN opens = 1 THEN gap_s END) AS BIGINT) AS idle_before_s
FROM n GROUP BY 1, 2
"""

FAST_CADENCE_USERS_SQL = _GAPS + """
SELECT user_id, CAST(count(*) AS BIGINT) AS num_pixels, sum(gap_s) / (count(*) - 1) AS mean_gap_s
FROM g GROUP BY 1 HAVING count(*) > 50 AND sum(gap_s) / (count(*) - 1) <= 305
"""

SAME_SPOT_USERS_SQL = (
    "WITH p AS (" + VALID_PLACEMENTS_SQL + ")\n"
    """SELECT user_id, CAST(count(*) AS BIGINT) AS num_pixels, CAST(count(DISTINCT coordinate) AS BIGINT) AS num_coords,
       count(DISTINCT coordinate) / count(*) AS ratio
FROM p GROUP BY 1 HAVING count(*) > 50 AND count(DISTINCT coordinate) / count(*) < 0.05
"""
)

IRREGULAR_USERS_SQL = _GAPS + """
, f AS (SELECT user_id, count(*) AS n, sum(gap_s) / (count(*) - 1) AS mean_gap_s FROM g GROUP BY 1
        HAVING count(*) > 50 AND sum(gap_s) / (count(*) - 1) <= 305)
, o AS (SELECT user_id, count(*) AS n, count(DISTINCT coordinate) / count(*) AS ratio FROM p GROUP BY 1
        HAVING count(*) > 50 AND count(DISTINCT coordinate) / count(*) < 0.05)
SELECT coalesce(f.user_id, o.user_id) AS user_id, CAST(coalesce(f.n, o.n) AS BIGINT) AS num_pixels,
       f.user_id IS NOT NULL AS fast_cadence, o.user_id IS NOT NULL AS same_spot, f.mean_gap_s, o.ratio
FROM f FULL OUTER JOIN o ON f.user_id = o.user_id
"""

USER_ACTIVITY_SUMMARY_SQL = _GAPS + """
SELECT user_id, CAST(count(*) AS BIGINT) AS pixels, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       CAST(count(DISTINCT (x, y)) AS BIGINT) AS cells, CAST(count(DISTINCT pixel_color) AS BIGINT) AS colors,
       CAST(sum(opens) AS BIGINT) AS sessions
FROM n GROUP BY 1
"""

TOP_USERS_SQL = (
    "WITH p AS (" + VALID_PLACEMENTS_SQL + ")\n"
    """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank, user_id,
       CAST(count(*) AS BIGINT) AS placements, count(*) / (SELECT count(*) FROM p) AS share
FROM p GROUP BY user_id ORDER BY placements DESC, user_id LIMIT 20
"""
)

GAP_HISTOGRAM_SQL = _GAPS + """
SELECT CAST(CASE WHEN gap_s >= 3600 THEN 3600 ELSE (gap_s // 60) * 60 END AS BIGINT) AS bucket_s,
       CAST(count(*) AS BIGINT) AS gaps, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM g WHERE gap_s IS NOT NULL GROUP BY 1
"""

HOURLY_ACTIVE_USERS_SQL = (
    "WITH p AS (" + VALID_PLACEMENTS_SQL + "),\n"
    """h AS (SELECT date_trunc('hour', "timestamp") AS hour, CAST(count(*) AS BIGINT) AS placements,
              CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM p GROUP BY 1),
f AS (SELECT date_trunc('hour', min("timestamp")) AS hour FROM p GROUP BY user_id),
nu AS (SELECT hour, count(*) AS new_users FROM f GROUP BY 1)
SELECT h.hour, placements, users, CAST(coalesce(new_users, 0) AS BIGINT) AS new_users FROM h LEFT JOIN nu ON h.hour = nu.hour
"""
)

USER_RETENTION_BY_FIRST_HOUR_SQL = (
    "WITH p AS (" + VALID_PLACEMENTS_SQL + "),\n"
    """uh AS (SELECT DISTINCT user_id, date_trunc('hour', "timestamp") AS hour FROM p),
c AS (SELECT user_id, min(hour) AS cohort FROM uh GROUP BY 1)
SELECT cohort, CAST((epoch(hour) - epoch(cohort)) // 3600 AS INTEGER) AS offset_h, CAST(count(*) AS BIGINT) AS users
FROM uh JOIN c USING (user_id) GROUP BY 1, 2
"""
)


BEHAVIOUR_FEATURES = ["log_pixels", "log_mean_gap", "cell_ratio", "color_ratio", "log_sessions", "log_span_h"]


def behaviour_profiles(p: DataFrame, gap_s: int = SESSION_GAP_S, **split) -> DataFrame:
    """Per-user behaviour: volume, cadence (mean gap), spread over cells and colours,
    sessions and active span."""
    prof = activity(p, gap_s, **split).select(
        "user_id",
        F.col("rows").alias("pixels"),
        F.try_divide("gaps_s", F.col("rows") - 1).alias("mean_gap_s"),
        "cells",
        "colors",
        "sessions",
        ((F.unix_micros("last") - F.unix_micros("first")) / 3.6e9).alias("span_h"),
    )
    return prof.select(
        "*",
        F.log1p("pixels").alias("log_pixels"),
        F.log1p(F.coalesce("mean_gap_s", F.lit(86400.0))).alias("log_mean_gap"),
        (F.col("cells") / F.col("pixels")).alias("cell_ratio"),
        (F.col("colors") / F.col("pixels")).alias("color_ratio"),
        F.log1p("sessions").alias("log_sessions"),
        F.log1p("span_h").alias("log_span_h"),
    )


def user_behavior_clusters(spark: SparkSession, folder: str, k: int = 6, seed: int = 5) -> DataFrame:
    """Users grouped by placement behaviour with k-means on standardised profile features.

    Clusters are numbered by their mean volume (0 = lightest users); scripted accounts
    (high volume, short regular gaps, few cells) land in the small clusters at the top.
    Each row also carries the distance to its cluster centre, so outliers within a
    cluster can be ranked.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    # Scaling and clustering read the profiles many times; the placements are read once.
    path = shared_dir(spark, "behaviour_profiles")
    behaviour_profiles(placements(spark, folder)).write.parquet(path)
    prof = spark.read.parquet(path)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=BEHAVIOUR_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="_cluster"),
        ]
    )
    model = pipe.fit(prof)
    centers = model.stages[-1].clusterCenters()
    out = model.transform(prof)
    # Distance to the assigned centre (centres are k small vectors: a literal array).
    center_arr = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    feats = vector_to_array("features")
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(feats, F.element_at(center_arr, F.col("_cluster") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, v: acc + v,
        )
    )
    out = out.withColumn("distance", dist)
    # Order clusters by mean volume so numbering is stable across runs.
    order = out.groupBy("_cluster").agg(F.avg("pixels").alias("_mean"))
    from pyspark.sql import Window

    order = order.withColumn("cluster", (F.row_number().over(Window.orderBy("_mean", "_cluster")) - 1).cast("int"))
    return out.join(F.broadcast(order.select("_cluster", "cluster")), on="_cluster").select(
        "user_id", "cluster", "pixels", "mean_gap_s", "cells", "colors", "sessions", "span_h", "distance"
    )
