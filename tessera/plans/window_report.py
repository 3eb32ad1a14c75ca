"""Questions about one time window of the canvas: what was placed most, which colours
drew most users, how long sessions lasted, how active users were, and who was new.

Windows are given as UTC text or datetimes; ``end <= start`` is an error. The most-placed
query includes the start (``closed='left'``) by default; the others exclude both bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.quantiles import nearest_quantiles
from tessera.operators.relational import check_window, distinct_counts, first_seen, label_colors, modes, time_window, top_k, value_counts
from tessera.plans.placements import VALID_PLACEMENTS_SQL, ingest_placements, palette, placements, placements_between
from tessera.plans.users import SESSION_GAP_S, with_sessions

DEFAULT_START = "2022-04-03 15:00"
DEFAULT_END = "2022-04-03 21:00"
ACTIVITY_PROBS = (0.5, 0.75, 0.9, 0.99)


def _window(spark, folder, start, end, closed):
    check_window(start, end)
    return time_window(placements_between(spark, folder, start, end), "timestamp", start, end, closed)


def most_placed(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END, closed: str = "left") -> DataFrame:
    """The most placed colour and, independently, the most placed coordinate text in the
    window, with their counts (ties to the smallest text; an empty window gives nulls and 0)."""
    w = _window(spark, folder, start, end, closed)
    out = modes(w, ["pixel_color", "coordinate"])
    return out.select(
        "pixel_color",
        F.col("pixel_color_count").alias("color_count"),
        "coordinate",
        F.col("coordinate_count").alias("coordinate_count"),
    )


def rank_colors(w: DataFrame, pal: DataFrame, k: int = 3) -> DataFrame:
    ranked = top_k(distinct_counts(w, ["pixel_color"], "user_id", "users"), "users", ["pixel_color"], k, "rank")
    return label_colors(ranked, pal).select("rank", "pixel_color", "color_name", "users")


def color_ranking(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END, k: int = 3) -> DataFrame:
    """The ``k`` colours placed by most distinct users in the window, with palette names.
    Colours that share a name stay separate rows."""
    return rank_colors(_window(spark, folder, start, end, "none"), palette(spark, folder), k)


def session_summary(
    w: DataFrame, gap_s: int = SESSION_GAP_S, min_events: int = 2, by: Sequence[str] = (), **split
) -> DataFrame:
    """sessions, avg_session_s (opening gap included) and avg_active_s (opening gap left out)
    over users with at least ``min_events`` placements in ``w``; one row for each value of the
    columns in ``by``, which also part a user's placements."""
    rows = with_sessions(w, gap_s, by, **split)
    per_session = rows.groupBy(*by, "user_id", "session").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.coalesce(F.sum("gap_s"), F.lit(0)).alias("_length"),
        F.coalesce(F.sum(F.when(F.col("opens") == 0, F.col("gap_s"))), F.lit(0)).alias("_active"),
    )
    # A user has at most (time span / gap) + 1 sessions, so this per-user window is small.
    per_session = per_session.withColumn("_user_rows", F.sum("_rows").over(Window.partitionBy(*by, "user_id")))
    kept = per_session.where(F.col("_user_rows") >= min_events)
    return kept.groupBy(*by).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("_length").alias("avg_session_s"),
        F.avg("_active").alias("avg_active_s"),
    )


def session_length(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Mean session length in the window among users with two or more placements there."""
    return session_summary(_window(spark, folder, start, end, "none"), gap_s)


def activity_percentiles(
    spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END, probs: Sequence[float] = ACTIVITY_PROBS
) -> DataFrame:
    """Nearest-rank percentiles of placements per active user in the window."""
    w = _window(spark, folder, start, end, "none")
    counts = value_counts(w, ["user_id"], "pixels")
    return nearest_quantiles(counts, "pixels", probs, value_col="pixels")


def approx_activity_percentiles(
    spark: SparkSession,
    folder: str,
    start=DEFAULT_START,
    end=DEFAULT_END,
    probs: Sequence[float] = ACTIVITY_PROBS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Percentiles of placements per active user from Spark's mergeable quantile sketch
    (rank error about 1 / ``accuracy`` of the users), one pass with no global sort."""
    w = _window(spark, folder, start, end, "none")
    counts = value_counts(w, ["user_id"], "pixels")
    est = counts.agg(F.percentile_approx("pixels", list(probs), accuracy).alias("_q"))
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    return est.select(F.posexplode(probs_col).alias("_i", "prob"), "_q").select(
        "prob", F.col("_q")[F.col("_i")].cast("bigint").alias("pixels")
    )


def count_first_time_users(p: DataFrame, start, end) -> DataFrame:
    s, e = check_window(start, end)
    firsts = first_seen(p, "user_id", "timestamp", "_first")
    return firsts.where((F.col("_first") > F.lit(s)) & (F.col("_first") < F.lit(e))).agg(
        F.count(F.lit(1)).alias("users")
    )


def first_time_users(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Users whose first placement in the whole history falls strictly inside the window."""
    check_window(start, end)
    return count_first_time_users(placements(spark, folder), start, end)


def pixel_percentiles(counts: DataFrame, percents: Sequence[int], by: Sequence[str] = ()) -> DataFrame:
    """Nearest-rank percentiles (p50, ...) of ``pixels`` per user, for each value of ``by``.

    They are read from the histogram of the counts, which has few different values.
    """
    rising = Window.partitionBy(*by).orderBy("pixels")
    ranked = value_counts(counts, [*by, "pixels"], "n").select(
        *by, "pixels", F.sum("n").over(rising).alias("up_to"), F.sum("n").over(Window.partitionBy(*by)).alias("all")
    )
    reached = {f"p{percent}": F.col("up_to") > F.floor(((F.col("all") - 1) * percent + 50) / 100) for percent in percents}
    return ranked.groupBy(*by).agg(*(F.min(F.when(at, F.col("pixels"))).alias(name) for name, at in reached.items()))


def window_summary(p: DataFrame, pal: DataFrame, start, end) -> DataFrame:
    """The window report in one row, from any table of placements with text or hashed user ids:
    top three colours by users (with names), session summary, activity percentiles and
    first-time users, each as its own query defines it."""
    w = time_window(p, "timestamp", start, end, "none")
    colors = rank_colors(w, pal, 3).agg(
        F.sort_array(F.collect_list(F.struct("rank", "pixel_color", "color_name"))).alias("_top")
    )
    colors = colors.select(
        F.transform("_top", lambda r: r["pixel_color"]).alias("top_colors"),
        F.transform("_top", lambda r: r["color_name"]).alias("top_color_names"),
    )
    pct = pixel_percentiles(value_counts(w, ["user_id"], "pixels"), (50, 75, 90, 99))
    # Each part is a one-row result, read as a scalar subquery.
    s = session_summary(w).select(F.struct("sessions", "avg_session_s", "avg_active_s")).scalar()
    q = pct.select(F.struct("p50", "p75", "p90", "p99")).scalar()
    return colors.select(
        "top_colors",
        "top_color_names",
        s["sessions"].alias("sessions"),
        s["avg_session_s"].alias("avg_session_s"),
        s["avg_active_s"].alias("avg_active_s"),
        q["p50"].alias("p50"),
        q["p75"].alias("p75"),
        q["p90"].alias("p90"),
        q["p99"].alias("p99"),
        count_first_time_users(p, start, end).scalar().alias("first_time_users"),
    )


def canvas_window_report(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The whole window report of an export, which is parsed once into a stored table."""
    check_window(start, end)
    return window_summary(ingest_placements(spark, folder), palette(spark, folder), start, end)


# Reference SQL (DuckDB) for the default window, over views placement_log and palette.

_W = (
    "WITH p AS (" + VALID_PLACEMENTS_SQL + "),\n"
    "w AS (SELECT * FROM p WHERE \"timestamp\" > TIMESTAMP '2022-04-03 15:00:00' AND \"timestamp\" < TIMESTAMP '2022-04-03 21:00:00')\n"
)

MOST_PLACED_SQL = (
    "WITH p AS (" + VALID_PLACEMENTS_SQL + "),\n"
    "w AS (SELECT * FROM p WHERE \"timestamp\" >= TIMESTAMP '2022-04-03 15:00:00' AND \"timestamp\" < TIMESTAMP '2022-04-03 21:00:00'),\n"
    """c AS (SELECT pixel_color, count(*) AS n FROM w GROUP BY 1 ORDER BY n DESC, pixel_color LIMIT 1),
k AS (SELECT coordinate, count(*) AS n FROM w GROUP BY 1 ORDER BY n DESC, coordinate LIMIT 1)
SELECT c.pixel_color, CAST(coalesce(c.n, 0) AS BIGINT) AS color_count,
       k.coordinate, CAST(coalesce(k.n, 0) AS BIGINT) AS coordinate_count
FROM (SELECT 1) one LEFT JOIN c ON true LEFT JOIN k ON true
"""
)

COLOR_RANKING_SQL = _W + """
, c AS (SELECT pixel_color, count(DISTINCT user_id) AS users FROM w GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY users DESC, c.pixel_color) AS INTEGER) AS rank, c.pixel_color,
       pal.color_name, CAST(users AS BIGINT) AS users
FROM c LEFT JOIN palette pal ON pal.pixel_color = c.pixel_color
ORDER BY users DESC, c.pixel_color LIMIT 3
"""

SESSION_LENGTH_SQL = _W + """
, u AS (SELECT user_id FROM w GROUP BY 1 HAVING count(*) >= 2)
, g AS (SELECT w.user_id, w."timestamp",
          (epoch_us(w."timestamp") - epoch_us(lag(w."timestamp") OVER (PARTITION BY w.user_id ORDER BY w."timestamp", w.pixel_color, w.coordinate))) // 1000000 AS gap,
          w.pixel_color, w.coordinate
        FROM w JOIN u ON w.user_id = u.user_id)
, s AS (SELECT *, CASE WHEN gap IS NULL OR gap > 900 THEN 1 ELSE 0 END AS opens FROM g)
, n AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY "timestamp", pixel_color, coordinate ROWS UNBOUNDED PRECEDING) AS sess FROM s)
, t AS (SELECT user_id, sess, coalesce(sum(gap), 0) AS len, coalesce(sum(CASE WHEN opens = 0 THEN gap END), 0) AS act FROM n GROUP BY 1, 2)
SELECT CAST(count(*) AS BIGINT) AS sessions, avg(len) AS avg_session_s, avg(act) AS avg_active_s FROM t
"""

ACTIVITY_PERCENTILES_SQL = _W + """
, c AS (SELECT count(*) AS k FROM w GROUP BY user_id)
, a AS (SELECT list_sort(list(k)) AS l, count(*) AS n FROM c)
SELECT v.prob, CASE WHEN n > 0 THEN CAST(l[CAST(floor((n - 1) * v.pd + 0.5) AS BIGINT) + 1] AS BIGINT) END AS pixels
FROM a, (VALUES (0.5::DOUBLE, 0.5::DECIMAL(10,4)), (0.75, 0.75::DECIMAL(10,4)), (0.9, 0.9::DECIMAL(10,4)), (0.99, 0.99::DECIMAL(10,4))) v(prob, pd)
"""

FIRST_TIME_USERS_SQL = (
    "WITH p AS (" + VALID_PLACEMENTS_SQL + ")\n"
    """SELECT CAST(count(*) AS BIGINT) AS users FROM (SELECT user_id, min("timestamp") AS f FROM p GROUP BY 1)
WHERE f > TIMESTAMP '2022-04-03 15:00:00' AND f < TIMESTAMP '2022-04-03 21:00:00'
"""
)

CANVAS_WINDOW_REPORT_SQL = _W + """
, c AS (SELECT pixel_color, count(DISTINCT user_id) AS users FROM w GROUP BY 1),
r AS (SELECT c.pixel_color, pal.color_name, row_number() OVER (ORDER BY users DESC, c.pixel_color) AS rank
      FROM c LEFT JOIN palette pal ON pal.pixel_color = c.pixel_color),
top AS (SELECT list(pixel_color ORDER BY rank) AS top_colors, list(color_name ORDER BY rank) AS top_color_names
        FROM r WHERE rank <= 3),
u AS (SELECT user_id FROM w GROUP BY 1 HAVING count(*) >= 2),
g AS (SELECT w.user_id, w."timestamp", w.pixel_color, w.coordinate,
        (epoch_us(w."timestamp") - epoch_us(lag(w."timestamp") OVER (PARTITION BY w.user_id ORDER BY w."timestamp", w.pixel_color, w.coordinate))) // 1000000 AS gap
      FROM w JOIN u ON w.user_id = u.user_id),
s AS (SELECT *, CASE WHEN gap IS NULL OR gap > 900 THEN 1 ELSE 0 END AS opens FROM g),
n AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY "timestamp", pixel_color, coordinate ROWS UNBOUNDED PRECEDING) AS sess FROM s),
t AS (SELECT user_id, sess, coalesce(sum(gap), 0) AS len, coalesce(sum(CASE WHEN opens = 0 THEN gap END), 0) AS act FROM n GROUP BY 1, 2),
sl AS (SELECT CAST(count(*) AS BIGINT) AS sessions, avg(len) AS avg_session_s, avg(act) AS avg_active_s FROM t),
k AS (SELECT count(*) AS cnt FROM w GROUP BY user_id),
a AS (SELECT list_sort(list(cnt)) AS l, count(*) AS m FROM k),
q AS (SELECT CASE WHEN m > 0 THEN CAST(l[CAST(floor((m - 1) * 0.5 + 0.5) AS BIGINT) + 1] AS BIGINT) END AS p50,
             CASE WHEN m > 0 THEN CAST(l[CAST(floor((m - 1) * 0.75 + 0.5) AS BIGINT) + 1] AS BIGINT) END AS p75,
             CASE WHEN m > 0 THEN CAST(l[CAST(floor((m - 1) * 0.9 + 0.5) AS BIGINT) + 1] AS BIGINT) END AS p90,
             CASE WHEN m > 0 THEN CAST(l[CAST(floor((m - 1) * 0.99 + 0.5) AS BIGINT) + 1] AS BIGINT) END AS p99 FROM a),
f AS (SELECT CAST(count(*) AS BIGINT) AS first_time_users FROM (SELECT user_id, min("timestamp") AS f FROM p GROUP BY 1)
      WHERE f > TIMESTAMP '2022-04-03 15:00:00' AND f < TIMESTAMP '2022-04-03 21:00:00')
SELECT top.top_colors, top.top_color_names, sessions, avg_session_s, avg_active_s, p50, p75, p90, p99, first_time_users
FROM top, sl, q, f
"""
