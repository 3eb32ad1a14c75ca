"""How the canvas came to be: frame by frame, without scripts, and whose pixels lasted.

The jobs take the placements of a stored table (``plans.placements.ingest``), in which a user is
a 64-bit key, or any table with the same columns. Rows are combined per cell, colour and user or
hour before they meet, so a cell that a script hammers stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import user_digest
from tessera.functions.timestamps import hour_of, to_instant
from tessera.operators.relational import distinct_counts, first_seen, label_colors, value_counts
from tessera.operators.sequences import first_per_key
from tessera.plans.placements import VALID_PLACEMENTS_SQL, ingest_placements, palette, placements
from tessera.plans.users import IRREGULAR_USERS_SQL, irregular
from tessera.plans.window_report import pixel_percentiles, session_summary
from tessera.session import shared_dir


def _latest_first():
    """Orders a cell's rows so that its colour comes first: latest time, then smallest text."""
    return F.struct(-F.unix_micros("timestamp"), F.col("pixel_color"))


def without_users(p: DataFrame, left_out: DataFrame) -> DataFrame:
    """(x, y, pixel_color, clean_color, placements, irregular_placements) of every cell.

    ``clean_color`` is the last colour when no row by a user in ``left_out`` counts; null if
    none remains.
    """
    per_user = p.groupBy("x", "y", "pixel_color", "user_id").agg(
        F.max("timestamp").alias("timestamp"), F.count(F.lit(1)).alias("n")
    )
    flags = left_out.select("user_id", F.lit(True).alias("left_out")).distinct()
    marked = per_user.join(flags, "user_id", "left").withColumn("left_out", F.col("left_out").isNotNull())
    clean_order = F.when(~F.col("left_out"), _latest_first())
    return marked.groupBy("x", "y").agg(
        F.min_by("pixel_color", _latest_first()).alias("pixel_color"),
        F.min_by("pixel_color", clean_order).alias("clean_color"),
        F.sum("n").alias("placements"),
        F.sum(F.when(F.col("left_out"), F.col("n")).otherwise(0)).alias("irregular_placements"),
    )


def canvas_without_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """The finished canvas next to the one that would stand without scripted accounts.

    The export is ingested once; the scripted accounts and both canvases come from the stored
    table.
    """
    p = ingest_placements(spark, folder)
    return without_users(p, irregular(p))


def frame_changes(p: DataFrame) -> DataFrame:
    """(hour, x, y, pixel_color, previous_color): cells whose colour at the end of an hour
    differs from that an hour before; previous_color is null where the cell was empty."""
    frames = p.groupBy(hour_of("timestamp").alias("hour"), "x", "y").agg(
        F.min_by("pixel_color", _latest_first()).alias("pixel_color")
    )
    # One row per cell and hour is left, so a cell's window is as short as the event.
    before = F.lag("pixel_color").over(Window.partitionBy("x", "y").orderBy("hour"))
    changes = frames.withColumn("previous_color", before)
    return changes.where(~F.col("pixel_color").eqNullSafe(F.col("previous_color")))


def write_frames(changes: DataFrame, path: str) -> str:
    """Store the changes with a folder for each hour, so that one hour is read alone."""
    frame = F.date_format("hour", "yyyy-MM-dd-HH").alias("frame")
    changes.select("*", frame).hint("rebalance", "frame").write.partitionBy("frame").parquet(path)
    return path


def read_frames(spark: SparkSession, path: str, first=None, last=None) -> DataFrame:
    """The stored changes of the hours from ``first`` to ``last`` (UTC; both included)."""
    frames = spark.read.schema(
        "hour timestamp, x int, y int, pixel_color string, previous_color string, frame string"
    ).parquet(path)
    for bound, keep in ((first, F.col("frame").__ge__), (last, F.col("frame").__le__)):
        if bound is not None:
            frames = frames.where(keep(to_instant(bound).strftime("%Y-%m-%d-%H")))
    return frames.drop("frame")


def replay(changes: DataFrame) -> DataFrame:
    """(x, y, pixel_color) of the canvas after the given changes."""
    return changes.groupBy("x", "y").agg(F.max_by("pixel_color", "hour").alias("pixel_color"))


def canvas_timelapse(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The time-lapse of the whole event, from the stored placements, written hour by hour."""
    path = output or shared_dir(spark, "timelapse")
    return read_frames(spark, write_frames(frame_changes(ingest_placements(spark, folder)), path))


def _numbered_users(p: DataFrame) -> DataFrame:
    """(user_id, user, number) of every user, stored; numbers rise with ``user_id``, with gaps."""
    spark, path = p.sparkSession, shared_dir(p.sparkSession, "numbered_users")
    users = p.select("user_id").where("user_id is not null").distinct().orderBy("user_id")
    users.select("user_id", user_digest("user_id").alias("user"), F.monotonically_increasing_id().alias("number")).write.parquet(path)
    return spark.read.parquet(path)


def survival(p: DataFrame, slice_s: int = 86400) -> DataFrame:
    """(user_id, placements, standing, replaced_by_others, mean_stood_s) of every user.

    Repeated rows count once. A placement stands until the next one on its cell; of placements
    at the same time, later colours and user ids come first. ``mean_stood_s`` is null for users
    whose placements all still stand.

    Users go by numbers in the order of their ids, so that no long text is sorted by cell. A
    cell's placements are followed within ``slice_s`` seconds; only the last one of each such
    slice looks for its successor among the first ones of the others.
    """
    users = _numbered_users(p)
    rows = p.select("x", "y", F.unix_micros("timestamp").alias("us"), "pixel_color", user_digest("user_id").alias("user"))
    rows = rows.join(users.select("user", "number"), "user", "left").drop("user")
    order = [F.col("us"), F.col("pixel_color").desc(), F.col("number").desc()]
    in_slice = Window.partitionBy("x", "y", "slice").orderBy(*order)
    row = F.struct("us", "pixel_color", "number")
    own = rows.withColumn("slice", F.floor(F.col("us") / (slice_s * 1_000_000))).withColumn("before", F.lag(row).over(in_slice))
    # Repeated rows are neighbours in this order.
    once = own.where(~F.col("before").eqNullSafe(row)).withColumn("next", F.lead(F.struct("us", "number")).over(in_slice))
    ends = once.where("before is null or next is null")
    in_cell = Window.partitionBy("x", "y").orderBy(*order)
    stitched = ends.withColumn("next", F.coalesce("next", F.lead(F.struct("us", "number")).over(in_cell)))
    told = once.where("before is not null and next is not null").select("number", "us", "next").unionByName(
        stitched.select("number", "us", "next")
    )
    per_user = told.groupBy("number").agg(
        F.count(F.lit(1)).alias("placements"),
        F.count_if(F.col("next").isNull()).alias("standing"),
        F.count_if(F.col("next.number") != F.col("number")).alias("replaced_by_others"),
        F.sum(F.col("next.us") - F.col("us")).alias("stood_us"),
    )
    stood = F.try_divide(F.col("stood_us") / 1e6, F.col("placements") - F.col("standing")).alias("mean_stood_s")
    return per_user.join(users.select("number", "user_id"), "number", "left").select(
        "user_id", "placements", "standing", "replaced_by_others", stood
    )


def pixel_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, how many placements still stand, and how long the replaced ones stood."""
    return survival(placements(spark, folder))


def days_compared(p: DataFrame, pal: DataFrame) -> DataFrame:
    """One row for each UTC day with placements: how many, by whom, in which colour most users
    placed, mean session length, activity percentiles, scripted placements and new cells.

    Sessions and first placements are counted as in the window report; scripted accounts are
    judged over all days.
    """
    dated = p.withColumn("day", F.to_date("timestamp"))
    counts = value_counts(dated, ["day", "user_id"], "pixels")
    totals = counts.groupBy("day").agg(F.sum("pixels").alias("placements"), F.count(F.lit(1)).alias("users"))
    percentiles = pixel_percentiles(counts, (50, 99), by=["day"])
    colors = distinct_counts(dated, ["day", "pixel_color"], "user_id", "users")
    top = first_per_key(colors, ["day"], [-F.col("users"), F.col("pixel_color")]).drop("users")
    newcomers = value_counts(first_seen(dated, "user_id", "day", "day"), ["day"], "first_time_users")
    cells = value_counts(dated.groupBy("x", "y").agg(F.min("day").alias("day")), ["day"], "new_cells")
    scripted = counts.join(irregular(p).select("user_id"), "user_id").groupBy("day").agg(F.sum("pixels").alias("irregular_placements"))
    sessions = session_summary(dated, by=["day"]).select("day", "avg_session_s")
    found = totals
    for part in (newcomers, label_colors(top, pal), sessions, percentiles, scripted, cells):
        found = found.join(part, "day", "left")
    return found.fillna(0, ["first_time_users", "irregular_placements", "new_cells"]).select(
        "day", "placements", "users", "first_time_users", F.col("pixel_color").alias("top_color"),
        F.col("color_name").alias("top_color_name"), "avg_session_s", "p50", "p99", "irregular_placements", "new_cells",
    )


def canvas_study(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The event's days compared, from placements that are ingested once.

    The stored table (at ``output``, or under the shared checkpoint folder) also keeps the lines
    that do not parse, with the reason.
    """
    return days_compared(ingest_placements(spark, folder, output), palette(spark, folder))


# Reference SQL (DuckDB) over the view placement_log.
_P = "WITH p AS (" + VALID_PLACEMENTS_SQL + ")\n"

CANVAS_WITHOUT_SCRIPTS_SQL = _P + ", bad AS (SELECT user_id FROM (" + IRREGULAR_USERS_SQL + "))" + """
, m AS (SELECT p.*, user_id IN (SELECT user_id FROM bad) AS irregular, (-epoch_us("timestamp"), pixel_color) AS o FROM p)
SELECT x, y, arg_min(pixel_color, o) AS pixel_color,
       arg_min(pixel_color, o) FILTER (WHERE NOT irregular) AS clean_color, CAST(count(*) AS BIGINT) AS placements,
       CAST(count(*) FILTER (WHERE irregular) AS BIGINT) AS irregular_placements
FROM m GROUP BY x, y
"""

CANVAS_TIMELAPSE_SQL = _P + """
, f AS (SELECT date_trunc('hour', "timestamp") AS hour, x, y,
               arg_min(pixel_color, (-epoch_us("timestamp"), pixel_color)) AS pixel_color FROM p GROUP BY 1, 2, 3)
, c AS (SELECT *, lag(pixel_color) OVER (PARTITION BY x, y ORDER BY hour) AS previous_color FROM f)
SELECT hour, x, y, pixel_color, previous_color FROM c WHERE pixel_color IS DISTINCT FROM previous_color
"""

PIXEL_SURVIVAL_SQL = _P + """
, s AS (SELECT DISTINCT "timestamp", user_id, pixel_color, x, y FROM p)
, n AS (SELECT *, lead("timestamp") OVER w AS until, lead(user_id) OVER w AS by_user FROM s
        WINDOW w AS (PARTITION BY x, y ORDER BY "timestamp", pixel_color DESC, user_id DESC))
SELECT user_id, CAST(count(*) AS BIGINT) AS placements, CAST(count(*) FILTER (WHERE until IS NULL) AS BIGINT) AS standing,
       CAST(count(*) FILTER (WHERE by_user <> user_id) AS BIGINT) AS replaced_by_others,
       avg(epoch_us(until) - epoch_us("timestamp")) / 1e6 AS mean_stood_s
FROM n GROUP BY user_id
"""

CANVAS_STUDY_SQL = _P + ", bad AS (SELECT user_id FROM (" + IRREGULAR_USERS_SQL + "))" + """
, q AS (SELECT *, CAST("timestamp" AS DATE) AS day FROM p)
, n AS (SELECT day, user_id, count(*) AS k FROM q GROUP BY 1, 2)
, a AS (SELECT day, sum(k) AS placements, count(*) AS users, list_sort(list(k)) AS l,
               coalesce(sum(k) FILTER (WHERE user_id IN (SELECT user_id FROM bad)), 0) AS irregular FROM n GROUP BY 1)
, f AS (SELECT day, count(*) AS n FROM (SELECT min(day) AS day FROM q GROUP BY user_id) GROUP BY 1)
, e AS (SELECT day, count(*) AS n FROM (SELECT min(day) AS day FROM q GROUP BY x, y) GROUP BY 1)
, c AS (SELECT day, arg_min(pixel_color, (-u, pixel_color)) AS color
        FROM (SELECT day, pixel_color, count(DISTINCT user_id) AS u FROM q GROUP BY 1, 2) GROUP BY 1)
, g AS (SELECT day, user_id, "timestamp", pixel_color, coordinate,
               (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w)) // 1000000 AS gap
        FROM q WINDOW w AS (PARTITION BY day, user_id ORDER BY "timestamp", pixel_color, coordinate))
, s AS (SELECT day, user_id, gap, sum(CASE WHEN gap IS NULL OR gap > 900 THEN 1 ELSE 0 END) OVER
               (PARTITION BY day, user_id ORDER BY "timestamp", pixel_color, coordinate ROWS UNBOUNDED PRECEDING) AS session FROM g)
, t AS (SELECT day, avg(length) AS mean FROM (
          SELECT s.day, coalesce(sum(gap), 0) AS length FROM s JOIN n ON n.day = s.day AND n.user_id = s.user_id AND n.k >= 2
          GROUP BY s.day, s.user_id, session) GROUP BY 1)
SELECT a.day, CAST(placements AS BIGINT) AS placements, CAST(users AS BIGINT) AS users,
       CAST(coalesce(f.n, 0) AS BIGINT) AS first_time_users, color AS top_color, color_name AS top_color_name, mean AS avg_session_s,
       CAST(l[(users - 1 + 1) // 2 + 1] AS BIGINT) AS p50, CAST(l[((users - 1) * 99 + 50) // 100 + 1] AS BIGINT) AS p99,
       CAST(irregular AS BIGINT) AS irregular_placements, CAST(coalesce(e.n, 0) AS BIGINT) AS new_cells
FROM a LEFT JOIN f ON f.day = a.day LEFT JOIN e ON e.day = a.day LEFT JOIN c ON c.day = a.day LEFT JOIN t ON t.day = a.day
     LEFT JOIN palette ON palette.pixel_color = color
"""
