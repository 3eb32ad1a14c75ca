"""Placement export: parsing, ingest to Parquet, window slices and data-quality checks.

The raw export has four text columns: ``timestamp`` ('YYYY-MM-DD HH:MM:SS[.f] UTC'),
``user_id`` (an opaque account id), ``pixel_color`` ('#RRGGBB') and ``coordinate``
('x,y'; moderator rectangles carry four numbers). "Valid placements" are the lines whose
timestamp and first two coordinate parts parse; every analysis starts from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import coordinate_part, user_key
from tessera.functions.timestamps import parse_utc_export
from tessera.operators.relational import check_window, time_window
from tessera.schemas import PLACEMENT_LINES, PLACEMENT_RAW
from tessera.session import shared_dir, use_utc
from tessera.sources.files import scan_csv, sink_parquet
from tessera.sources.tables import table

PLACEMENT_COLUMNS = ["timestamp", "user_id", "pixel_color", "coordinate", "x", "y"]


def read_export(spark: SparkSession, folder: str, name: str = "placement_log") -> DataFrame:
    """The raw export as a table, read with the declared all-text schema."""
    return spark.read.schema(PLACEMENT_RAW).parquet(f"{folder}/{name}.parquet")


def read_export_csv(spark: SparkSession, paths) -> DataFrame:
    """The raw export as headed CSV files, with the declared all-text schema; a file whose
    header differs fails."""
    return scan_csv(spark, paths, schema=PLACEMENT_RAW)


def parse_export(raw: DataFrame) -> DataFrame:
    """Typed columns next to the raw text, plus ``reject_reason`` (null when the line
    parses; else 'null_timestamp', 'bad_timestamp' or 'bad_coordinate'). A pure projection.

    The parsers run once per line inside a one-element ``inline``: a later filter on their
    results then stays above it instead of being pushed into the scan, where Catalyst
    would evaluate the parsers a second time.
    """
    parsed = F.struct(
        parse_utc_export("timestamp").alias("ts"),
        coordinate_part("coordinate", 0).alias("x"),
        coordinate_part("coordinate", 1).alias("y"),
    )
    out = raw.select(
        F.col("timestamp").alias("raw_timestamp"), "user_id", "pixel_color", "coordinate", F.inline(F.array(parsed))
    )
    reason = (
        F.when(F.col("raw_timestamp").isNull(), F.lit("null_timestamp"))
        .when(F.col("ts").isNull(), F.lit("bad_timestamp"))
        .when(F.col("x").isNull() | F.col("y").isNull(), F.lit("bad_coordinate"))
    )
    return out.withColumn("reject_reason", reason)


def valid_placements(raw: DataFrame) -> DataFrame:
    """Rows of the export whose timestamp and coordinate parse; repeats stay.

    Columns: timestamp (UTC instant), user_id (the raw text), pixel_color, coordinate, x, y.
    """
    parsed = parse_export(raw)
    return parsed.where(F.col("reject_reason").isNull()).select(
        F.col("ts").alias("timestamp"), "user_id", "pixel_color", "coordinate", "x", "y"
    )


def placements(spark: SparkSession, folder: str) -> DataFrame:
    """Valid placements of ``<folder>/placement_log.parquet``."""
    use_utc(spark)
    return valid_placements(read_export(spark, folder))


def _export_text(instant) -> str:
    return instant.strftime("%Y-%m-%d %H:%M:%S")


def placements_between(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Valid placements, read with a coarse filter on the raw timestamp text that the
    Parquet scan can use to skip row groups.

    Valid export times are fixed-width 'YYYY-MM-DD HH:MM:SS[.f] UTC' texts, so their text
    order is their time order: every valid row with start <= t < end + 1 s lies in
    ['start', 'end + 1 s') as text. Callers apply the exact time bounds afterwards; rows
    this coarse filter drops are either outside the window or do not parse at all.
    """
    import datetime as dt

    from tessera.functions.timestamps import to_instant

    use_utc(spark)
    raw = read_export(spark, folder)
    if start is not None:
        raw = raw.where(F.col("timestamp") >= F.lit(_export_text(to_instant(start))))
    if end is not None:
        raw = raw.where(F.col("timestamp") < F.lit(_export_text(to_instant(end) + dt.timedelta(seconds=1))))
    return valid_placements(raw)


def palette(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "palette").select("pixel_color", "color_name")


def keyed(valid: DataFrame, method: str = "xxhash64") -> DataFrame:
    """Replace the user text with its 64-bit key (the ingested table's layout)."""
    return valid.select("timestamp", user_key("user_id", method).alias("user_id"), "pixel_color", "coordinate", "x", "y")


def key_collisions(raw: DataFrame, method: str = "xxhash64") -> DataFrame:
    """Keys shared by more than one user text (expected empty). Reads only ``user_id``; a busy
    account shrinks to one row before the shuffle."""
    return (
        raw.select("user_id")
        .distinct()
        .groupBy(user_key("user_id", method).alias("key"))
        .agg(F.count(F.lit(1)).alias("users"))
        .where(F.col("key").isNotNull() & (F.col("users") > 1))
    )


def ingest(raw: DataFrame, output: str, method: str = "xxhash64", check_keys: bool = True) -> DataFrame:
    """Parse the export into a stored table; lines that do not parse are set aside in it.

    One pass writes every line once, as Parquet with microsecond timestamps: placements
    (timestamp, user_id key, pixel_color, coordinate, x, y) under ``rejected=false``, laid out
    by UTC ``day``, and the raw text of other lines with its ``reject_reason`` under
    ``rejected=true``. A map-only job: no shuffle. With ``check_keys`` a key shared by two user
    texts stops the ingest before anything is written. Returns the placements.
    """
    spark = raw.sparkSession
    use_utc(spark)
    if check_keys and key_collisions(raw, method).limit(1).count():
        raise RuntimeError("two user ids share a 64-bit key; re-run with another key method")
    bad = F.col("reject_reason").isNotNull()
    lines = parse_export(raw).select(
        F.when(~bad, F.col("ts")).alias("timestamp"),
        F.when(~bad, user_key("user_id", method)).alias("user_id"),
        "pixel_color",
        "coordinate",
        F.when(~bad, F.col("x")).alias("x"),
        F.when(~bad, F.col("y")).alias("y"),
        F.when(bad, F.col("raw_timestamp")).alias("raw_timestamp"),
        F.when(bad, F.col("user_id")).alias("raw_user_id"),
        "reject_reason",
        bad.alias("rejected"),
        F.when(~bad, F.to_date("ts")).alias("day"),
    )
    sink_parquet(lines, output, partition_by=["rejected", "day"])
    return stored_placements(spark, output)


def stored_placements(spark: SparkSession, path: str) -> DataFrame:
    """The placements of a table that ``ingest`` wrote."""
    use_utc(spark)
    lines = spark.read.schema(PLACEMENT_LINES).parquet(path)
    return lines.where(~F.col("rejected")).select(*PLACEMENT_COLUMNS)


def rejected_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw lines that ``ingest`` set aside, with the reason of each."""
    lines = spark.read.schema(PLACEMENT_LINES).parquet(path)
    return lines.where("rejected").select(
        F.col("raw_timestamp").alias("timestamp"), F.col("raw_user_id").alias("user_id"),
        "pixel_color", "coordinate", "reject_reason",
    )


def ingest_placements(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Ingest ``<folder>/placement_log.parquet`` into a stored table under the shared
    checkpoint folder (or at ``output``) and return its placements."""
    return ingest(read_export(spark, folder), output or shared_dir(spark, "placements"))


def window_slice(
    spark: SparkSession,
    folder: str,
    start="2022-04-03 13:00",
    end="2022-04-03 16:00",
    closed: str = "left",
    output: str | None = None,
) -> DataFrame:
    """The valid placements of one time window, written as Parquet for later analysis.

    The bounds are checked before anything is read. The time filter is pushed into the
    scan of the parsed export; the slice keeps the raw user text.
    """
    check_window(start, end)
    sliced = time_window(placements_between(spark, folder, start, end), "timestamp", start, end, closed).select(
        *PLACEMENT_COLUMNS
    )
    path = output or shared_dir(spark, "window_slice")
    sink_parquet(sliced, path)
    return spark.read.parquet(path)


def placement_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of problems in the raw export, one row per issue (always all six).

    One pass counts the per-line issues; repeated lines are counted from a grouping on all
    four columns (nulls equal), which combines map-side.
    """
    use_utc(spark)
    raw = read_export(spark, folder)
    pal = palette(spark, folder).select(F.col("pixel_color").alias("_known")).distinct()
    ts = parse_utc_export("timestamp")
    parts = F.size(F.split("coordinate", ","))
    per_line = (
        raw.join(F.broadcast(pal), raw["pixel_color"] == F.col("_known"), "left")
        .agg(
            F.count_if(F.col("timestamp").isNull()).alias("null_timestamp"),
            F.count_if(F.col("timestamp").isNotNull() & ts.isNull()).alias("bad_timestamp"),
            F.count_if(
                F.col("coordinate").isNull()
                | coordinate_part("coordinate", 0).isNull()
                | coordinate_part("coordinate", 1).isNull()
            ).alias("bad_coordinate"),
            F.count_if(F.coalesce(parts > 2, F.lit(False))).alias("extra_coordinate_parts"),
            F.count_if(F.col("_known").isNull()).alias("unknown_color"),
        )
    )
    repeats = (
        raw.groupBy("timestamp", "user_id", "pixel_color", "coordinate")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint"))
    )
    wide = per_line.withColumn("repeated_row", repeats.scalar())
    issues = ["null_timestamp", "bad_timestamp", "bad_coordinate", "extra_coordinate_parts", "unknown_color", "repeated_row"]
    return wide.unpivot([], issues, "issue", "rows").select("issue", F.col("rows").cast("bigint"))


def placement_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that appear more than once in the export (equal in all four columns, nulls
    equal), with how many copies each has."""
    raw = read_export(spark, folder)
    return (
        raw.groupBy("timestamp", "user_id", "pixel_color", "coordinate")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


# Reference SQL (DuckDB dialect) for the valid placements, over a view named placement_log.
# The query SQL constants in the plan modules build on it; the tests run them against the
# Spark jobs.
VALID_PLACEMENTS_SQL = r"""
SELECT TRY_CAST(regexp_replace("timestamp", ' UTC$', '') AS TIMESTAMP) AS "timestamp",
       user_id, pixel_color, coordinate,
       TRY_CAST(split_part(coordinate, ',', 1) AS INTEGER) AS x,
       TRY_CAST(split_part(coordinate, ',', 2) AS INTEGER) AS y
FROM placement_log
WHERE regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})? UTC')
  AND TRY_CAST(regexp_replace("timestamp", ' UTC$', '') AS TIMESTAMP) IS NOT NULL
  AND regexp_full_match(split_part(coordinate, ',', 1), '[+-]?\d+')
  AND regexp_full_match(split_part(coordinate, ',', 2), '[+-]?\d+')
  AND TRY_CAST(split_part(coordinate, ',', 1) AS INTEGER) IS NOT NULL
  AND TRY_CAST(split_part(coordinate, ',', 2) AS INTEGER) IS NOT NULL
"""

_P = "WITH p AS (" + VALID_PLACEMENTS_SQL + ")\n"

WINDOW_SLICE_SQL = _P + """
SELECT "timestamp", user_id, pixel_color, coordinate, x, y FROM p
WHERE "timestamp" >= TIMESTAMP '2022-04-03 13:00:00' AND "timestamp" < TIMESTAMP '2022-04-03 16:00:00'
"""

PLACEMENT_DUPLICATES_SQL = """
SELECT "timestamp", user_id, pixel_color, coordinate, CAST(count(*) AS BIGINT) AS copies
FROM placement_log GROUP BY ALL HAVING count(*) > 1
"""

PLACEMENT_QUALITY_REPORT_SQL = r"""
WITH r AS (
  SELECT l.*, pal.pixel_color AS known,
         regexp_full_match(split_part(coordinate, ',', 1), '[+-]?\d+') AND TRY_CAST(split_part(coordinate, ',', 1) AS INTEGER) IS NOT NULL
         AND regexp_full_match(split_part(coordinate, ',', 2), '[+-]?\d+') AND TRY_CAST(split_part(coordinate, ',', 2) AS INTEGER) IS NOT NULL AS coord_ok,
         regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})? UTC')
         AND TRY_CAST(regexp_replace("timestamp", ' UTC$', '') AS TIMESTAMP) IS NOT NULL AS ts_ok
  FROM placement_log l LEFT JOIN (SELECT DISTINCT pixel_color FROM palette) pal ON l.pixel_color = pal.pixel_color
), g AS (SELECT count(*) AS n FROM placement_log GROUP BY "timestamp", user_id, pixel_color, coordinate)
SELECT 'null_timestamp' AS issue, CAST(count(*) FILTER (WHERE "timestamp" IS NULL) AS BIGINT) AS rows FROM r
UNION ALL SELECT 'bad_timestamp', CAST(count(*) FILTER (WHERE "timestamp" IS NOT NULL AND NOT coalesce(ts_ok, false)) AS BIGINT) FROM r
UNION ALL SELECT 'bad_coordinate', CAST(count(*) FILTER (WHERE NOT coalesce(coord_ok, false)) AS BIGINT) FROM r
UNION ALL SELECT 'extra_coordinate_parts', CAST(count(*) FILTER (WHERE len(string_split(coordinate, ',')) > 2) AS BIGINT) FROM r
UNION ALL SELECT 'unknown_color', CAST(count(*) FILTER (WHERE known IS NULL) AS BIGINT) FROM r
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM g
"""
