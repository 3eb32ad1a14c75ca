"""Declared schemas and column lists of the raw and cleaned tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw placement export: every column is text, exactly as exported.
PLACEMENT_RAW = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("pixel_color", T.StringType()),
        T.StructField("coordinate", T.StringType()),
    ]
)

# The stored placements table: typed columns of placements, raw text of rejected lines.
PLACEMENT_LINES = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("pixel_color", T.StringType()),
        T.StructField("coordinate", T.StringType()),
        T.StructField("x", T.IntegerType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("raw_timestamp", T.StringType()),
        T.StructField("raw_user_id", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("rejected", T.BooleanType()),
        T.StructField("day", T.DateType()),
    ]
)

PALETTE = T.StructType(
    [T.StructField("pixel_color", T.StringType()), T.StructField("color_name", T.StringType())]
)

# The monthly flight extract, in file order: (name, type).
FLIGHT_RAW_COLUMNS = [
    ("YEAR", T.IntegerType()),
    ("MONTH", T.IntegerType()),
    ("DAY_OF_MONTH", T.IntegerType()),
    ("DAY_OF_WEEK", T.IntegerType()),
    ("FL_DATE", T.StringType()),
    ("OP_UNIQUE_CARRIER", T.StringType()),
    ("OP_CARRIER_AIRLINE_ID", T.LongType()),
    ("TAIL_NUM", T.StringType()),
    ("OP_CARRIER_FL_NUM", T.LongType()),
    ("ORIGIN_AIRPORT_ID", T.LongType()),
    ("ORIGIN_CITY_MARKET_ID", T.LongType()),
    ("ORIGIN", T.StringType()),
    ("ORIGIN_CITY_NAME", T.StringType()),
    ("ORIGIN_STATE_ABR", T.StringType()),
    ("DEST_AIRPORT_ID", T.LongType()),
    ("DEST_CITY_MARKET_ID", T.LongType()),
    ("DEST", T.StringType()),
    ("DEST_CITY_NAME", T.StringType()),
    ("DEST_STATE_ABR", T.StringType()),
    ("CRS_DEP_TIME", T.StringType()),
    ("DEP_TIME", T.StringType()),
    ("DEP_DELAY", T.DoubleType()),
    ("TAXI_OUT", T.DoubleType()),
    ("WHEELS_OFF", T.StringType()),
    ("WHEELS_ON", T.StringType()),
    ("TAXI_IN", T.DoubleType()),
    ("CRS_ARR_TIME", T.StringType()),
    ("ARR_TIME", T.StringType()),
    ("ARR_DELAY", T.DoubleType()),
    ("CANCELLED", T.DoubleType()),
    ("CANCELLATION_CODE", T.StringType()),
    ("DIVERTED", T.DoubleType()),
    ("CRS_ELAPSED_TIME", T.DoubleType()),
    ("ACTUAL_ELAPSED_TIME", T.DoubleType()),
    ("AIR_TIME", T.DoubleType()),
    ("DISTANCE", T.DoubleType()),
    ("CARRIER_DELAY", T.DoubleType()),
    ("WEATHER_DELAY", T.DoubleType()),
    ("NAS_DELAY", T.DoubleType()),
    ("SECURITY_DELAY", T.DoubleType()),
    ("LATE_AIRCRAFT_DELAY", T.DoubleType()),
    ("FIRST_DEP_TIME", T.StringType()),
    ("TOTAL_ADD_GTIME", T.DoubleType()),
    ("LONGEST_ADD_GTIME", T.DoubleType()),
    ("DIV_AIRPORT_LANDINGS", T.DoubleType()),
    ("DIV_REACHED_DEST", T.DoubleType()),
    ("DIV_ACTUAL_ELAPSED_TIME", T.DoubleType()),
]

FLIGHT_RAW = T.StructType([T.StructField(n, t) for n, t in FLIGHT_RAW_COLUMNS])
FLIGHT_RAW_NAMES = [n for n, _ in FLIGHT_RAW_COLUMNS]

# The raw columns the cleaned legs table keeps, in their cleaned order. YEAR, MONTH and
# DAY_OF_MONTH are folded into FL_DATE; the delay flags are appended at the end.
FLIGHT_KEPT_COLUMNS = [
    "DAY_OF_WEEK", "OP_UNIQUE_CARRIER", "TAIL_NUM", "OP_CARRIER_FL_NUM",
    "ORIGIN_AIRPORT_ID", "ORIGIN_CITY_MARKET_ID", "ORIGIN",
    "DEST_AIRPORT_ID", "DEST_CITY_MARKET_ID", "DEST",
    "CRS_DEP_TIME", "DEP_TIME", "DEP_DELAY", "TAXI_OUT", "WHEELS_OFF", "WHEELS_ON",
    "TAXI_IN", "CRS_ARR_TIME", "ARR_TIME", "ARR_DELAY", "CANCELLED", "CANCELLATION_CODE",
    "DIVERTED", "CRS_ELAPSED_TIME", "ACTUAL_ELAPSED_TIME", "AIR_TIME", "DISTANCE",
    "CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY",
    "FIRST_DEP_TIME", "TOTAL_ADD_GTIME", "LONGEST_ADD_GTIME", "DIV_AIRPORT_LANDINGS",
    "DIV_REACHED_DEST", "DIV_ACTUAL_ELAPSED_TIME",
]

FLIGHT_CLEAN_COLUMNS = FLIGHT_KEPT_COLUMNS + ["FL_DATE", "DEP_DEL_15", "ARR_DEL_15"]

# Delay minutes by cause, reported when a leg arrives 15 or more minutes late.
DELAY_CAUSE_COLUMNS = [
    "CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY",
]

# Local clock columns written as hhmm text.
CLOCK_COLUMNS = ["CRS_DEP_TIME", "DEP_TIME", "CRS_ARR_TIME", "ARR_TIME"]
