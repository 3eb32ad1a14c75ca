"""Small hand-built input tables written as Parquet folders the jobs can read."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from tessera.schemas import FLIGHT_RAW_COLUMNS

# A few palette rows; the names are the usual English colour names.
PALETTE_ROWS = [
    ("#000000", "black"),
    ("#D4D7D9", "white"),
    ("#FFFFFF", "white"),
    ("#FF4500", "orange"),
]

_ARROW = {"IntegerType()": pa.int32(), "LongType()": pa.int64(), "DoubleType()": pa.float64(), "StringType()": pa.string()}


def write_placements(folder: str, rows, palette=PALETTE_ROWS) -> str:
    """rows: (timestamp text, user text, colour, coordinate)."""
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows)) if rows else [[], [], [], []]
    table = pa.table(
        {n: pa.array(list(c), pa.string()) for n, c in zip(["timestamp", "user_id", "pixel_color", "coordinate"], cols)}
    )
    pq.write_table(table, os.path.join(folder, "placement_log.parquet"))
    pal = pa.table({"pixel_color": [p[0] for p in palette], "color_name": [p[1] for p in palette]})
    pq.write_table(pal, os.path.join(folder, "palette.parquet"))
    return folder


def stamp(base: dt.datetime, seconds: float) -> str:
    """Export text of ``base + seconds`` ('YYYY-MM-DD HH:MM:SS[.fff] UTC')."""
    t = base + dt.timedelta(seconds=seconds)
    text = t.strftime("%Y-%m-%d %H:%M:%S")
    if t.microsecond:
        text += "." + f"{t.microsecond:06d}".rstrip("0")
    return text + " UTC"


def write_legs(folder: str, legs: list[dict], airports=None) -> str:
    """legs: dicts of raw flight columns; missing columns are null."""
    os.makedirs(folder, exist_ok=True)
    data = {}
    for name, typ in FLIGHT_RAW_COLUMNS:
        data[name] = pa.array([leg.get(name) for leg in legs], _ARROW[repr(typ)])
    pq.write_table(pa.table(data), os.path.join(folder, "flight_legs.parquet"))
    airports = airports or sorted({leg.get("ORIGIN_AIRPORT_ID") for leg in legs} | {leg.get("DEST_AIRPORT_ID") for leg in legs})
    pq.write_table(
        pa.table(
            {
                "airport_id": pa.array(airports, pa.int64()),
                "code": [f"A{i:02d}" for i in range(len(airports))],
                "city_market_id": pa.array(airports, pa.int64()),
                "city_name": ["Town, ST"] * len(airports),
                "state_abr": ["NY"] * len(airports),
            }
        ),
        os.path.join(folder, "airports.parquet"),
    )
    return folder


def leg(day: int, dep: str, origin: int, dest: int, dep_delay=0.0, arr_delay=0.0, tail="N1", **extra) -> dict:
    base = {
        "YEAR": 2024, "MONTH": 3, "DAY_OF_MONTH": day, "DAY_OF_WEEK": 1, "FL_DATE": f"3/{day}/2024 12:00:00 AM",
        "OP_UNIQUE_CARRIER": "ZZ", "OP_CARRIER_AIRLINE_ID": 1, "TAIL_NUM": tail, "OP_CARRIER_FL_NUM": 1,
        "ORIGIN_AIRPORT_ID": origin, "ORIGIN_CITY_MARKET_ID": origin, "ORIGIN": f"O{origin}",
        "ORIGIN_CITY_NAME": "Town, ST", "ORIGIN_STATE_ABR": "NY", "DEST_AIRPORT_ID": dest,
        "DEST_CITY_MARKET_ID": dest, "DEST": f"D{dest}", "DEST_CITY_NAME": "Town, ST", "DEST_STATE_ABR": "NY",
        "CRS_DEP_TIME": dep, "DEP_TIME": dep, "DEP_DELAY": dep_delay, "CRS_ARR_TIME": dep, "ARR_TIME": dep,
        "ARR_DELAY": arr_delay, "CANCELLED": 0.0, "DIVERTED": 0.0, "DISTANCE": 100.0,
    }
    base.update(extra)
    return base


def shuffled_bytes(df) -> int:
    """Bytes that running ``df`` writes to shuffles."""
    df.collect()

    def total(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return total(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return total(plan.plan())
        metric = plan.metrics().get("shuffleBytesWritten")
        children = plan.children()
        return (metric.get().value() if metric.isDefined() else 0) + sum(total(children.apply(i)) for i in range(children.size()))

    return total(df._jdf.queryExecution().executedPlan())
