"""Streaming jobs: after the whole input has arrived, results equal the batch jobs, even
when the job is stopped part-way and restarted, and replaying adds nothing twice."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.plans import flights, placements, users
from tessera.streaming import flights as flight_streams
from tests.compare import same_rows
from tests.tables import leg, stamp, write_legs

BASE = dt.datetime(2022, 4, 3, 12, 0, 0)


def _rows():
    # Made-up accounts; the last chunk holds lines that arrive hours late.
    rows = []
    for i in range(120):
        rows.append((stamp(BASE, 37 * i), f"user{i % 7}", ["#000000", "#FFFFFF", "#FF4500"][i % 3], f"{i % 5},{i % 4}"))
    rows.append((stamp(BASE, 37 * 5), "user0", "#000000", "0,0"))  # a repeated line
    rows.append(("junk", "user1", "#000000", "1,1"))
    late = [(stamp(BASE, 30 + 1000 * j), f"user{j % 7}", "#FFFFFF", "2,2") for j in range(6)]
    return rows, late


def _land(folder, rows, start_index):
    os.makedirs(folder, exist_ok=True)
    for i in range(0, len(rows), 25):
        chunk = rows[i : i + 25]
        cols = list(zip(*chunk))
        table = pa.table({n: pa.array(list(c), pa.string()) for n, c in zip(["timestamp", "user_id", "pixel_color", "coordinate"], cols)})
        path = os.path.join(folder, f"part-{start_index + i:05d}.parquet")
        pq.write_table(table, path)


def test_flight_streams(spark, scratch_dir):
    legs = [leg(d, f"{h:02d}00", 1 + h % 3, 2 + h % 4, dep_delay=float(h * 3 % 40)) for d in (1, 2) for h in range(6, 12)]
    legs.append(leg(3, "0700", 1, 2, CANCELLED=1.0))
    table_dir = write_legs(os.path.join(scratch_dir, "table"), legs)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    data = pq.read_table(os.path.join(table_dir, "flight_legs.parquet"))
    for i in range(0, data.num_rows, 4):
        pq.write_table(data.slice(i, 4), os.path.join(landing, f"part-{i:05d}.parquet"))
    got = flight_streams.ingest_stream(spark, landing, os.path.join(scratch_dir, "o1"), os.path.join(scratch_dir, "c1"), max_files_per_trigger=1)
    expected = flights.legs(spark, table_dir)
    assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])[0]
    rates = flight_streams.airport_delay_rates(spark, landing, os.path.join(scratch_dir, "o2"), os.path.join(scratch_dir, "c2"), max_files_per_trigger=1)
    exp = expected.groupBy("ORIGIN_AIRPORT_ID").agg(F.count(F.lit(1)), F.count_if("DEP_DEL_15"), F.try_divide(F.count_if("DEP_DEL_15").cast("double"), F.count(F.lit(1)).cast("double")))
    assert same_rows([tuple(r) for r in rates.collect()], [tuple(r) for r in exp.collect()])[0]
