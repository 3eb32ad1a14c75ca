"""Jobs without a fixed answer: held-out quality of the delay models, the stated error
bounds of the estimates, and internal laws of the network and canvas jobs."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import  flight_network, flights, users, window_report
from tessera.schemas import FLIGHT_KEPT_COLUMNS


@pytest.fixture(scope="module")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approximate_percentiles_within_rank_error(spark, sf001):
    p = window_report._window(spark, sf001, window_report.DEFAULT_START, window_report.DEFAULT_END, "none")
    counts = sorted(r.n for r in p.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect())
    n = len(counts)
    for r in window_report.approx_activity_percentiles(spark, sf001).collect():
        ok = [j for j, c in enumerate(counts) if c == r.pixels]
        assert any(abs(j - (n - 1) * r.prob) <= 0.01 * n for j in ok)
    values = sorted(r.ARR_DELAY for r in flights.legs(spark, sf001).where(F.col("ARR_DELAY").isNotNull()).collect())
    m = len(values)
    for r in flights.approx_arrival_delay_percentiles(spark, sf001).collect():
        ok = [j for j, v in enumerate(values) if v == r.arr_delay]
        assert any(abs(j - (m - 1) * r.prob) <= 0.005 * m for j in ok)


def test_network_components_and_scores(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    comps = flight_network.airport_network_components(spark, folder).collect()
    assert all(r.component <= r.airport_id for r in comps)
    scores = np.array([r.score for r in flight_network.delay_influence_rank(spark, folder).collect()])
    assert len(scores) == len(comps)
    assert abs(scores.sum() - 1.0) < 1e-9


def test_legs_from_csv_by_column_name(spark, sf001, scratch_dir):
    raw = flights.read_raw_legs(spark, sf001).limit(200).cache()
    needed = {*FLIGHT_KEPT_COLUMNS, "YEAR", "MONTH", "DAY_OF_MONTH"}
    unneeded = [c for c in raw.columns if c not in needed]
    path = os.path.join(scratch_dir, "extract")
    raw.drop(*unneeded).select(F.lit("a, b").alias("remark"), *reversed(raw.drop(*unneeded).columns)).write.option(
        "header", True
    ).csv(path)
    read = flights.read_legs_csv(spark, path)
    assert "remark" not in read.columns
    columns = ["FL_DATE", "TAIL_NUM", "DEP_TIME", "ARR_DELAY", "ORIGIN_AIRPORT_ID"]
    got, expected = (sorted(map(str, flights.clean_legs(x).select(columns).collect())) for x in (read, raw))
    assert got == expected
