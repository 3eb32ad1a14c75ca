"""The generic operators on small inputs built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import cleaning
from tessera.operators.relational import distinct_counts, join_on, label_colors, phase_filter, time_window, top_k, value_counts
from tessera.operators.sequences import event_gaps, first_per_key, min_group_size, sessionize, with_previous

UTC = dt.timezone.utc


def test_cleaning_steps(spark):
    df = spark.createDataFrame(
        [("2022-04-03 12:00:00.5 UTC", "u1", "859,766,1,2", "#FF8000", 2024, 2, 29, "0530", 1.0, 16.0)],
        "ts string, u string, c string, col string, yr int, m int, d int, t string, f double, delay double",
    )
    out = cleaning.parse_timestamps(df, "ts")
    out = cleaning.hash_ids(out, "u", method="md5")
    out = cleaning.split_coordinates(out, "c")
    out = cleaning.assemble_date(out, "yr", "m", "d", "day")
    out = cleaning.parse_hhmm(out, ["t"])
    out = cleaning.to_flags(out, ["f"])
    out = cleaning.flag_over(out, "delay", "late")
    out = cleaning.decode_colors(out, "col")
    out = cleaning.project(out, drop=["yr", "m", "d"])
    r = out.first()
    assert r.ts == dt.datetime(2022, 4, 3, 12, 0, 0, 500000)
    assert (r.x, r.y, r.day, r.t, r.f, r.late) == (859, 766, dt.date(2024, 2, 29), 330, True, True)
    assert (r.r, r.g, r.b) == (1.0, pytest.approx(128 / 255), 0.0)
    assert "m" not in out.columns


def test_strict_parsers_fail(spark):
    bad = spark.createDataFrame([("junk", "5")], "ts string, c string")
    with pytest.raises(Exception):
        cleaning.parse_timestamps(bad, "ts", strict=True).collect()
    with pytest.raises(Exception):
        cleaning.split_coordinates(bad, "c").collect()
    lenient = cleaning.split_coordinates(bad, "c", strict=False).first()
    assert (lenient.x, lenient.y) == (5, None)
    assert cleaning.parse_timestamps(bad, "ts").first().ts is None


def test_windows_and_sequences(spark):
    t0 = dt.datetime(2022, 4, 3, 12, tzinfo=UTC)
    rows = [("a", t0), ("a", t0 + dt.timedelta(seconds=100.5)), ("a", t0 + dt.timedelta(seconds=1100)), ("b", t0)]
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    gaps = {(r.k, r.ts): r.gap_s for r in event_gaps(df, "k", "ts").collect()}
    assert sorted(gaps.values(), key=lambda v: (v is None, v)) == [100, 999, None, None]
    sessions = sorted((r.k, r.session) for r in sessionize(df, "k", "ts").collect())
    assert sessions == [("a", 1), ("a", 1), ("a", 2), ("b", 1)]
    prev = with_previous(df, "k", ["ts"], "ts", "prev_ts")
    assert prev.count() == 2
    assert min_group_size(df, ["k"], 2).count() == 3
    first = {r.k: r.ts for r in first_per_key(df, ["k"], [F.col("ts")]).collect()}
    assert first == {"a": t0.replace(tzinfo=None), "b": t0.replace(tzinfo=None)}
    assert time_window(df, "ts", "2022-04-03 12:00", "2022-04-03 12:05", "none").count() == 1
    assert phase_filter(df.withColumn("x", F.lit(1001)).withColumn("y", F.lit(0)), "ts", (("x > 1000", "2022-04-03 12:01:00"),)).count() == 2


def test_aggregates_and_joins(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), ("b", "y"), ("b", "y")], "k string, v string")
    assert {r.k: r.n for r in distinct_counts(df, ["k"], "v", "n", count_null=True).collect()} == {"a": 2, "b": 1}
    assert {r.k: r.n for r in distinct_counts(df, ["k"], "v", "n").collect()} == {"a": 1, "b": 1}
    counts = value_counts(df, ["k"], "n")
    assert [tuple(r) for r in top_k(counts, "n", ["k"], 1).collect()] == [("a", 2)]
    other = spark.createDataFrame([("a", 1)], "key string, w int")
    assert join_on(df, other, "k", "key").columns == ["k", "v", "w"]
    pal = spark.createDataFrame([("x", "ex")], "pixel_color string, color_name string")
    named = label_colors(df.withColumnRenamed("v", "pixel_color"), pal)
    assert sorted((r.pixel_color, r.color_name) for r in named.collect() if r.pixel_color) == [("x", "ex"), ("y", None), ("y", None)]


def test_nearest_quantiles_against_sorting(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    from tessera.operators.quantiles import nearest_quantiles

    rng = random.Random(9)
    probs = (0.0, 0.1, 0.5, 0.75, 0.9, 0.99, 1.0)
    for size in (1, 2, 7, 300):
        values = [rng.choice([rng.randint(-5, 5), rng.randint(0, 1000)]) for _ in range(size)]
        df = spark.createDataFrame([(v,) for v in values], "v long")
        got = {r.prob: r.v for r in nearest_quantiles(df, "v", probs, buckets=4).collect()}
        ordered = sorted(values)
        for p in probs:
            i = int((Decimal(size - 1) * Decimal(str(p))).quantize(Decimal(1), rounding=ROUND_HALF_UP))
            assert got[p] == ordered[i]
    empty = spark.createDataFrame([], "v long")
    assert [r.v for r in nearest_quantiles(empty, "v", (0.5,)).collect()] == [None]
