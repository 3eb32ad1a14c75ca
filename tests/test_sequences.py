"""Splitting hot keys into time slices must not change any sequence result."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions.timestamps import whole_seconds_between
from tessera.operators.sequences import ordered_steps

BASE = dt.datetime(2022, 4, 3, tzinfo=dt.timezone.utc)


def _gap(prev, cur):
    return whole_seconds_between(prev["ts"], cur["ts"])


def _opens(prev, cur):
    return F.when(prev["ts"].isNull() | (whole_seconds_between(prev["ts"], cur["ts"]) > 900), 1).otherwise(0)


def _brute(df):
    w = Window.partitionBy("k").orderBy("ts", "c")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    out = df.withColumn("seq", F.row_number().over(w)).withColumn("prev_ts", F.lag("ts").over(w))
    out = out.withColumn("gap", whole_seconds_between(F.col("prev_ts"), F.col("ts")))
    out = out.withColumn("opens", F.when(F.col("prev_ts").isNull() | (F.col("gap") > 900), 1).otherwise(0))
    return out.withColumn("cum_gap", F.coalesce(F.sum("gap").over(run), F.lit(0))).withColumn("cum_opens", F.sum("opens").over(run))


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 20_000_000_000), st.sampled_from(["x", "y"])),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_split_equals_plain_window(spark, rows):
    data = [(k, BASE + dt.timedelta(microseconds=us), c) for k, us, c in rows]
    df = spark.createDataFrame(data, "k string, ts timestamp, c string")
    split = ordered_steps(
        df, ["k"], ["ts", "c"], carry=["ts"], terms={"gap": _gap, "opens": _opens}, slice_s=900
    )
    plain = ordered_steps(df, ["k"], ["ts", "c"], carry=["ts"], terms={"gap": _gap, "opens": _opens})
    cols = ["k", "ts", "c", "seq", "prev_ts", "gap", "opens", "cum_gap", "cum_opens"]
    expected = sorted(tuple(r) for r in _brute(df).select(*cols).collect())
    assert sorted(tuple(r) for r in split.select(*cols).collect()) == expected
    assert sorted(tuple(r) for r in plain.select(*cols).collect()) == expected


def test_hot_key_is_split_into_slices(spark):
    data = [("hot", BASE + dt.timedelta(minutes=7 * i), "x") for i in range(40)] + [("cold", BASE, "x")]
    df = spark.createDataFrame(data, "k string, ts timestamp, c string")
    out = ordered_steps(df, ["k"], ["ts", "c"], carry=["ts"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(k" in plan and "_slice" in plan
    got = out.where(F.col("k") == "hot").orderBy("seq").select("seq").collect()
    assert [r.seq for r in got] == list(range(1, 41))


def test_rows_without_a_time_come_first_and_without_a_key_have_no_sequence(spark):
    data = [("a", BASE, "x"), ("a", None, "y"), ("a", BASE + dt.timedelta(hours=5), "z"), (None, BASE, "x")]
    df = spark.createDataFrame(data, "k string, ts timestamp, c string")
    got = ordered_steps(df, ["k"], ["ts"], carry=["c"]).orderBy("seq").select("seq", "c", "prev_c").collect()
    assert [tuple(r) for r in got] == [(1, "y", None), (2, "x", "y"), (3, "z", "x")]
