"""Hand-built inputs for the semantic corner cases of the jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera.functions.clock import clock_minutes
from tessera.functions.flags import flag_over
from tessera.functions.text import user_key
from tessera.operators.relational import above_median, modes
from tessera.plans import  flights, placements, users, window_report
from tests.tables import leg, stamp, write_legs, write_placements

BASE = dt.datetime(2022, 4, 3, 12, 0, 0)
# Account ids below are made up for the tests.
RED = "#FF4500"


def test_window_bounds_follow_closed(spark, scratch_dir):
    folder = write_placements(scratch_dir, [(stamp(BASE, s), "u1", RED, "1,1") for s in (0, 1800, 3600)])
    counts = {
        closed: placements.window_slice(
            spark, folder, "2022-04-03 12:00", "2022-04-03 13:00", closed, output=os.path.join(scratch_dir, closed)
        ).count()
        for closed in ("both", "left", "none")
    }
    assert counts == {"both": 3, "left": 2, "none": 1}
    with pytest.raises(ValueError):
        placements.window_slice(spark, folder, "2022-04-03 13:00", "2022-04-03 13:00")


def test_timestamp_fraction_and_junk(spark, scratch_dir):
    rows = [
        ("2022-04-03 12:00:00.5 UTC", "a", RED, "1,1"),
        ("2022-04-03 12:00:00.315 UTC", "b", RED, "1,1"),
        ("2022-04-03 12:00:00 UTC", "c", RED, "1,1"),
        ("junk", "d", RED, "1,1"),
        ("2022-04-03T12:00:00Z", "e", RED, "1,1"),
        (None, "f", RED, "1,1"),
    ]
    folder = write_placements(scratch_dir, rows)
    got = {r.user_id: r.timestamp.microsecond for r in placements.placements(spark, folder).collect()}
    assert got == {"a": 500_000, "b": 315_000, "c": 0}
    report = {r.issue: r.rows for r in placements.placement_quality_report(spark, folder).collect()}
    assert report["null_timestamp"] == 1 and report["bad_timestamp"] == 2


def test_user_keys(spark):
    df = spark.createDataFrame([("u1",), (None,)], "u string")
    got = [r[0] for r in df.select(user_key("u", "md5")).collect()]
    assert got == [1028919467352495096, None]
    assert df.select(user_key("u")).collect()[1][0] is None


def test_coordinates(spark, scratch_dir):
    rows = [(stamp(BASE, 0), "a", RED, "859,766"), (stamp(BASE, 1), "b", RED, "1,2,3,4"), (stamp(BASE, 2), "c", RED, "5")]
    folder = write_placements(scratch_dir, rows)
    got = {r.user_id: (r.x, r.y) for r in placements.placements(spark, folder).collect()}
    assert got == {"a": (859, 766), "b": (1, 2)}


def test_clock_and_flags(spark):
    df = spark.createDataFrame([(t,) for t in ["5", "130", "0530", "2359", "2400", "1275", None]], "t string")
    assert [r[0] for r in df.select(clock_minutes("t")).collect()] == [5, 90, 330, 1439, 1440, None, None]
    d = spark.createDataFrame([(v,) for v in [15.0, 16.0, -3.0, None]], "v double")
    assert [r[0] for r in d.select(flag_over("v")).collect()] == [False, True, False, False]


def test_mode_ties_take_smallest(spark):
    df = spark.createDataFrame([(v,) for v in "baba"], "c string")
    row = modes(df, ["c"]).first()
    assert (row.c, row.c_count) == ("a", 2)


def test_empty_window_gives_nulls_and_zero(spark, scratch_dir):
    folder = write_placements(scratch_dir, [(stamp(BASE, 0), "a", RED, "1,1")])
    row = window_report.most_placed(spark, folder, "2022-04-04 00:00", "2022-04-04 01:00").first()
    assert tuple(row) == (None, 0, None, 0)
    assert window_report.color_ranking(spark, folder, "2022-04-04 00:00", "2022-04-04 01:00").count() == 0


def test_colours_sharing_a_name_stay_apart(spark, scratch_dir):
    rows = [(stamp(BASE, i), u, c, "1,1") for i, (u, c) in enumerate(
        [("u1", "#FFFFFF"), ("u2", "#FFFFFF"), ("u3", "#D4D7D9"), ("u4", "#D4D7D9"),
         ("u5", "#000000"), ("u6", "#000000"), ("u7", "#000000")])]
    folder = write_placements(scratch_dir, rows)
    got = [tuple(r) for r in window_report.color_ranking(spark, folder, "2022-04-03 11:00", "2022-04-03 13:00").collect()]
    assert got == [(1, "#000000", "black", 3), (2, "#D4D7D9", "white", 2), (3, "#FFFFFF", "white", 2)]


def test_session_lengths_count_opening_gaps(spark, scratch_dir):
    rows = [(stamp(BASE, s), "A", RED, "1,1") for s in (0, 300, 1200.9, 2101.9, 2200)]
    rows += [(stamp(BASE, s), "B", RED, "1,1") for s in (0, 5000)]
    rows += [(stamp(BASE, 0), "C", RED, "1,1")]
    folder = write_placements(scratch_dir, rows)
    row = window_report.session_length(spark, folder, "2022-04-03 11:00", "2022-04-03 14:00").first()
    assert row.sessions == 4
    assert row.avg_session_s == pytest.approx(1799.75)
    assert row.avg_active_s == pytest.approx(324.5)


def test_nearest_rank_percentiles(spark, scratch_dir):
    rows = []
    for user, n in (("a", 1), ("b", 2), ("c", 3), ("d", 10)):
        rows += [(stamp(BASE, i), user, RED, "1,1") for i in range(n)]
    folder = write_placements(scratch_dir, rows)
    got = dict(tuple(r) for r in window_report.activity_percentiles(spark, folder, "2022-04-03 11:00", "2022-04-03 13:00").collect())
    assert got == {0.5: 3, 0.75: 3, 0.9: 10, 0.99: 10}
    empty = window_report.activity_percentiles(spark, folder, "2022-04-05 11:00", "2022-04-05 13:00").collect()
    assert [r.pixels for r in empty] == [None] * 4


def test_first_time_users_use_whole_history(spark, scratch_dir):
    rows = [(stamp(BASE, -7200), "A", RED, "1,1"), (stamp(BASE, 60), "A", RED, "1,1"), (stamp(BASE, 120), "B", RED, "1,1")]
    folder = write_placements(scratch_dir, rows)
    assert window_report.first_time_users(spark, folder, "2022-04-03 12:00", "2022-04-03 13:00").first().users == 1


def test_cadence_rule_bounds(spark, scratch_dir):
    rows = [(stamp(BASE, 305 * i), "fast51", RED, "1,1") for i in range(51)]
    rows += [(stamp(BASE, 305 * i), "fast50", RED, "1,1") for i in range(50)]
    rows += [(stamp(BASE, 306 * i), "slow51", RED, "1,1") for i in range(51)]
    folder = write_placements(scratch_dir, rows)
    assert [r.user_id for r in users.fast_cadence_users(spark, folder).collect()] == ["fast51"]


def test_same_spot_ratio_is_strict(spark, scratch_dir):
    rows = [(stamp(BASE, i), "two", RED, f"{i % 2},0") for i in range(60)]
    rows += [(stamp(BASE, i), "three", RED, f"{i % 3},0") for i in range(60)]
    folder = write_placements(scratch_dir, rows)
    assert [r.user_id for r in users.same_spot_users(spark, folder).collect()] == ["two"]


def test_above_median_is_strict(spark):
    a = spark.createDataFrame([(v,) for v in (1, 2, 3, 10)], "n long")
    assert sorted(r.n for r in above_median(a, "n").collect()) == [3, 10]
    b = spark.createDataFrame([(v,) for v in (1, 2, 2, 2, 3)], "n long")
    assert [r.n for r in above_median(b, "n").collect()] == [3]


def test_impossible_date_fails_the_ingest(spark, scratch_dir):
    folder = write_legs(scratch_dir, [leg(1, "0800", 1, 2), leg(30, "0900", 2, 1, MONTH=2)])
    with pytest.raises(Exception):
        flights.ingest_flights(spark, folder, output=os.path.join(scratch_dir, "out")).collect()


def test_cancelled_and_diverted_legs_are_dropped(spark, scratch_dir):
    folder = write_legs(
        scratch_dir,
        [leg(1, "0800", 1, 2), leg(1, "0900", 2, 1, CANCELLED=1.0), leg(1, "1000", 1, 2, DIVERTED=1.0), leg(1, "1100", 1, 2, CANCELLED=None)],
    )
    got = flights.legs(spark, folder).select("DEP_TIME").collect()
    assert sorted(r.DEP_TIME for r in got) == [480, 660]


@pytest.mark.parametrize("subset", ["sf0.001", "odd"])
def test_window_report_equals_its_parts(spark, data_dir, subset):
    folder = os.path.join(data_dir, subset)
    row = window_report.canvas_window_report(spark, folder).first()
    ranking = window_report.color_ranking(spark, folder).orderBy("rank").collect()
    assert row.top_colors == [r.pixel_color for r in ranking]
    assert row.top_color_names == [r.color_name for r in ranking]
    s = window_report.session_length(spark, folder).first()
    assert (row.sessions, row.avg_session_s, row.avg_active_s) == (s.sessions, s.avg_session_s, s.avg_active_s)
    pct = {r.prob: r.pixels for r in window_report.activity_percentiles(spark, folder).collect()}
    assert (row.p50, row.p75, row.p90, row.p99) == (pct[0.5], pct[0.75], pct[0.9], pct[0.99])
    assert row.first_time_users == window_report.first_time_users(spark, folder).first().users


def test_ingest_keys_and_quarantine(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "odd")
    out = placements.ingest(placements.read_export(spark, folder), os.path.join(scratch_dir, "p"))
    valid = placements.placements(spark, folder)
    assert out.count() == valid.count()
    assert out.select("user_id").distinct().count() == valid.select("user_id").distinct().count()
    pairs = valid.select("user_id", placements.user_key("user_id").alias("k")).distinct()
    assert pairs.count() == pairs.select("k").distinct().count()
    rejected = placements.rejected_lines(spark, os.path.join(scratch_dir, "p"))
    assert rejected.count() + out.count() == placements.read_export(spark, folder).count()
    assert rejected.where(F.col("reject_reason").isNull()).count() == 0
    assert "day" not in out.columns and os.path.isdir(os.path.join(scratch_dir, "p"))


def test_parsers_take_exact_texts_only(spark):
    from pyspark.sql import functions as F

    from tessera.functions.clock import clock_minutes
    from tessera.functions.text import coordinate_parts_ok
    from tessera.functions.timestamps import parse_utc_export

    row = spark.range(1).select(
        clock_minutes(F.lit("530\n")), parse_utc_export(F.lit("+12022-04-03 15:00:00 UTC")), coordinate_parts_ok(F.lit("1,2\n"))
    )
    assert not any(row.first())


def test_window_bounds_in_other_zones_are_the_same_instants():
    import datetime as dt

    from tessera.functions.timestamps import to_instant

    there = dt.datetime(2022, 4, 3, 17, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    assert to_instant(there).isoformat() == to_instant("2022-04-03 15:00").isoformat()
