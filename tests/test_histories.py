"""How the canvas and the delays came about, on small hand-worked tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tessera.operators.relational import top_k
from tessera.plans import canvas_history, placements, window_report
from tests.tables import stamp, write_placements

BASE = dt.datetime(2022, 4, 3, 12)
BLACK, RED, WHITE = "#000000", "#FF4500", "#FFFFFF"


def test_cells_without_scripted_accounts(spark, scratch_dir):
    # Made-up accounts: "script" hammers the cell 1,1 and once repaints 2,2.
    rows = [(stamp(BASE, 10 * k), "script", RED, "1,1") for k in range(1, 60)]
    rows += [(stamp(BASE, 0), "a", BLACK, "2,2"), (stamp(BASE, 900), "script", RED, "2,2"), (stamp(BASE, 5), "b", WHITE, "3,3")]
    found = canvas_history.canvas_without_scripts(spark, write_placements(scratch_dir, rows)).collect()
    assert sorted(map(tuple, found)) == [
        (1, 1, RED, None, 59, 59), (2, 2, RED, BLACK, 2, 1), (3, 3, WHITE, WHITE, 1, 0),
    ]


def test_placements_stand_until_the_next(spark, scratch_dir):
    rows = [
        (stamp(BASE, 0), "a", RED, "1,1"),
        (stamp(BASE, 0), "a", RED, "1,1"),  # a repeated line
        (stamp(BASE, 1.5), "b", RED, "1,1"),
        (stamp(BASE, 1.5), "c", WHITE, "1,1"),  # the same time: the smaller colour comes last
        (stamp(BASE, 9001.5), "b", RED, "1,1"),  # hours later, in another slice of time
        (stamp(BASE, 0), "c", RED, "2,2"),
    ]
    found = canvas_history.pixel_survival(spark, write_placements(scratch_dir, rows)).collect()
    assert sorted(map(tuple, found)) == [("a", 1, 0, 1, 1.5), ("b", 2, 1, 0, 9000.0), ("c", 2, 1, 1, 0.0)]


def test_report_is_the_same_from_raw_and_stored_placements(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    raw, pal = placements.placements(spark, folder), placements.palette(spark, folder)
    window = window_report.DEFAULT_START, window_report.DEFAULT_END
    assert window_report.window_summary(raw, pal, *window).first() == window_report.canvas_window_report(spark, folder).first()


def test_ranks_of_the_top_rows(spark):
    table = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5)], "k string, n int")
    assert [tuple(r) for r in top_k(table, "n", ["k"], 2, "rank").collect()] == [(1, "c", 5), (2, "a", 2)]
