"""The stored delay study after deliveries in any order, on small made-up extracts."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from tessera.plans.delay_refresh import create_store, deliver_month, stored_rates
from tessera.plans.flights import read_raw_legs
from tests.tables import leg, write_legs

LATE = {"dep_delay": 30.0, "arr_delay": 30.0}


def deliver(spark, scratch_dir, name, month, rows):
    raw = read_raw_legs(spark, write_legs(os.path.join(scratch_dir, name), [{**r, "MONTH": month} for r in rows]))
    return deliver_month(spark, raw, os.path.join(scratch_dir, "store"), 2024, month)


def rates(spark, scratch_dir):
    found = stored_rates(spark, os.path.join(scratch_dir, "store")).collect()
    return {(r.month, r.airport_id): (r.departures, r.late_departures, r.source_delays) for r in found}


def test_deliveries_change_only_what_they_affect(spark, scratch_dir):
    create_store(spark, os.path.join(scratch_dir, "store"))
    assert rates(spark, scratch_dir) == {}
    march = [leg(30, "0900", 1, 2), leg(31, "0900", 2, 3), leg(31, "0900", 9, 3, tail=None, **LATE), leg(31, "0930", 9, 3, tail=None, **LATE)]
    assert deliver(spark, scratch_dir, "march", 3, march) == [202403]
    # N1 doesn't fly in April, so its first leg of May follows the last one of March.
    assert deliver(spark, scratch_dir, "april", 4, [leg(1, "0900", 5, 6, tail="N2", **LATE)]) == [202404]
    assert deliver(spark, scratch_dir, "may", 5, [leg(1, "0900", 3, 4, **LATE), leg(2, "0900", 4, 1, **LATE)]) == [202405]
    first = {(3, 1): (1, 0, 0), (3, 2): (1, 0, 0), (3, 9): (2, 2, 0), (4, 5): (1, 1, 0), (5, 3): (1, 1, 1), (5, 4): (1, 1, 0)}
    assert rates(spark, scratch_dir) == first

    # The same month again changes nothing; a corrected last leg reaches May, but not April.
    assert deliver(spark, scratch_dir, "again", 3, march) == [202403]
    assert rates(spark, scratch_dir) == first
    corrected = [march[0], leg(31, "0900", 2, 3, **LATE)]
    assert deliver(spark, scratch_dir, "corrected", 3, corrected) == [202403, 202405]
    changed = {k: v for k, v in first.items() if k != (3, 9)} | {(3, 2): (1, 1, 1), (5, 3): (1, 1, 0)}
    assert rates(spark, scratch_dir) == changed

    # An earlier month comes late: N2 had arrived on time before its leg in April.
    assert deliver(spark, scratch_dir, "february", 2, [leg(1, "0900", 7, 5, tail="N2")]) == [202402, 202404]
    assert rates(spark, scratch_dir) == changed | {(2, 7): (1, 0, 0), (4, 5): (1, 1, 1)}
    # A month whose legs were all cancelled is empty, and May's first leg has none before it.
    assert deliver(spark, scratch_dir, "cancelled", 3, [leg(1, "0900", 1, 2, CANCELLED=1.0)]) == [202403, 202405]
    assert rates(spark, scratch_dir) == {(2, 7): (1, 0, 0), (4, 5): (1, 1, 1), (5, 3): (1, 1, 0), (5, 4): (1, 1, 0)}


def test_rows_of_another_month_fail_and_change_nothing(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    create_store(spark, store)
    raw = read_raw_legs(spark, write_legs(os.path.join(scratch_dir, "mixed"), [leg(1, "0900", 1, 2), leg(1, "0900", 1, 2, MONTH=4)]))
    with pytest.raises(PySparkException, match="outside 2024-3"):
        deliver_month(spark, raw, store, 2024, 3)
    assert rates(spark, scratch_dir) == {}
