"""Jobs with a row per user shuffle short rows, not the long ids of the export."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from tests.tables import shuffled_bytes, stamp, write_placements
from tessera.operators.sequences import ordered_steps, step_totals
from tessera.plans import canvas_history, placements, users

ROWS = 12_000


@pytest.fixture(scope="module")
def long_ids(spark, tmp_path_factory):
    """Placements of 400 users, whose 128-character ids are made up for the test."""
    base = dt.datetime(2022, 4, 2, 12)
    names = [hashlib.sha512(str(k).encode()).hexdigest() for k in range(400)]
    rows = [(stamp(base, 7 * i % 90_000), names[i * i % 397], f"#{i % 7:06d}", f"{i % 83},{i % 71}") for i in range(ROWS)]
    return placements.placements(spark, write_placements(str(tmp_path_factory.mktemp("long_ids")), rows))


@pytest.mark.parametrize("job", [canvas_history.survival, users.irregular, users.behaviour_profiles, users.activity])
def test_bytes_shuffled_a_placement(long_ids, job):
    assert shuffled_bytes(job(long_ids)) < 110 * ROWS


def test_step_totals_equal_the_sums_of_ordered_steps(long_ids):
    terms = {"gaps": users._gap, "opens": users._opens(900)}
    steps = ordered_steps(long_ids, ["user_id"], users.USER_ORDER, carry=["timestamp"], terms=terms)
    sums = steps.groupBy("user_id").agg(
        F.count(F.lit(1)), F.min("timestamp"), F.max("timestamp"), F.coalesce(F.sum("gaps"), F.lit(0)), F.sum("opens")
    )
    assert sorted(step_totals(long_ids, ["user_id"], "timestamp", terms).collect()) == sorted(sums.collect())
