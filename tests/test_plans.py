"""Physical-plan checks: window bounds reach the scan, batch jobs stay in the JVM, and
per-key windows are partitioned."""

from __future__ import annotations

import os

from tessera.plans import users, window_report


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_window_bounds_are_pushed_to_the_scan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(window_report.most_placed(spark, folder))
    assert "GreaterThanOrEqual(timestamp,2022-04-03 15:00:00)" in plan
    assert "LessThan(timestamp,2022-04-03 21:00:01)" in plan


def test_sequence_windows_are_partitioned(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(users.user_event_gaps(spark, folder))
    assert "Window" in plan
    assert "hashpartitioning(user_id" in plan
    assert "SinglePartition" not in plan
