"""Laws the jobs must satisfy on the given tables, independent of exact values."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.plans import  placements, users, window_report
from tests.compare import same_rows


def _folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_adjacent_slices_partition_the_placements(spark, data_dir, scratch_dir):
    folder = _folder(data_dir)
    a = placements.window_slice(spark, folder, "2022-04-02 00:00", "2022-04-02 12:00", output=os.path.join(scratch_dir, "a")).count()
    b = placements.window_slice(spark, folder, "2022-04-02 12:00", "2022-04-03 00:00", output=os.path.join(scratch_dir, "b")).count()
    ab = placements.window_slice(spark, folder, "2022-04-02 00:00", "2022-04-03 00:00", output=os.path.join(scratch_dir, "ab")).count()
    assert a + b == ab


def test_session_parts_add_up_to_all_gaps(spark, data_dir):
    folder = _folder(data_dir)
    s = users.user_sessions(spark, folder).groupBy("user_id").agg(
        (F.sum("active_s") + F.coalesce(F.sum("idle_before_s"), F.lit(0))).alias("t"), F.sum("placements").alias("n")
    )
    g = users.user_event_gaps(spark, folder).groupBy("user_id").agg(
        F.coalesce(F.sum("gap_s"), F.lit(0)).alias("t"), F.count(F.lit(1)).alias("n")
    )
    assert same_rows([tuple(r) for r in s.collect()], [tuple(r) for r in g.collect()])[0]


def test_hourly_new_users_cover_every_user(spark, data_dir):
    folder = _folder(data_dir)
    hourly = users.hourly_active_users(spark, folder)
    assert hourly.where(F.col("new_users") > F.col("users")).count() == 0
    total_new = hourly.agg(F.sum("new_users")).first()[0]
    assert total_new == placements.placements(spark, folder).select("user_id").distinct().count()
    retention = users.user_retention_by_first_hour(spark, folder).where(F.col("offset_h") == 0)
    assert sorted((r.cohort, r.users) for r in retention.collect()) == sorted(
        (r.hour, r.new_users) for r in hourly.where(F.col("new_users") > 0).collect()
    )


def test_results_do_not_depend_on_shuffle_partitions(spark, data_dir):
    folder = _folder(data_dir)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append(
            (
                [tuple(r) for r in window_report.canvas_window_report(spark, folder).collect()],
                [tuple(r) for r in users.fast_cadence_users(spark, folder).collect()],
            )
        )
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert same_rows(results[0][0], results[1][0])[0]
    assert same_rows(results[0][1], results[1][1])[0]
