"""Session settings shared by every job."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Every timestamp in these datasets is a UTC instant and the hour buckets are UTC
    hours, so jobs set the zone before they build expressions that depend on it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    Jobs that cut lineage or keep streaming progress write there. The location comes
    from ``spark.checkpoint.dir``, which the cluster sets to storage every executor can
    reach; a job never falls back to a machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running this job"
        )
    return os.path.join(base, *parts, uuid.uuid4().hex)


def build_session(app: str = "tessera", master: str | None = None) -> SparkSession:
    """A session with the settings these jobs are tuned for (AQE, UTC, no UI)."""
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
