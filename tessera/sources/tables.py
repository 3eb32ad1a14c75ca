"""Named tables inside a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.files import scan_parquet


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of part files)."""
    return scan_parquet(spark, os.path.join(folder, f"{name}.parquet"))

