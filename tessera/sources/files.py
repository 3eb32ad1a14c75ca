"""CSV and Parquet sources and sinks."""

from __future__ import annotations

import fnmatch
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def scan_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | None = None,
    columns: Sequence[str] | None = None,
    enforce_header: bool = True,
) -> DataFrame:
    """Read headed CSV whose fields may contain quoted commas.

    With a schema, ``enforce_header`` makes Spark check every file's header against the
    schema's names and order (a file with a different header fails). Without a schema
    every column is read as text, by header name, so wide extracts can be narrowed with
    ``columns`` and cast afterwards.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", not enforce_header)
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    return df.select(*columns) if columns else df


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def csv_headers(spark: SparkSession, pattern: str) -> dict[str, tuple[str, ...]]:
    """Column names of every CSV file that matches ``pattern``, exactly as its header has them.

    Spark lists the files and reads the first line of each, a few files at a time.
    """
    found = spark.read.format("binaryFile").load(pattern).select("path").orderBy("path").collect()
    paths = [row.path for row in found]

    def header(path: str) -> tuple[str, ...]:
        return tuple(spark.read.option("header", True).option("escape", '"').csv(path).columns)

    with ThreadPoolExecutor(8) as pool:
        return dict(zip(paths, pool.map(header, paths)))


def scan_csv_by_name(spark: SparkSession, pattern: str, schema: T.StructType) -> DataFrame:
    """Headed CSV files whose columns may come in another order, or among others, in each file.

    Columns are taken by exact name. A file that lacks one of the schema's fails the job before
    anything is read. Files of one layout are scanned together. Empty fields are null.
    """
    layouts: dict[tuple[str, ...], list[str]] = {}
    for path, header in csv_headers(spark, pattern).items():
        missing = [name for name in schema.names if name not in header]
        if missing:
            raise ValueError(f"{path} has no column {', '.join(missing)}")
        layouts.setdefault(header, []).append(path)
    if not layouts:
        raise ValueError(f"no file matches {pattern}")
    types = {f.name: f.dataType for f in schema}
    tables = [
        scan_csv(spark, paths, T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header]), schema.names)
        for header, paths in layouts.items()
    ]
    return reduce(DataFrame.unionByName, tables)


def sink_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write a Parquet table, replacing old output. Timestamps are written as microseconds
    (not INT96) so later reads can prune on them."""
    df.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def sink_csv(df: DataFrame, path: str) -> str:
    """Write headed CSV (a folder of part files, each with the header), replacing old output."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
    return path


def _inside_pattern(output: str, pattern: str) -> bool:
    """True when writing to ``output`` would feed a later read of ``pattern`` or overwrite
    the folder the pattern reads from."""
    out = os.path.normpath(output)
    pat = os.path.normpath(pattern)
    base = pat
    while any(ch in base for ch in "*?[{"):
        base = os.path.dirname(base)
    return (
        fnmatch.fnmatch(out, pat)
        or fnmatch.fnmatch(os.path.join(out, "part-00000.csv"), pat)
        or base == out
        or base.startswith(out.rstrip(os.sep) + os.sep)
    )


def concat_csv(
    spark: SparkSession,
    pattern: str,
    schema: T.StructType,
    output: str | None = None,
) -> DataFrame:
    """Union every headed CSV matching ``pattern`` by position, keeping repeated rows.

    Each file's header must equal the schema's names in order and letter case, otherwise the
    job fails.
    With ``output``, the union is written as one headed CSV data set (replacing old output);
    an output path that the input pattern would match is refused, so a second run cannot
    read its own result.
    """
    if output is not None and _inside_pattern(output, pattern):
        raise ValueError(f"output {output!r} lies inside the input pattern {pattern!r}")
    for path, header in csv_headers(spark, pattern).items():
        if header != tuple(schema.names):
            raise ValueError(f"the header of {path} differs: {', '.join(header)}")
    df = scan_csv(spark, pattern, schema=schema, enforce_header=True)
    if output is None:
        return df
    sink_csv(df, output)
    return scan_csv(spark, output, schema=schema, enforce_header=True)
