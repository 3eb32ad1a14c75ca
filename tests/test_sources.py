"""CSV and Parquet sources and sinks, and the monthly concatenation rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from tessera.sources.files import concat_csv, scan_csv, scan_csv_by_name, sink_csv, sink_parquet

SCHEMA = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("name", T.StringType()), T.StructField("v", T.DoubleType())])


def _write(path, text):
    with open(path, "w") as f:
        f.write(text)


def test_concat_keeps_repeats_and_quoted_commas(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    _write(os.path.join(src, "m1.csv"), 'a,name,v\n1,"Town, ST",1.5\n2,x,\n')
    _write(os.path.join(src, "m2.csv"), 'a,name,v\n2,x,\n3,"Other, ST",2.0\n')
    out = os.path.join(scratch_dir, "out")
    got = concat_csv(spark, os.path.join(src, "*.csv"), SCHEMA, output=out)
    assert sorted(tuple(r) for r in got.collect()) == [(1, "Town, ST", 1.5), (2, "x", None), (2, "x", None), (3, "Other, ST", 2.0)]
    # Replacing old output: a second run gives the same rows, not twice as many.
    again = concat_csv(spark, os.path.join(src, "*.csv"), SCHEMA, output=out)
    assert again.count() == 4


def test_concat_rejects_a_different_header(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    _write(os.path.join(src, "m1.csv"), "a,name,v\n1,x,1.0\n")
    _write(os.path.join(src, "m2.csv"), "name,a,v\ny,2,2.0\n")
    with pytest.raises(Exception):
        concat_csv(spark, os.path.join(src, "*.csv"), SCHEMA, output=os.path.join(scratch_dir, "out")).collect()


def test_concat_compares_letter_case(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    _write(os.path.join(src, "m1.csv"), "a,name,v\n1,x,1.0\n")
    _write(os.path.join(src, "m2.csv"), "A,name,v\n2,y,2.0\n")
    with pytest.raises(ValueError, match="m2.csv"):
        concat_csv(spark, os.path.join(src, "*.csv"), SCHEMA)


def test_columns_are_mapped_file_by_file(spark, scratch_dir):
    _write(os.path.join(scratch_dir, "m1.csv"), 'a,name,v\n1,"Town, ST",1.5\n2,,\n')
    _write(os.path.join(scratch_dir, "m2.csv"), "v,note,name,a\n2.5,later,x,3\n")
    pattern = os.path.join(scratch_dir, "*.csv")
    found = scan_csv_by_name(spark, pattern, SCHEMA).collect()
    assert sorted(map(tuple, found)) == [(1, "Town, ST", 1.5), (2, None, None), (3, "x", 2.5)]
    _write(os.path.join(scratch_dir, "m3.csv"), "a,Name,v\n4,x,1.0\n")
    with pytest.raises(ValueError, match="m3.csv has no column name"):
        scan_csv_by_name(spark, pattern, SCHEMA)


def test_concat_refuses_output_inside_input(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    _write(os.path.join(src, "m1.csv"), "a,name,v\n1,x,1.0\n")
    for bad in (os.path.join(src, "all.csv"), src, scratch_dir):
        with pytest.raises(ValueError):
            concat_csv(spark, os.path.join(src, "*.csv"), SCHEMA, output=bad)


def test_csv_and_parquet_round_trips(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a, b", 0.5), (2, None, None)], SCHEMA)
    csv_path = sink_csv(df, os.path.join(scratch_dir, "csv"))
    back = scan_csv(spark, csv_path, schema=SCHEMA)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    pq_path = sink_parquet(df, os.path.join(scratch_dir, "pq"), partition_by=["a"])
    assert sorted(tuple(r) for r in spark.read.parquet(pq_path).select("a", "name", "v").collect()) == sorted(
        tuple(r) for r in df.collect()
    )


def test_placement_export_from_csv(spark, scratch_dir):
    from tessera.plans.placements import read_export_csv, valid_placements

    path = os.path.join(scratch_dir, "export.csv")
    # Made-up export lines: a fractional time, a whole second, a rectangle and a junk time.
    _write(
        path,
        "timestamp,user_id,pixel_color,coordinate\n"
        '2022-04-03 12:00:00.25 UTC,abc==,#000000,"1,2"\n'
        '2022-04-03 12:00:01 UTC,def==,#FFFFFF,"3,4,5,6"\n'
        'later,ghi==,#FFFFFF,"7,8"\n',
    )
    rows = sorted((r.user_id, r.x, r.y) for r in valid_placements(read_export_csv(spark, path)).collect())
    assert rows == [("abc==", 1, 2), ("def==", 3, 4)]
