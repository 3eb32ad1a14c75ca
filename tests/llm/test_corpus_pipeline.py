"""The whole pipeline on the smallest tables with some documents planted by the test."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_planted_documents(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(source, "documents.parquet"))
    item = spark.read.parquet(os.path.join(source, "benchmark.parquet")).orderBy(F.length("text").desc()).first().text
    # Made-up texts: one that stays, its near copy, a benchmark item between other words, and odd ones.
    plain = " ".join(f"word{k} stays{k * k}" for k in range(200))
    planted = [
        (10**9, plain), (10**9, plain), (10**9 + 1, plain + " more"), (10**9 + 2, f"before this {item} and after"),
        (10**9 + 3, None), (10**9 + 4, ""),
    ]
    rows = spark.createDataFrame(planted, "doc_id long, text string")
    # Column names that operators might use inside.
    both = docs.unionByName(rows, allowMissingColumns=True).withColumns({"cuts": F.lit(1), "passages_": F.lit("x"), "score": F.lit(0.5)})
    both.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    for name in ("labels", "benchmark"):
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))

    found = corpus_pipeline.run(spark, scratch_dir).toPandas()
    ids = set(found["doc_id"])
    assert {10**9, 10**9 + 3, 10**9 + 4} <= ids and not {10**9 + 1, 10**9 + 2} & ids
    assert not found.duplicated(["doc_id", "piece"]).any()
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 2048
