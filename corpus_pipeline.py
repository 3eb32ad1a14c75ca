"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder) that works on all documents that the stage
before it kept. Null and empty texts are clean documents: they pass every stage and are packed
as an end mark. ``run`` writes each one's result to the cluster's shared folder and reads it
again, so a lost executor costs no more than its own stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import with_benchmark_passages
from tessera.llm.line_dedup import drop_repeated_lines
from tessera.llm.packing import pack_documents
from tessera.llm.similarity_join import near_duplicates
from tessera.llm.toxicity import fit_toxicity, toxicity_score
from tessera.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score under 0.7, by a model fitted on the labels table."""
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    model = fit_toxicity(docs.select("doc_id", "text"), labels.select("doc_id", "toxic"))
    return docs.where(toxicity_score("text", model) < 0.7)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents less the runs of lines that occurred before; those with nothing left go."""
    cut = drop_repeated_lines(docs).where("n_removed = 0 or trim(both ' \\t\\n\\r' from text) <> ''")
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(
        docs.columns
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of linked near duplicates the document with the smallest id; all others, too.

    A row that repeats an id and its text goes. Different texts under one id are one document
    to this stage: a link of either drops both.
    """
    linked = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    # The join has brought all rows of an id together, so repeats cost no further shuffle.
    return docs.join(linked.hint("merge"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a near copy of a benchmark item."""
    benchmark = spark.read.parquet(os.path.join(folder, "benchmark.parquet"))
    return with_benchmark_passages(docs, benchmark).where("size(passages) = 0").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents, each placed in a sequence of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder; returns the packed pieces."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        path = shared_dir(spark, "corpus", name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
