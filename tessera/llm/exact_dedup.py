"""Exact copies among documents, however many rows share one text.

Copies are merged in three steps, so that no task ever sees all rows of one text: Spark's
partial aggregation merges them where they are read, then rows meet by digest and salt, and
last the winners of all salts meet by digest. The whole text is a grouping key throughout, so
each step compares full contents and a digest only decides where texts meet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space, which does not count in comparisons.
SPACE = " \t\n\x0b\f\r"
#: Parts that the rows of one text are dealt into before they meet.
SALTS = 64

DOCUMENT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
  FROM documents
), g AS (
  SELECT *, first_value(doc_id) OVER (PARTITION BY content ORDER BY n DESC, doc_id) AS keep_id,
         count(*) OVER (PARTITION BY content) AS group_size
  FROM t
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256 FROM g
"""


def exact_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256): every document and the copy that stays.

    ``docs`` has a ``doc_id`` and a string ``text``. Texts are equal when they are the same
    without white space; null is empty. The copy with the most characters stays, of equally long
    ones that with the smallest id (null first). ``group_size`` counts rows. A row that repeats
    another's id and text is the same document: both count, and the result has it once.
    """
    texts = docs.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
        F.translate(F.coalesce("text", F.lit("")), SPACE, "").alias("content"),
    ).select(
        "doc_id",
        "n_chars",
        "content",
        F.sha2("content", 256).alias("text_sha256"),
        F.pmod(F.xxhash64("doc_id", "n_chars"), F.lit(salts)).cast("int").alias("salt"),
    )
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), "doc_id"))
    salted = texts.groupBy("text_sha256", "salt", "content").agg(best.alias("best"), F.count("*").alias("n"))
    groups = salted.groupBy("text_sha256", "content").agg(
        F.min("best").alias("best"), F.sum("n").alias("group_size"), F.collect_set("salt").alias("salts")
    )
    # The documents learn their group's winner salt by salt, too.
    found = groups.select("text_sha256", F.explode("salts").alias("salt"), "best", "group_size")
    members = texts.select("text_sha256", "salt", "doc_id", "n_chars").repartition("text_sha256", "salt").distinct()
    return members.join(found.hint("merge"), ["text_sha256", "salt"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("n_chars") == -F.col("best.shorter"))).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the exact copy that stays of each."""
    return exact_copies(spark.read.parquet(os.path.join(folder, "documents.parquet")))
