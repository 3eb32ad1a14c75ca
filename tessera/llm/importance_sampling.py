"""Documents drawn to resemble a target set (importance resampling on hashed n-grams).

Words and word runs fall into hash buckets. A bucket's gain says how much likelier it is in the
target texts than in the documents; a document's weight is the sum of its gains, and Gumbel
noise from its id turns the highest scores into a weighted draw without replacement (Xie et
al., 2023). The draw's cutoff is found by weighted median of medians: each partition reports
the median of its candidates, and the median of those by number of candidates leaves at least a
quarter of all on its wrong side in every round.
"""

from __future__ import annotations

import hashlib
import math
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import shared_dir

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = "2024"
#: Words whose buckets a task keeps at hand.
CACHED_WORDS = 500_000

#: Letters A-Z as a-z; ASCII other than letters and digits separates words.
FOLDED = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


class _ByFeature(dict):
    """The value of each feature's bucket, looked up once per feature."""

    def __init__(self, values: list[int]) -> None:
        super().__init__()
        self.values_of_buckets = values

    def __missing__(self, feature: bytes) -> int:
        value = self[feature] = self.values_of_buckets[zlib.crc32(feature) % len(self.values_of_buckets)]
        return value


def _features(text: bytes | None, longest: int) -> tuple[int, list[bytes]]:
    """The number of words, and all runs of 1 to ``longest`` words."""
    words = (text or b"").translate(FOLDED).split()
    runs = list(words)
    for n in range(2, longest + 1):
        runs += map(b" ".join, zip(*(words[k:] for k in range(n))))
    return len(words), runs


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> np.ndarray:
    """How many features of the ``text`` column fall into each bucket; nulls have none.

    The driver receives one number for each bucket.
    """

    def count(batches):
        bucket, totals = _ByFeature(list(range(buckets))), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                found = [bucket[x] for x in _features(text.as_py(), longest)[1]]
                if found:
                    totals += np.bincount(found, minlength=buckets)
                if len(bucket) > CACHED_WORDS:
                    bucket.clear()
        filled = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(filled), pa.array(totals[filled])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    found = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> list[int]:
    """Each bucket's log ratio of smoothed shares, in whole thousandths."""
    n, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return [
        math.floor(1000 * math.log(float((t + 1) * (all_source + n)) / float((s + 1) * (all_target + n))))
        for s, t in zip(source.tolist(), target.tolist())
    ]


def scored(docs: DataFrame, gains: list[int], longest: int = 1, seed: str = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every document.

    The noise in ``score`` depends on ``seed`` and ``doc_id`` alone, so a task that runs again
    gives the same scores. A null text has no words and the weight 0.
    """

    def score(batches):
        gain = _ByFeature(gains)
        for batch in batches:
            rows = []
            ids = batch.column("doc_id")
            for doc_id, text in zip(ids.to_pylist(), batch.column("text")):
                n_words, features = _features(text.as_py(), longest)
                weight = sum(map(gain.__getitem__, features))
                name = f"{seed}:{'' if doc_id is None else doc_id}".encode()
                chance = (int(hashlib.sha256(name).hexdigest()[:8], 16) + 0.5) / 4294967296
                rows.append((n_words, len(features), weight, weight + math.floor(-1000 * math.log(-math.log(chance)))))
                if len(gain) > CACHED_WORDS:
                    gain.clear()
            if rows:
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.record_batch([ids, *columns], ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long, score long"
    )


def _before(keys: np.ndarray, key: tuple[int, int]) -> np.ndarray:
    """Which (score, id) rows come before ``key``: higher scores first, then smaller ids."""
    return (keys[:, 0] > key[0]) | ((keys[:, 0] == key[0]) & (keys[:, 1] < key[1]))


def _median(keys: np.ndarray) -> tuple[int, int | None, int | None]:
    """How many keys there are, and the middle one in that order."""
    if not len(keys):
        return 0, None, None
    order = np.lexsort((keys[:, 1], -keys[:, 0]))
    return len(keys), *keys[order[(len(keys) - 1) // 2]].tolist()


def _weighted_median(medians: list[tuple[int, int, int]]) -> tuple[int, int]:
    """The median by which half of all candidates come at the latest; (number, score, id) each."""
    medians = sorted(medians, key=lambda m: (-m[1], m[2]))
    reached, half = 0, sum(m[0] for m in medians) / 2
    for n, score, doc_id in medians:
        reached += n
        if reached >= half:
            break
    return score, doc_id


def cutoff(keys: DataFrame, wanted: int) -> tuple[int, int] | None:
    """The (score, doc_id) that is number ``wanted`` by highest score, then smallest id.

    ``keys`` has no nulls in the two columns and at least ``wanted`` rows, which may repeat. In
    each round a task holds the keys of its own partition, and the driver one median and its
    weight for each partition on either side of the last pivot.
    """
    if wanted < 1:
        return None

    def split(pivot, above, below):
        """Each partition's candidates before, at and after the pivot."""

        def report(batches):
            tables = [np.stack([b.column(c).to_numpy() for c in ("score", "doc_id")], axis=1) for b in batches]
            own = np.concatenate(tables) if tables else np.zeros((0, 2), np.int64)
            if above:
                own = own[~_before(own, above) & (own != above).any(axis=1)]
            if below:
                own = own[_before(own, below)]
            if pivot:
                first, at = _before(own, pivot), (own == pivot).all(axis=1)
            else:
                first, at = np.ones(len(own), bool), np.zeros(len(own), bool)
            row = (*_median(own[first]), *_median(own[~first & ~at]), int(at.sum()))
            names = ["n_before", "score_before", "id_before", "n_after", "score_after", "id_after", "n_at"]
            yield pa.record_batch([pa.array([x], pa.int64()) for x in row], names)

        fields = "n_before long, score_before long, id_before long, n_after long, score_after long, id_after long, n_at long"
        return keys.select("score", "doc_id").mapInArrow(report, fields).collect()

    above = below = None  # the cutoff lies strictly between these keys
    medians = [tuple(r[:3]) for r in split(None, None, None) if r.n_before]
    while True:
        pivot = _weighted_median(medians)
        parts = split(pivot, above, below)
        n_before, n_at = sum(r.n_before for r in parts), sum(r.n_at for r in parts)
        if n_before < wanted <= n_before + n_at:
            return pivot
        if wanted <= n_before:
            below, medians = pivot, [tuple(r[:3]) for r in parts if r.n_before]
        else:
            wanted -= n_before + n_at
            above, medians = pivot, [tuple(r[3:6]) for r in parts if r.n_after]


def _ranked(winners: DataFrame, folder: str) -> DataFrame:
    """``winners`` with ``rank``: their place by highest score, then smallest id.

    Sorted ranges are written once; the number of rows in the ranges before completes each rank.
    """

    def number(batches):
        before = 0
        for batch in batches:
            yield batch.append_column("place", pa.array(np.arange(before + 1, before + len(batch) + 1)))
            before += len(batch)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in winners.schema)
    path = os.path.join(folder, "winners")
    (
        winners.repartitionByRange(F.desc("score"), "doc_id")
        .sortWithinPartitions(F.desc("score"), "doc_id")
        .mapInArrow(number, f"{fields}, place long")
        .withColumn("part", F.spark_partition_id())
        .write.parquet(path)
    )
    placed = winners.sparkSession.read.parquet(path)
    offsets, total = [], 0
    for part, n in placed.groupBy("part").count().orderBy("part").collect():
        offsets.append((part, total))
        total += n
    before = winners.sparkSession.createDataFrame(offsets, "part int, before long")
    return placed.join(F.broadcast(before), "part").withColumn("rank", F.expr("before + place")).drop("part", "place", "before")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    longest: int = 1,
    seed: str = SEED,
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank): all documents; those drawn have a rank.

    ``percent`` of the documents with ``least_words`` words or more are drawn, rounded down;
    rank 1 has the highest score, and ties go to the smaller id. ``docs`` has an integer
    ``doc_id`` and a string ``text``, ``target`` a string ``text``. Null texts have no words.
    Repeated rows are scored and drawn like any others; a row without an id is never drawn.
    Without target texts, the weights only favour rare words.
    """
    folder = shared_dir(docs.sparkSession, "importance_sampling")
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    path = os.path.join(folder, "scores")
    scored(docs, gains, longest, seed).write.parquet(path)
    scores = docs.sparkSession.read.parquet(path)
    eligible = F.coalesce((F.col("n_words") >= least_words) & F.col("doc_id").isNotNull(), F.lit(False))
    wanted = scores.where(eligible).count() * percent // 100
    last = cutoff(scores.where(eligible), wanted)
    if last is None:
        return scores.drop("n_words").withColumn("rank", F.lit(None).cast("long"))
    score, doc_id = last
    drawn = eligible & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= doc_id)))
    # Rows that repeat the last one drawn may exceed the number.
    rank = F.when(F.col("rank") <= wanted, F.col("rank"))
    winners = _ranked(scores.where(drawn), folder).withColumn("rank", rank)
    return winners.unionByName(scores.where(~drawn).withColumn("rank", F.lit(None).cast("long"))).drop("n_words")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    docs, benchmark = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "benchmark"))
    return resample(docs, benchmark)
