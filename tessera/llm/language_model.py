"""Scores of documents under an n-gram model of the whole corpus (stupid backoff).

The score of a word after others is the share of the n-gram among all that start alike,
f(a b c) / f(a b); for an n-gram that the corpus has only once, it is 0.4 times the score after
one word less, down to the word's share of all words (Brants et al., 2007).

Documents are dealt into blocks of a few MB. Each block lists its distinct n-grams with their
counts by hash bucket; a bucket adds up the counts of all blocks and answers each list. So a
frequent word is one entry for each block, and every n-gram is told apart by 64 bits. Lists are
packed: sorted hashes as the distances between them, and counts as a bit for each that is one.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import BASE, FOLDED, Rolling, mix, pieces, words

BACKOFF = 0.4
#: Words of the longest n-grams.
ORDER = 3
#: N-grams that occur less often are scored without their first word.
LEAST = 2
#: Characters of text in a block, and words of text for each bucket.
BLOCK_CHARS = 8_000_000
BUCKET_WORDS = 1_000_000


def _grams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each word, from one word up to ``order``; how many words
    each has before it in its text; and bounds of each text's words.

    A hash means nothing where the text has too few words before.
    """
    rolling, found, sizes = Rolling(), [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, data, bounds in pieces(texts):
        starts, ends, at = words(data, bounds)
        found.append(rolling.load(data, FOLDED).of(starts, ends))
        sizes.append(np.diff(at))
    single, bounds = np.concatenate(found), np.cumsum(np.concatenate(sizes))
    before, grams = np.arange(len(single)) - np.repeat(bounds[:-1], np.diff(bounds)), [single]
    for _ in range(1, order):
        longer = single.copy()
        longer[1:] = mix(grams[-1][:-1] * np.uint64(BASE) + single[1:])
        grams.append(longer)
    return grams, before, bounds


def _packed_keys(keys: np.ndarray, start: int) -> bytes:
    """Sorted 64-bit numbers from ``start`` on: a byte for the width, then the distances."""
    steps = np.diff(keys, prepend=np.uint64(start))
    width = max(1, -(-int(steps.max()).bit_length() // 8))
    return bytes([width]) + steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _keys(packed: bytes, start: int) -> np.ndarray:
    width = packed[0]
    steps = np.zeros((len(packed) // width, 8), np.uint8)
    steps[:, :width] = np.frombuffer(packed, np.uint8, offset=1).reshape(-1, width)
    return np.cumsum(steps.view("<u8")[:, 0], dtype=np.uint64) + np.uint64(start)


def _packed_counts(counts: np.ndarray) -> bytes:
    """A bit for each count that is above one, a byte for each of those, and those over 254."""
    above = counts[counts > 1]
    return np.packbits(counts > 1).tobytes() + np.minimum(above, 255).astype("u1").tobytes() + above[above > 254].astype("<u8").tobytes()


def _counts(packed: bytes, n: int) -> np.ndarray:
    bits = -(-n // 8)
    marked = np.unpackbits(np.frombuffer(packed, np.uint8, bits), count=n).astype(bool)
    above = np.frombuffer(packed, np.uint8, int(marked.sum()), bits).astype(np.int64)
    above[above == 255] = np.frombuffer(packed, "<u8", offset=bits + len(above))
    counts = np.ones(n, np.int64)
    counts[marked] = above
    return counts


def score_documents(
    docs: DataFrame, order: int = ORDER, block_chars: int = BLOCK_CHARS, bucket_words: int = BUCKET_WORDS
) -> DataFrame:
    """(doc_id, n_words, log_score, mean_log_score) for every row of ``docs`` (doc_id, text).

    Words are runs of characters other than ASCII white space, with A-Z read as a-z. A null
    text or one without words has a score of 0 over 0 words and a null mean. Repeated rows
    count, and are scored, each time. ``order`` is the number of words of the longest n-grams.
    """
    sizes = docs.agg(F.sum(F.length("text")), F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()
    n_chars, n_words = (size or 0 for size in sizes)
    n_buckets = max(64, n_words // bucket_words)
    edges = [k * (1 << 64) // n_buckets for k in range(n_buckets)]

    def pack(batches):
        for batch in batches:
            texts = [zlib.compress((x or b"").lower()) for x in batch.column("text").to_pylist()]
            yield batch.set_column(2, "text", pa.array(texts, pa.binary()))

    # The block depends on the row alone, so a task that runs again deals alike.
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_chars // block_chars + 1)).alias("block")
    blocks = docs.select(block, F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        pack, "block long, doc_id long, text binary"
    )

    def grams_of(table: pa.Table):
        texts = pa.array([zlib.decompress(x) for x in table.column("text").to_pylist()], pa.binary())
        grams, before, bounds = _grams(texts, order)
        return before, bounds, np.concatenate([g[before >= n] for n, g in enumerate(grams)])

    def list_grams(table: pa.Table) -> pa.Table:
        keys, counts = np.unique(grams_of(table)[2], return_counts=True)
        at = np.append(np.searchsorted(keys, np.array(edges, np.uint64)), len(keys)).tolist()
        rows = [
            (k, j - i, _packed_keys(keys[i:j], edges[k]), _packed_counts(counts[i:j]))
            for k, (i, j) in enumerate(zip(at, at[1:]))
            if i < j
        ]
        columns = list(zip(*rows)) or [(), (), (), ()]
        name = pa.array([table.column("block")[0].as_py()] * len(rows), pa.int64())
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
        names = ["block", "bucket", "n", "keys", "counts"]
        return pa.table([name, *(pa.array(c, t) for c, t in zip(columns, kinds))], names)

    def add_up(table: pa.Table) -> pa.Table:
        sizes, start = table.column("n").to_pylist(), edges[table.column("bucket")[0].as_py()]
        keys = np.concatenate([_keys(x, start) for x in table.column("keys").to_pylist()])
        counts = np.concatenate([_counts(x, n) for x, n in zip(table.column("counts").to_pylist(), sizes)])
        place = np.unique(keys, return_inverse=True)[1]
        totals = np.bincount(place, counts)[place].astype(np.int64)
        answers = [_packed_counts(x) for x in np.split(totals, np.cumsum(sizes)[:-1])]
        return table.select(["block", "bucket", "n"]).append_column("totals", pa.array(answers, pa.binary()))

    answers = (
        blocks.groupBy("block")
        .applyInArrow(list_grams, "block long, bucket long, n long, keys binary, counts binary")
        .groupBy("bucket")
        .applyInArrow(add_up, "block long, bucket long, n long, totals binary")
    )

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        before, bounds, asked = grams_of(own)
        place, answers = np.unique(asked, return_inverse=True)[1], answers.sort_by("bucket")
        lists = zip(answers.column("totals").to_pylist(), answers.column("n").to_pylist())
        total = np.concatenate([np.zeros(0), *(_counts(x, n) for x, n in lists)])[place]
        shares, shorter = np.zeros(len(before)), np.zeros(len(before))
        for n in range(order):
            ends = np.flatnonzero(before >= n)
            seen = np.zeros(len(before))
            seen[ends], total = total[: len(ends)], total[len(ends) :]
            if n:
                known = seen[ends] >= LEAST
                shares[ends] = np.where(known, seen[ends] / shorter[ends - 1], BACKOFF * shares[ends])
            else:
                shares = seen / max(n_words, 1)
            shorter = seen
        sums = np.concatenate([[0.0], np.cumsum(np.log(shares))])
        columns = [own.column("doc_id"), pa.array(np.diff(bounds)), pa.array(sums[bounds[1:]] - sums[bounds[:-1]])]
        return pa.table(columns, ["doc_id", "n_words", "log_score"])

    # Both uses of the blocks read one exchange.
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block"))
    return scored.applyInArrow(score, "doc_id long, n_words long, log_score double").withColumn(
        "mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score under the n-grams of all documents."""
    return score_documents(spark.read.parquet(os.path.join(folder, "documents.parquet")))
