"""Packing of tokenized documents into training sequences of a fixed length.

Each group of documents is packed by best-fit decreasing, and a lower bound from dual-feasible
functions (Fekete and Schepers, 2001) certifies how many sequences it needs at least. Groups
that use more than their bound give their emptiest sequences' documents up; those are dealt
anew and packed together, until one group is left or all bounds are met.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import shared_dir

CAPACITY = 2048
#: Pieces that one task packs.
GROUP_ROWS = 50_000
#: Words whose ids a task keeps at hand.
CACHED_WORDS = 1_500_000
#: Words that are encoded as one text.
JOINED_WORDS = 200
CHUNKS = re.compile(rb"[^ \n]+")


class WordIds(dict):
    """The ids of words (UTF-8 bytes), as little-endian 32-bit numbers end to end.

    Many words are encoded as one text with a digit between them, which has an id of its own.
    Words that hold this digit are encoded alone.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_str(definition)
        [self.mark] = self.encoder.encode("0", add_special_tokens=False).ids

    def learn(self, words: set[bytes]) -> None:
        """Make sure that all of ``words`` are known; others may be forgotten."""
        if len(self) > CACHED_WORDS:
            self.clear()
        fresh = list(words.difference(self))
        plain = [w for w in fresh if b"0" not in w]
        for k in range(0, len(plain), 50 * JOINED_WORDS):
            lots = [plain[i : i + JOINED_WORDS] for i in range(k, min(k + 50 * JOINED_WORDS, len(plain)), JOINED_WORDS)]
            found = self._encode([b" 0 ".join(lot) for lot in lots])
            for lot, ids in zip(lots, found):
                data, marks = ids.tobytes(), 4 * np.flatnonzero(ids == self.mark)
                self.update(zip(lot, (data[i:j] for i, j in zip([0, *(marks + 4).tolist()], [*marks.tolist(), len(data)]))))
        alone = [w for w in fresh if b"0" in w]
        for k in range(0, len(alone), 10_000):
            some = alone[k : k + 10_000]
            self.update((w, ids.tobytes()) for w, ids in zip(some, self._encode(some)))

    def _encode(self, texts: list[bytes]) -> list[np.ndarray]:
        found = self.encoder.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, "<u4") for e in found]


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """A worker keeps the words that it knows from one task to the next."""
    return WordIds(definition)


def _folded(text: bytes) -> bytes:
    """``text`` with A-Z in lower case, unless it may hold the name of a special token."""
    return text if b"<|" in text else text.lower()


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every document's ids, cut at ``capacity``.

    ``tokenizer`` is the path of a tokenizer file that works on each word by itself, whatever its
    case, and gives each digit an id, so each distinct word is encoded once. ``end_id`` follows each document; a null or empty text has
    only that. ``ids_crc32`` is that of the ids as little-endian unsigned 32-bit numbers.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches):
        known = word_ids(definition)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                texts = [CHUNKS.findall(_folded(x or b"")) for x in part.column("text").cast(pa.large_binary()).to_pylist()]
                known.learn(set().union(*texts))
                rows = []
                for doc_id, chunks in zip(part.column("doc_id").to_pylist(), texts):
                    ids = b"".join(map(known.__getitem__, chunks)) + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at : at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
                yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def fewest_bins(lengths: np.ndarray, capacity: int) -> float:
    """A lower bound (not rounded up) of the bins that these lengths need.

    For each threshold t up to half the capacity, lengths over capacity - t count as a whole
    bin and those under t as nothing; no packing can then hold more than one bin's worth.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    weight = np.concatenate([[0], np.cumsum(counts * np.arange(capacity + 1))])
    number = np.concatenate([[0], np.cumsum(counts)])
    t = np.arange(capacity // 2 + 1)
    large = number[-1] - number[capacity - t + 1]
    middle = weight[capacity - t + 1] - weight[t]
    return float((large + middle / capacity).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length, and the room left in each bin."""
    bins = np.empty(len(lengths), np.int64)
    room: list[int] = []
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin with room r is open
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            own = open_bins[free].pop()
            if not open_bins[free]:
                rooms ^= 1 << free
        else:
            free, own = capacity, len(room)
            room.append(0)
        bins[i] = own
        room[own] = free - size
        if free > size:
            open_bins[free - size].append(own)
            rooms |= 1 << (free - size)
    return bins, np.array(room, np.int64)


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each one's place in a sequence.

    ``pieces`` has a column ``length`` of 1 to ``capacity``; its rows may repeat. Sequences have
    no gaps from offset 0 on. An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    folder = shared_dir(spark, "packing")
    schema = pieces.select(*(c for c in pieces.columns if c not in ("sequence_id", "offset"))).schema
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    left, rounds = pieces.select(*(F.col(f"`{f.name}`") for f in schema)), []
    rows, groups = left.count(), None
    while rows or groups is None:
        step = len(rounds)
        groups = max(1, -(-rows // group_rows))
        last = groups == 1

        def place(pdf: pd.DataFrame) -> pd.DataFrame:
            lengths = pdf["length"].to_numpy()
            bins, room = best_fit_decreasing(lengths, capacity)
            over = len(room) - fewest_bins(lengths, capacity)
            # What is over the bound may come from a few badly filled sequences; a quarter of
            # all at most is given up, so that less is left in every round.
            loose = 0 if last or over <= 0 else min(int(8 * over) + 1, len(room) // 4)
            given_up = np.zeros(len(room), bool)
            given_up[np.argsort(-room, kind="stable")[:loose]] = True
            order = np.argsort(bins, kind="stable")
            pdf, bins, lengths = pdf.iloc[order], bins[order], lengths[order]
            before = np.cumsum(lengths) - lengths
            starts = np.flatnonzero(np.diff(bins, prepend=-1))
            offset = before - np.repeat(before[starts], np.diff(np.append(starts, len(bins))))
            return pdf.assign(
                sequence_id=(step << 56) + (int(pdf["_group"].iloc[0]) << 32) + bins, offset=offset, settled=~given_up[bins]
            ).drop(columns="_group")

        dealt = left.withColumn("_group", F.pmod(F.xxhash64(*left.columns, F.lit(step)), F.lit(groups)))
        path = os.path.join(folder, str(step))
        dealt.groupBy("_group").applyInPandas(
            place, f"{fields}, sequence_id long, offset long, settled boolean"
        ).write.parquet(path)
        packed = spark.read.parquet(path)
        rounds.append(packed.where("settled").drop("settled"))
        left = packed.where("not settled").drop("settled", "sequence_id", "offset")
        rows = left.count()
    result = rounds[0]
    for more in rounds[1:]:
        result = result.unionByName(more)
    return result


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The token pieces of ``docs`` (long doc_id, string text), each placed in a sequence."""
    path = shared_dir(docs.sparkSession, "token_pieces")
    token_pieces(docs, tokenizer, capacity).write.parquet(path)
    return pack(docs.sparkSession.read.parquet(path), capacity)


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens.

    ``tokenizer`` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(os.path.join(folder, "documents.parquet")), tokenizer)
