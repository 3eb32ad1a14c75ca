"""Passages of benchmark items in documents.

Every word votes with the 64 bits of its hash, and a window's SimHash has the bits that most of
its words have. Documents are read in windows of up to half an item, at steps small enough that one
window lies beside any single edit of a copy; the item's fingerprints are those of its own
windows at every offset. Fingerprints within seven bits of each other
agree in one of four 16-bit blocks but for one bit at most, so an index of each block finds
all of them. What it finds is compared with the item word for word, by weighted shingles, on spans that
begin and end where the two have words in common.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import BASE, FOLDED, Rolling, mix, pieces, words

RADIUS = 7
BLOCKS = 4
#: Words of a window; the step between windows is a quarter of that.
WINDOWS = [1, 2, 3, *(k << e for e in range(1, 11) for k in (2, 3))]
#: Items that one pass over the documents looks for.
ITEMS_A_PASS = 5_000
#: Words of a shingle.
WIDTH = 5
#: From this many words on, a copy can have an edit in its middle and still be similar.
LONG = 32
FOUND = "array<struct<item_id: long, start: long, words: long, similarity: double>>"


def _window(length: int) -> tuple[int, int]:
    """Words and step of the largest window that fits the unedited part of a copy at any place.

    That is half of a long item; a short one can only lose a fifth of its shingles at its ends.
    """
    whole = length // 2 if length >= LONG else length - max(0, length - WIDTH + 1) // 5
    fitting = [(w, max(1, w // 4)) for w in WINDOWS]
    return max((w, step) for w, step in fitting if w + step - 1 <= whole)


def _simhashes(hashes: np.ndarray, window: int, starts: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
    """SimHash of the ``window`` words from each start on."""
    sums = _bit_sums(hashes) if sums is None else sums
    return np.packbits(sums[starts + window] - sums[starts] > 0, axis=1).view(np.uint64)[:, 0]


def _bit_sums(hashes: np.ndarray) -> np.ndarray:
    """Running votes for each bit; sums wrap, which differences over a window do not notice."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).view(np.int8)
    sums = np.zeros((len(hashes) + 1, 64), np.int16)
    np.cumsum(2 * bits - 1, axis=0, dtype=np.int16, out=sums[1:])
    return sums


class Items:
    """Benchmark items with an index from the blocks of their fingerprints."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        self.ids, self.hashes, self.lengths = [], [], []
        rolling, groups = Rolling(), {}
        for first, data, bounds in pieces(pa.array(texts, pa.string())):
            starts, ends, at = words(data, bounds)
            hashes, sizes = rolling.load(data, FOLDED).of(starts, ends), ends - starts
            for k, (i, j) in enumerate(zip(at, at[1:])):
                if i < j:
                    window, step = _window(int(j - i))
                    offsets = np.arange(j - i - window + 1)
                    prints = _simhashes(hashes[i:j], window, offsets)
                    groups.setdefault((window, step), []).append((prints, np.full(len(offsets), len(self.ids)), offsets))
                    self.ids.append(ids[first + k])
                    self.hashes.append(hashes[i:j])
                    self.lengths.append(sizes[i:j])
        self.groups = {}
        near = np.append(0, 1 << np.arange(16))
        for kind, own in groups.items():
            prints, items, offsets = (np.concatenate(x) for x in zip(*own))
            index = []
            for block in range(BLOCKS):
                values = (prints >> np.uint64(16 * block)).astype(np.int64) & 0xFFFF
                probes = (values[:, None] ^ near).ravel()
                order = np.argsort(probes, kind="stable")
                index.append((np.searchsorted(probes[order], np.arange(65537)), order // len(near)))
            self.groups[kind] = (prints, items, offsets, index)

    def find(self, hashes: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> list[list[dict]]:
        """For each text (``at`` bounds its words) the items that it has passages of."""
        found: list[dict[int, dict]] = [{} for _ in at[1:]]
        sums = _bit_sums(hashes)
        for (window, step), (prints, items, offsets, index) in self.groups.items():
            # Windows at each step of the whole run of texts; those across two texts are checked
            # against one text's words below and fail there unless the text has the item.
            starts = np.arange(0, len(hashes) - window + 1, step)
            if not len(starts):
                continue
            own = _simhashes(hashes, window, starts, sums)
            pairs = []
            for block, (first, listed) in enumerate(index):
                value = (own >> np.uint64(16 * block)).astype(np.int64) & 0xFFFF
                n = first[value + 1] - first[value]
                some = np.flatnonzero(n)
                n = n[some]
                place = np.repeat(first[value[some]] - np.cumsum(n) + n, n) + np.arange(n.sum())
                here, there = np.repeat(some, n), listed[place]
                near = np.bitwise_count(own[here] ^ prints[there]) <= RADIUS
                seen = starts[here[near]]
                text = np.searchsorted(at, seen, "right") - 1
                pairs.append(np.stack([text, items[there[near]], seen - offsets[there[near]]]))
            tried = set()
            for text, item, start in np.unique(np.concatenate(pairs, axis=1), axis=1).T.tolist():
                first, last = int(at[text]), int(at[text + 1])
                for low, high in _spans(hashes, self.hashes[item], start, first, last):
                    best = found[text].get(item, {"similarity": 0})["similarity"]
                    if best == 1 or (text, item, low, high) in tried:
                        continue
                    tried.add((text, item, low, high))
                    likeness = weighted_similarity(hashes[low:high], sizes[low:high], self.hashes[item], self.lengths[item])
                    if likeness > best:
                        place = {"item_id": self.ids[item], "start": low - first, "words": high - low}
                        found[text][item] = place | {"similarity": likeness}
        return [list(x.values()) for x in found]


def _spans(hashes: np.ndarray, item: np.ndarray, start: int, first: int, last: int) -> list[tuple[int, int]]:
    """Where a copy of ``item`` that is aligned with ``start`` may begin and end in a text.

    Besides the item's own length, these are the outermost shingles that both have, within a
    few words and within a quarter of the item from where it would begin and end.
    """

    def shingled(own: np.ndarray) -> np.ndarray:
        n = max(0, len(own) - WIDTH + 1)
        total = np.zeros(n, np.uint64)
        for k in range(WIDTH):
            total = total * np.uint64(BASE) + own[k : k + n]
        return total

    low, high = max(start, first), min(start + len(item), last)
    lows, highs = [low], [high]
    own = shingled(item)
    for slack in (3, len(item) // 4):
        begin, end = max(start - slack, first), min(start + len(item) + slack, last)
        shared = np.flatnonzero(np.isin(shingled(hashes[begin:end]), own))
        if len(shared):
            lows.append(begin + int(shared[0]))
            highs.append(begin + int(shared[-1]) + WIDTH)
    return [(i, j) for i in dict.fromkeys(lows) for j in dict.fromkeys(highs) if i < j]


def weighted_similarity(a: np.ndarray, a_sizes: np.ndarray, b: np.ndarray, b_sizes: np.ndarray, width: int = WIDTH) -> float:
    """Jaccard similarity of two word sequences' shingles, each weighing as many as its bytes.

    A shingle that occurs several times counts as often. Sequences shorter than ``width`` are
    compared as a whole.
    """

    def weights(words_: np.ndarray, sizes: np.ndarray) -> dict[bytes, int]:
        total: dict[bytes, int] = {}
        for k in range(max(1, len(words_) - width + 1)):
            own = words_[k : k + width].tobytes()
            total[own] = total.get(own, 0) + int(sizes[k : k + width].sum())
        return total

    x, y = weights(a, a_sizes), weights(b, b_sizes)
    both = sum(min(v, y[k]) for k, v in x.items() if k in y)
    return both / max(1, sum(x.values()) + sum(y.values()) - both)


def with_benchmark_passages(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with ``passages``: the benchmark items that each text has a near copy of.

    ``benchmark`` has a long ``item_id`` and a string ``text``; null and blank items match
    nothing. A passage's ``start`` and ``words`` count words of the document, and ``similarity``
    is at least ``percent`` / 100. Of several places, the most similar one is told, then the
    first. Null and empty texts have no passages. The documents are read once for every
    ITEMS_A_PASS items, and nothing is shuffled.
    """
    kept = [f for f in docs.schema if f.name != "passages"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    marked = docs.select(*(F.col(f"`{f.name}`") for f in kept)).withColumn("passages", F.array().cast(FOUND))
    passes = max(1, -(-benchmark.count() // ITEMS_A_PASS))
    for k in range(passes):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        rows = own.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct().orderBy("item_id", "text").collect()
        items = Items([r["item_id"] for r in rows], [r["text"] for r in rows])

        def mark(batches, items=items):
            rolling = Rolling()
            for batch in batches:
                found = []
                for _, data, bounds in pieces(batch.column("text"), 1 << 19):
                    starts, ends, at = words(data, bounds)
                    found += items.find(rolling.load(data, FOLDED).of(starts, ends), ends - starts, at)
                place = batch.schema.get_field_index("passages")
                found = [
                    old + [p for p in new if 100 * p["similarity"] >= percent]
                    for old, new in zip(batch.column(place).to_pylist(), found)
                ]
                yield batch.set_column(place, "passages", pa.array(found, batch.schema.field(place).type))

        marked = marked.mapInArrow(mark, f"{fields}, passages {FOUND}")
    return marked


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each benchmark item that a document has a near copy of."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    benchmark = spark.read.parquet(os.path.join(folder, "benchmark.parquet"))
    return with_benchmark_passages(docs, benchmark).select("doc_id", F.inline("passages"))
