"""Removal of long byte strings that occur more than once in a corpus.

1. Every window of ``least`` bytes belongs to the smallest hash among its 40-byte grams, so
   equal windows belong to equal grams. Grams that the corpus has only once are done with.
2. Neighbouring windows with the same gram form a passage. Equal passages are counted as one;
   the distinct ones meet in buckets by gram.
3. Each bucket is indexed by a run-compressed Burrows-Wheeler transform. Match lengths are
   looked up at the ends of its runs only and stream from there: inside a run, the match of
   the next byte's suffix is one shorter (Gagie, Navarro and Prezza, 2020).
   A gram with very many passages would make one bucket as large as the corpus; its windows are
   compared by their hashes instead, one row each.
4. Windows with a match as long as they are, or in a passage that occurs again, are removed.

Matches are judged on the given texts and never cross documents.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.fingerprints import window_minima
from tessera.llm.texts import Rolling, pieces

GRAM = 40
LEAST = 200
#: Passages of one gram that are indexed together; those of more frequent grams never meet.
FREQUENT = 2000
LOW = np.uint64((1 << 32) - 1)


def _passages(docs: DataFrame, least: int) -> DataFrame:
    """(gram, doc, start, windows): runs of windows that belong to one gram."""

    def deal(batches):
        rolling = Rolling()
        for batch in batches:
            for first, data, bounds in pieces(batch.column("text")):
                hashes = rolling.load(data).grams(GRAM)
                if len(hashes) < least - GRAM + 1:
                    continue
                # The upper half orders the grams; of equal ones, the rightmost counts.
                keys = window_minima((hashes & ~LOW) | (LOW - np.arange(len(hashes), dtype=np.uint64)), least - GRAM + 1)
                place = (LOW - (keys & LOW)).astype(np.int64)
                text = np.searchsorted(bounds, np.arange(len(keys)), "right") - 1
                inside = np.arange(len(keys)) + least <= bounds[text + 1]
                starts = np.flatnonzero(inside & ((np.diff(place, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0)))
                if not len(starts):
                    continue
                stops = np.minimum(np.append(starts[1:], len(keys)), bounds[text[starts] + 1] - least + 1)
                yield pa.record_batch(
                    [
                        pa.array(hashes[place[starts]].view(np.int64)),
                        batch.column("doc").take(pa.array(first + text[starts])),
                        pa.array(starts - bounds[text[starts]]),
                        pa.array(stops - starts),
                    ],
                    ["gram", "doc", "start", "windows"],
                )

    return docs.select("doc", "text").mapInArrow(deal, "gram long, doc long, start long, windows long")


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in sorted order, by doubling the length that ranks tell apart."""
    n, bits = len(symbols), int(symbols.max(initial=0) + 1).bit_length()
    # The first sort tells apart as many symbols as fit in a number.
    span = 62 // bits
    padded, keys = np.append(symbols + 1, np.zeros(span, np.int64)), np.zeros(n, np.int64)
    for k in range(span):
        keys = keys << bits | padded[k : k + n]
    while True:
        order = np.argsort(keys)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(keys[order], prepend=keys[order][:1]) != 0)
        if rank.max(initial=0) >= n - 1:
            return order
        after = np.zeros(n, np.int64)
        after[: max(0, n - span)] = rank[span:] + 1
        keys = rank * (n + 1) + after
        span *= 2


def long_matches(texts: list[bytes], least: int) -> np.ndarray:
    """For the texts end to end, each followed by one separator: whether the ``least`` bytes
    from each place on occur anywhere else in them."""
    if not any(texts):
        return np.zeros(len(texts), bool)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1) - 1
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    # Each separator is a symbol of its own, so no match runs over the end of a text.
    symbols = data.astype(np.int64) + len(texts)
    symbols[ends] = np.arange(len(texts))
    order = suffix_order(symbols)
    bwt = symbols[order - 1]
    heads = np.flatnonzero(np.diff(bwt, prepend=-1) != 0)
    longest = np.zeros(len(data), np.int64)
    padded, ahead = np.append(symbols, -1 - np.arange(16)), np.arange(16)
    # A run's first suffix has its match before it, a run's last one after it.
    for own, other in ((order[heads], order[heads - 1]), (order[heads - 1], order[heads])):
        sampled = np.full(len(data), -1, np.int64)
        for low in range(0, len(own), 4096):
            a, b = own[low : low + 4096], other[low : low + 4096]
            length, live = np.zeros(len(a), np.int64), np.arange(len(a))
            while len(live):
                left, right = ((x[live] + length[live])[:, None] + ahead for x in (a, b))
                same = padded[left] == padded[right]
                step = np.where(same.all(axis=1), 16, same.argmin(axis=1))
                length[live] += step
                live = live[step == 16]
            sampled[a] = length
        place = np.maximum.accumulate(np.where(sampled >= 0, np.arange(len(data)), 0))
        longest = np.maximum(longest, sampled[place] - (np.arange(len(data)) - place))
    return longest >= least


def _repeated_windows(passages: DataFrame, least: int) -> DataFrame:
    """(name, edges) of the windows that ``passages`` (name, passage, n) have more than once."""

    def deal(batches):
        rolling = Rolling()
        for batch in batches:
            for first, data, bounds in pieces(batch.column("passage"), 1 << 19):
                hashes = rolling.load(data).grams(least)
                text = np.searchsorted(bounds, np.arange(len(hashes)), "right") - 1
                own = np.flatnonzero(np.arange(len(hashes)) + least <= bounds[text + 1])
                rows = pa.array(first + text[own])
                yield pa.record_batch(
                    [
                        pa.array(hashes[own].view(np.int64)),
                        batch.column("name").take(rows),
                        pa.array(own - bounds[text[own]]),
                        batch.column("n").take(rows),
                    ],
                    ["window", "name", "place", "n"],
                )

    windows = passages.select("name", "passage", "n").mapInArrow(deal, "window long, name long, place long, n long")
    return (
        windows.withColumn("n", F.sum("n").over(Window.partitionBy("window")))
        .where("n > 1")
        .groupBy("name")
        .agg(F.flatten(F.collect_list(F.array("place", F.col("place") + 1))).alias("edges"))
    )


def drop_repeated_substrings(docs: DataFrame, least: int = LEAST, frequent: int = FREQUENT) -> DataFrame:
    """``docs`` (unique long doc_id, string text) with every byte cut that lies in a string of
    ``least`` bytes that also starts anywhere else, in the same document or another.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept), where ``kept`` has the bytes left.
    Overlapping occurrences count. Null texts are empty; rows without an id are left out, and
    of a repeated id each row loses what either has repeated. Grams with more than ``frequent``
    passages are searched window by window, with the same result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc"), F.coalesce("text", F.lit("")).alias("text")).where(
        "doc is not null"
    )
    # Counted where they meet, so the texts are hashed once.
    again = _passages(docs, least).withColumn("n", F.count("*").over(Window.partitionBy("gram"))).where("n > 1")
    # Passages of frequent grams go on without their gram.
    gram = F.when(F.col("n") <= frequent, F.col("gram")).alias("gram")
    marked = again.groupBy("doc").agg(F.collect_list(F.struct(gram, "start", "windows")).alias("at"))
    # Both joins with the texts use this one exchange.
    by_doc = docs.repartition("doc")
    size = F.col("at.windows") + least - 1
    found = (
        by_doc.join(marked.hint("merge"), "doc")
        .select("doc", F.col("text").cast("binary").alias("data"), F.explode("at").alias("at"))
        .select("doc", "at.*", F.substring("data", (F.col("at.start") + 1).cast("int"), size.cast("int")).alias("passage"))
        .withColumn("name", F.xxhash64("gram", "passage"))
    )
    # A condition on a count is applied after the exchange, so both kinds of passages share it.
    distinct = found.groupBy("gram", "name").agg(
        F.first("passage").alias("passage"), F.count("*").alias("n"), F.count("gram").alias("n_indexed")
    )

    def index(pdf: pd.DataFrame) -> pd.DataFrame:
        texts, spans = pdf["passage"].tolist(), []
        # A gram whose passages are all equal has nothing else to be compared with.
        several = pdf.groupby("gram")["name"].transform("size").to_numpy() > 1
        some = np.flatnonzero(several)
        hits = long_matches([texts[i] for i in some], least) if len(some) else np.zeros(0, bool)
        at = dict(zip(some.tolist(), np.cumsum([0, *(len(texts[i]) + 1 for i in some)]).tolist()))
        for i, n in enumerate(pdf["n"]):
            windows = len(texts[i]) - least + 1
            own = np.ones(windows, bool) if n > 1 else hits[at[i] : at[i] + windows] if i in at else np.zeros(windows, bool)
            edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8)))
            spans.append(edges.tolist())
        return pd.DataFrame({"name": pdf["name"], "edges": spans})[[len(x) > 0 for x in spans]]

    repeated = (
        distinct.where("n_indexed > 0")
        .withColumn("bucket", F.pmod("gram", F.lit(max(64, docs.count() // 250))))
        .groupBy("bucket")
        .applyInPandas(index, "name long, edges array<long>")
        .unionByName(_repeated_windows(distinct.where("n_indexed = 0"), least))
    )
    cuts = (
        found.select("doc", "start", "name")
        .join(repeated.hint("merge"), "name")
        .groupBy("doc")
        .agg(F.flatten(F.collect_list(F.transform("edges", lambda x: x + F.col("start")))).alias("edges"))
    )

    def cut(batches):
        for batch in batches:
            rows = []
            for doc, text, edges in zip(*(batch.column(c) for c in ("doc", "text", "edges"))):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                steps = np.zeros(len(data) + 1, np.int64)
                spans = np.array(edges.as_py() or [], np.int64).reshape(-1, 2)
                np.add.at(steps, spans[:, 0], 1)
                np.add.at(steps, spans[:, 1] + least - 1, -1)
                gone = np.cumsum(steps[:-1]) > 0
                n_spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                rows.append((doc.as_py(), len(data), int(gone.sum()), n_spans, data[~gone].tobytes()))
            if rows:
                kinds = [pa.int64()] * 4 + [pa.binary()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
                yield pa.record_batch(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (
        by_doc.join(cuts.hint("merge"), "doc", "left")
        .select("doc", "text", "edges")
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def documents_without_repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without repeated strings of 200 bytes, as a digest."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    return drop_repeated_substrings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
