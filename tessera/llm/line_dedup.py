"""Removal of runs of lines that an earlier document, or an earlier place, already has.

Lines are hashed, and winnowing keeps the smallest hash of every ``least`` neighbouring lines,
so two equal runs of that length share a kept hash at the same place. Only around kept hashes
that occur more than once are runs compared: every run of ``least`` lines that contains one
belongs to its first occurrence, in order of document id and place, and is deleted anywhere
else. Runs that overlap add up to the longest match both ways. A line of LONG_WORDS words or
LONG_BYTES bytes is a run by itself, so a repeated paragraph goes whatever its neighbours are;
shorter lines go only along with a repeated neighbour.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.fingerprints import winnow
from tessera.llm.texts import BASE, Rolling, mix, pieces, words

LEAST_LINES = 2
LONG_WORDS = 5
#: For scripts that put no spaces between words.
LONG_BYTES = 60
LINE_END = np.zeros(256, bool)
LINE_END[10] = True


def _marks(docs: DataFrame, least: int) -> DataFrame:
    """(mark, doc, runs): hashes of kept and of long lines, and (place, lines, hash) of the runs around each."""

    def mark(batches):
        rolling = Rolling()
        for batch in batches:
            rows = []
            for first, data, bounds in pieces(batch.column("text")):
                starts, ends, at = words(data, bounds, LINE_END)
                hashes = rolling.load(data).of(starts, ends)
                first_letters = words(data, bounds)[0]
                n_words = np.searchsorted(first_letters, ends) - np.searchsorted(first_letters, starts)
                long = (n_words >= LONG_WORDS) | (ends - starts >= LONG_BYTES)
                for text in np.flatnonzero(np.diff(at)):
                    own = hashes[at[text] : at[text + 1]]
                    alone = set(np.flatnonzero(long[at[text] : at[text + 1]]).tolist())
                    n = max(0, len(own) - least + 1)
                    runs = np.zeros(n, np.uint64)
                    for k in range(least):
                        runs = runs * np.uint64(BASE) + own[k : k + n]
                    runs = mix(runs).view(np.int64).tolist()
                    kept = set(winnow(own, least).tolist()) if n else set()
                    keys, lines = (own >> np.uint64(32)).tolist(), own.view(np.int64).tolist()
                    for place in kept | alone:
                        around = range(max(0, place - least + 1), min(n, place + 1)) if place in kept else ()
                        found = [{"place": p, "lines": least, "run": runs[p]} for p in around]
                        if place in alone:
                            found.append({"place": place, "lines": 1, "run": lines[place]})
                        rows.append((keys[place], first + int(text), found))
            if rows:
                marks, docs, runs = zip(*rows)
                kind = pa.list_(pa.struct([("place", pa.int32()), ("lines", pa.int32()), ("run", pa.int64())]))
                yield pa.record_batch(
                    [pa.array(marks, pa.int64()), batch.column("doc").take(pa.array(docs)), pa.array(runs, kind)],
                    ["mark", "doc", "runs"],
                )

    return docs.select("doc", "text").mapInArrow(
        mark, "mark long, doc struct<id: long, text: long>, runs array<struct<place: int, lines: int, run: long>>"
    )


def drop_repeated_lines(docs: DataFrame, least: int = LEAST_LINES) -> DataFrame:
    """``docs`` with repeated long lines and runs of at least ``least`` lines cut from ``text``.

    ``docs`` has a long ``doc_id`` and a string ``text``; other columns stay as they are (``_doc``
    and ``_cuts`` are not free for them). Two
    columns are added: ``n_lines`` and ``n_removed``. Lines end at line feeds; empty lines are
    not counted, do not interrupt a run, and are left where they are. Null texts stay null. A
    repeated row is the same document and is cut alike. A null id sorts first.
    """
    keyed = docs.withColumn("_doc", F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text")))
    marks = _marks(keyed.select(F.col("_doc").alias("doc"), "text"), least)
    repeated = marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark")
    runs = (
        marks.join(repeated.hint("merge"), "mark")
        .select("doc", F.explode("runs").alias("at"))
        .select("doc", "at.*")
        .distinct()
    )
    firsts = (
        runs.groupBy("run")
        .agg(F.first("lines").alias("lines"), F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    # A run has one number of lines; with it as a key both sides are dealt anew, and Spark can
    # split the rows of a very common line over several tasks.
    later = runs.join(firsts.hint("merge"), ["run", "lines"]).where(F.struct("doc", "place") != F.col("first"))
    cuts = later.groupBy("doc").agg(F.collect_list(F.struct("place", "lines")).alias("_cuts"))

    def cut(batches):
        for batch in batches:
            texts, totals, removed = [], [], []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("_cuts").to_pylist()):
                lines = (text or "").split("\n")
                filled = [k for k, line in enumerate(lines) if line]
                gone = {filled[p["place"] + k] for p in places or () for k in range(p["lines"])}
                texts.append("\n".join(x for k, x in enumerate(lines) if k not in gone) if gone else text)
                totals.append(len(filled))
                removed.append(len(gone))
            out = batch.drop_columns(["_cuts"])
            out = out.set_column(out.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            yield out.append_column("n_lines", pa.array(totals)).append_column("n_removed", pa.array(removed))

    kept = [f for f in docs.schema if f.name not in ("n_lines", "n_removed")]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    joined = keyed.alias("d").join(cuts.hint("merge").alias("c"), F.col("d._doc").eqNullSafe(F.col("c.doc")), "left")
    return joined.select(*(F.col(f"d.`{f.name}`") for f in kept), "c._cuts").mapInArrow(
        cut, f"{fields}, n_lines long, n_removed long"
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, less the long lines and runs of lines that occurred before."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    return drop_repeated_lines(docs.select("doc_id", "text"))
