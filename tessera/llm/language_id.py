"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three neighbouring letters are bound into one
vector (each letter's vector is rotated by its place, then all are multiplied), a text is the
sum of its trigrams' vectors, and a language's profile is the sum of the unit vectors of its
texts. A text takes the language whose profile has the largest cosine with it.

Letters are read in lower case; any run of other characters counts as one gap, and so do the
ends of a text. A null text, or one without letters, has no vector: it is left out of the
profiles and its language is ``und`` with score 0.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import pieces

DIMENSIONS = 1024
UNKNOWN = "und"


class Letters:
    """The letters met so far: code point to number (0 for a gap), number to vector."""

    def __init__(self, dimensions: int) -> None:
        self.known = np.zeros(0x110000, bool)
        self.number = np.zeros(0x110000, np.uint16)
        self.vectors = [self.vector(0, dimensions)]
        self.dimensions = dimensions

    @staticmethod
    def vector(code: int, dimensions: int) -> np.ndarray:
        return np.random.default_rng(code).integers(0, 2, dimensions, dtype=np.int8) * 2 - 1

    def read(self, codes: np.ndarray) -> np.ndarray:
        seen = np.zeros(0x110000, bool)
        seen[codes] = True
        for code in np.flatnonzero(seen & ~self.known).tolist():
            low = chr(code).lower()[0]
            if chr(code).isalpha():
                if not self.known[ord(low)] or not self.number[ord(low)]:
                    self.number[ord(low)] = len(self.vectors)
                    self.known[ord(low)] = True
                    self.vectors.append(self.vector(ord(low), self.dimensions))
                self.number[code] = self.number[ord(low)]
            self.known[code] = True
        return self.number[codes]

    def trigrams(self, keys: np.ndarray) -> np.ndarray:
        """The bound vectors of trigrams given as three 16-bit letter numbers."""
        table = np.stack(self.vectors)
        a, b, c = (keys >> np.uint64(s) & np.uint64(0xFFFF) for s in (32, 16, 0))
        return np.roll(table, 2, axis=1)[a] * np.roll(table, 1, axis=1)[b] * table[c]


def text_vectors(column: pa.Array, letters: Letters) -> Iterator[tuple[int, np.ndarray]]:
    """For runs of texts: index of the first, and a unit vector (or zeros) for each."""
    for first, data, bounds in pieces(column):
        codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
        number = letters.read(codes).astype(np.uint64)
        # Gaps at both ends of each text, then one gap for each run of gaps.
        text = np.repeat(np.arange(len(at) - 1), np.diff(at) + 2)
        framed = np.zeros(len(text), np.uint64)
        framed[np.arange(len(codes)) + 2 * np.repeat(np.arange(len(at) - 1), np.diff(at)) + 1] = number
        keep = (framed > 0) | (np.concatenate([[1], framed[:-1]]) > 0) | (np.diff(text, prepend=-1) > 0)
        framed, text = framed[keep], text[keep]
        keys = framed[:-2] << np.uint64(32) | framed[1:-1] << np.uint64(16) | framed[2:]
        inside = (text[:-2] == text[2:]) & (keys > 0)
        keys = np.sort(text[:-2][inside].astype(np.uint64) << np.uint64(48) | keys[inside])
        total = np.zeros((len(at) - 1, letters.dimensions), np.float32)
        if len(keys):
            starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
            counts = np.diff(np.append(starts, len(keys)))
            owner = (keys[starts] >> np.uint64(48)).astype(np.int64)
            terms, term = np.unique(keys[starts] & np.uint64((1 << 48) - 1), return_inverse=True)
            for low in range(0, len(terms), 4096):
                own = (term >= low) & (term < low + 4096)
                table = np.zeros((len(total), len(terms[low : low + 4096])), np.float32)
                table[owner[own], term[own] - low] = counts[own]
                total += table @ letters.trigrams(terms[low : low + 4096]).astype(np.float32)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        yield first, total / np.where(length > 0, length, 1)


def language_profiles(docs: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """A unit vector for each language in ``lang`` of the given documents.

    Rows without language or letters are left out. Tasks send one vector for each language
    they met; the profiles that reach the driver are as many as there are language codes.
    """

    def bundle(batches):
        letters, sums = Letters(dimensions), {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for first, vectors in text_vectors(batch.column("text"), letters):
                own = langs[first : first + len(vectors)]
                for lang in set(own):
                    sums[lang] = sums.get(lang, 0) + vectors[own == lang].sum(axis=0, dtype=np.float64)
        if sums:
            values = pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))
            yield pa.record_batch([pa.array(list(sums), pa.string()), values], ["lang", "vector"])

    sums = (
        docs.where("lang is not null and text is not null")
        .select("lang", "text")
        .mapInArrow(bundle, "lang string, vector array<double>")
        .select("lang", F.posexplode("vector").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
    )
    profiles: dict[str, np.ndarray] = {}
    for row in sums.collect():
        profiles.setdefault(row["lang"], np.zeros(dimensions))[row["place"]] = row["value"]
    return {k: v / np.linalg.norm(v) for k, v in sorted(profiles.items()) if v.any()}


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` without its text, with ``lang_pred`` and ``score``, the cosine (0 to 1).

    Only ``text`` is looked at. Ties go to the language that is first in the alphabet.
    """
    names = np.array([*profiles, UNKNOWN], object)
    table = np.stack([*profiles.values()]).astype(np.float32).T if profiles else None
    kept = [f for f in docs.schema if f.name not in ("text", "lang_pred", "score")]

    def predict(batches):
        letters = Letters(len(table) if profiles else 1)
        for batch in batches:
            rest = batch.drop_columns(["text"])
            for first, vectors in text_vectors(batch.column("text"), letters):
                some = vectors.any(axis=1) & bool(profiles)
                cosines = vectors @ table if profiles else np.zeros((len(vectors), 1))
                best = np.where(some, cosines.argmax(axis=1), len(names) - 1)
                score = np.where(some, cosines.max(axis=1), 0).clip(0, 1).astype(np.float64)
                yield (
                    rest.slice(first, len(vectors))
                    .append_column("lang_pred", pa.array(names[best].tolist(), pa.string()))
                    .append_column("score", pa.array(score))
                )

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return docs.select(*(F.col(f"`{f.name}`") for f in kept), "text").mapInArrow(
        predict, f"{fields}lang_pred string, score double"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, with profiles from two thirds of them.

    Documents whose crc32 of the id leaves 1 modulo 3 are held out of the profiles, so their
    predictions measure accuracy.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    profiles = language_profiles(docs.where(~held_out))
    return predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles)
