"""Toxicity scores by weak supervision.

1. Lexicon voters: words and word beginnings that mark toxic documents in a bounded sample of
   labelled ones are dealt into lists; a list votes when a document has one of its entries.
   Pattern voters look at the way a text is written (shouting, masked words and the like).
2. A generative label model explains how often each combination of votes occurs among all
   documents by a hidden class. It estimates how often each voter fires in either class, and
   which voters depend on each other (a tree of pairs, fitted anew in every round of EM).
3. A logistic classifier over hashed words learns the model's posterior labels on the sample,
   and scores every document.

Null and empty texts have no features and get the classifier's base score.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import FOLDED, Rolling, pieces, words
from tessera.session import shared_dir

#: Labelled documents that the lexicons and the classifier are fitted on, at most.
SAMPLE_ROWS = 20_000
LEXICONS = 12
PATTERNS = 4
VOTERS = LEXICONS + PATTERNS
#: Bytes other than ASCII letters and digits and those of longer characters end a word.
BREAKS = np.ones(256, bool)
BREAKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
UPPER = np.zeros(256, bool)
UPPER[65:91] = True


def _hashed_words(column: pa.Array, rolling: Rolling) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: hashed words and beginnings, the text that each is in, and the pattern
    voters' bits of each text.

    A word gives its hash and those of its first four, five and six bytes.
    """
    for _, data, bounds in pieces(column):
        starts, ends, at = words(data, bounds, BREAKS)
        rolling.load(data, FOLDED)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(at))
        hashes = [rolling.of(starts, np.minimum(ends, starts + size)) + np.uint64(size) for size in (4, 5, 6, 1 << 20)]

        def share(marked: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(marked)])
            return (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)

        def doubled(byte: str) -> np.ndarray:
            hit = data == ord(byte)
            return hit & np.concatenate([[False], hit[:-1]])

        signs = [share(UPPER[data]) > 0.3, *(share(doubled(c)) > 0 for c in "!*?")]
        patterns = sum(np.asarray(s, np.int64) << (LEXICONS + k) for k, s in enumerate(signs))
        yield np.concatenate(hashes), np.tile(text, len(hashes)), patterns


def _listed(hashes: np.ndarray, text: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``terms`` (sorted hashes) of a text's words, each once, and the texts."""
    if not len(terms) or not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    spot = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    hit = terms[spot] == hashes
    return np.divmod(np.unique(text[hit] * len(terms) + spot[hit]), len(terms))[::-1]


def _votes(listed: np.ndarray, text: np.ndarray, patterns: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """The votes of each text as bits; ``lexicon`` has the bit of each term's list."""
    votes = patterns.copy()
    np.bitwise_or.at(votes, text, lexicon[listed])
    return votes


def marks_class(counts: np.ndarray, inside: np.ndarray, n: int, n_inside: float) -> np.ndarray:
    """Which features are more frequent in a class than chance explains.

    ``inside`` of the ``counts`` documents with a feature are in the class, as are ``n_inside``
    of all ``n``. By Chernoff's bound, chance gives such a share with probability exp(-16) at
    most, so hardly any of the features are marked by mistake. Three in four documents with
    the feature must be in the class, too.
    """
    share = np.clip(n_inside / max(n, 1), 1e-9, 1 - 1e-9)
    part = np.clip(inside / np.maximum(counts, 1), 1e-9, 1 - 1e-9)
    surprise = counts * (part * np.log(part / share) + (1 - part) * np.log((1 - part) / (1 - share)))
    return (part > max(share, 0.75)) & (surprise > 16)


def mine_terms(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and beginnings that mark toxic documents, and the bit of the lexicon
    that each is dealt to: by turns, the most frequent first, so that every list has some of
    the common ones.

    ``sample`` (text, toxic) has a bounded number of rows.
    """

    def count(batches, terms: np.ndarray | None = None):
        rolling = Rolling()
        for batch in batches:
            for hashes, text, _ in _hashed_words(batch.column("text"), rolling):
                if terms is None:
                    order = np.lexsort((text, hashes))
                    hashes, text = hashes[order], text[order]
                    hashes = hashes[(np.diff(hashes, prepend=~hashes[:1]) != 0) | (np.diff(text, prepend=-1) != 0)]
                else:
                    hashes = terms[_listed(hashes, text, terms)[0]]
                found, n = np.unique(hashes, return_counts=True)
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n)], ["term", "n"])

    def total(rows: DataFrame, how) -> pd.DataFrame:
        counts = rows.select("text").mapInArrow(how, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        # Seven documents are the fewest that chance can't explain, as marks_class has it.
        return counts.where("n >= 7" if how is count else "true").toPandas()

    toxic = total(sample.where("toxic = 1"), count)
    terms = np.sort(toxic["term"].to_numpy(np.int64).view(np.uint64))
    inside = toxic.set_index("term")["n"].reindex(terms.view(np.int64)).to_numpy(float)

    def count_terms(batches):
        yield from count(batches, terms)

    others = total(sample.where("toxic <> 1"), count_terms).set_index("term")["n"]
    outside = others.reindex(terms.view(np.int64)).fillna(0).to_numpy(float)
    n_toxic, n = sample.agg(F.count(F.when(F.col("toxic") == 1, 1)), F.count("*")).first()
    marked = marks_class(inside + outside, inside, n, n_toxic)
    bits = np.zeros(marked.sum(), np.int64)
    bits[np.argsort(-inside[marked], kind="stable")] = 1 << (np.arange(len(bits)) % LEXICONS)
    return terms[marked], bits


class LabelModel:
    """A hidden toxic class behind binary votes, with dependent pairs of voters as a tree.

    ``patterns`` are combinations of votes with their ``counts``. ``known`` are those of the
    labelled examples: they weigh as much as all others together, or else the hidden class
    could become that of long documents, in which more voters fire.
    """

    def __init__(
        self, patterns: np.ndarray, counts: np.ndarray, known: np.ndarray, labels: np.ndarray, rounds: int = 50
    ) -> None:
        votes = (np.concatenate([patterns, known])[:, None] >> np.arange(VOTERS)) & 1
        counts = np.append(counts, np.full(len(known), counts.sum() / len(known)))
        self._fit(votes[len(patterns) :], counts[len(patterns) :], labels)
        posterior = self.posterior(patterns)
        for _ in range(rounds):
            self._fit(votes, counts, np.append(posterior, labels))
            new = self.posterior(patterns)
            if np.abs(new - posterior).max(initial=0) < 1e-6:
                break
            posterior = new

    def _fit(self, votes: np.ndarray, counts: np.ndarray, posterior: np.ndarray) -> None:
        weights = np.stack([counts * (1 - posterior), counts * posterior])
        self.prior = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        # pair[y, i, j, a, b]: how often voters i and j say a and b in class y.
        sides = np.stack([1 - votes, votes]).astype(float)
        pair = np.einsum("yp,api,bpj->yijab", weights, sides, sides, optimize=True) + 0.25
        pair /= pair.sum(axis=(3, 4), keepdims=True)
        single = np.stack([pair[:, i, i].diagonal(axis1=1, axis2=2) for i in range(VOTERS)], axis=1)
        single /= single.sum(axis=2, keepdims=True)
        apart = single[:, :, None, :, None] * single[:, None, :, None, :]
        shared = np.einsum("y,yij->ij", self.prior, (pair * np.log(pair / apart)).sum(axis=(3, 4)))
        self.accuracy, self.pair, self.parent = single, pair, {0: None}
        while len(self.parent) < VOTERS:  # the tree that holds the most shared information
            _, i, j = max((shared[i, j], i, j) for i in self.parent for j in range(VOTERS) if j not in self.parent)
            self.parent[j] = i

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """The probability of the toxic class for each combination of votes."""
        votes = (patterns[:, None] >> np.arange(VOTERS)) & 1
        log = np.log(self.prior)[:, None] + np.zeros(len(patterns))
        for j, i in self.parent.items():
            if i is None:
                log += np.log(self.accuracy[:, j, votes[:, j]])
            else:
                both = self.pair[:, i, j]
                log += np.log((both / both.sum(axis=2, keepdims=True))[:, votes[:, i], votes[:, j]])
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))


def fit_logistic(
    features: np.ndarray, owner: np.ndarray, labels: np.ndarray, n_features: int, steps: int = 300, decay: float = 1e-5
) -> tuple[np.ndarray, float]:
    """Weights and base of a logistic classifier on soft labels, by Adam over all rows."""
    weights, base = np.zeros(n_features + 1), n_features
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        score = weights[base] + np.bincount(owner, weights[features], len(labels))
        error = (1 / (1 + np.exp(-np.clip(score, -500, 500))) - labels) / max(len(labels), 1)
        slope = np.append(np.bincount(features, error[owner], n_features), error.sum()) + decay * weights
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return weights[:base], float(weights[base])


@dataclass
class ToxicityModel:
    """Hashes of the telling words and beginnings, their weights, and the base of the score."""

    terms: np.ndarray
    weights: np.ndarray
    base: float


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    The lexicons and the classifier use ``sample_rows`` labelled documents at most, chosen by a
    hash of the id; the label model counts the votes on all of ``docs``. Rows without a label
    or a text are no examples. Without any telling word every document scores near 0.
    """
    docs = docs.select("doc_id", "text")
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    # The sample's size is bounded, so its ids can go to every task.
    path = shared_dir(docs.sparkSession, "toxicity_sample")
    # Copies of one toxic document would make each of its rare words look telling. Near copies
    # mostly share the smallest hash of their long words, and one document stands for each.
    long_words = F.regexp_extract_all("text", F.lit(r"(\p{L}{8,})"))
    family = F.coalesce(F.array_min(F.transform(long_words, lambda w: F.xxhash64(w))), F.xxhash64("text"))
    examples = docs.where("text is not null").join(F.broadcast(chosen), "doc_id").groupBy("toxic", family.alias("family"))
    examples.agg(F.min_by("text", "doc_id").alias("text")).select("text", "toxic").repartition(16).write.parquet(path)
    sample = docs.sparkSession.read.parquet(path)
    terms, lexicon = mine_terms(sample)

    def vote(batches):
        rolling, total = Rolling(), np.zeros(1 << VOTERS, np.int64)
        for batch in batches:
            for hashes, text, patterns in _hashed_words(batch.column("text"), rolling):
                votes = _votes(*_listed(hashes, text, terms), patterns, lexicon)
                total += np.bincount(votes, minlength=1 << VOTERS)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], ["votes", "n"])

    # There are 2 ** VOTERS combinations at most, however many documents.
    table = docs.select("text").mapInArrow(vote, "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n")).toPandas()
    if not len(terms) or not len(table):
        return ToxicityModel(terms, np.zeros(len(terms)), -10.0)
    def describe(batches):
        rolling = Rolling()
        for batch in batches:
            for hashes, text, patterns in _hashed_words(batch.column("text"), rolling):
                listed, owner = _listed(hashes, text, terms)
                own = np.split(listed, np.searchsorted(owner, np.arange(1, len(patterns))))
                votes = _votes(listed, owner, patterns, lexicon)
                yield pa.record_batch([pa.array(own, pa.list_(pa.int64())), pa.array(votes)], ["listed", "votes"])

    def describe_labelled(batches):
        for batch in batches:
            described = pa.Table.from_batches(describe([batch])).combine_chunks()
            yield from described.append_column("toxic", batch.column("toxic").cast(pa.int64())).to_batches()

    examples = sample.select("text", "toxic").mapInArrow(describe_labelled, "listed array<long>, votes long, toxic long").toPandas()
    listed = np.concatenate([*examples["listed"], np.zeros(0, np.int64)]).astype(np.int64)
    owner = np.repeat(np.arange(len(examples)), examples["listed"].map(len))
    votes = examples["votes"].to_numpy(np.int64)
    model = LabelModel(
        table["votes"].to_numpy(np.int64), table["n"].to_numpy(float), votes, examples["toxic"].to_numpy(float)
    )
    posterior = model.posterior(votes)
    return ToxicityModel(terms, *fit_logistic(listed, owner, posterior, len(terms)))


def toxicity_score(text: str | Column, model: ToxicityModel) -> Column:
    """The probability (0 to 1) that a text is toxic."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rolling, sums = Rolling(), [np.zeros(0)]
        for hashes, text, patterns in _hashed_words(pa.array(texts, pa.string()), rolling):
            listed, owner = _listed(hashes, text, model.terms)
            sums.append(np.bincount(owner, model.weights[listed], len(patterns)))
        return pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate(sums) + model.base, -500, 500))))

    return score(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels.

    Documents whose crc32 of the id leaves 1 modulo 3 are held out of all fitting.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "toxic")
    model = fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
