"""Near-duplicate documents by the overlap of their word shingles (T-occurrence search).

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.
The join is exact and never lists the pairs of a group:

1. Documents with equal sets form one class; only its smallest id goes on.
2. Candidates: a set's shingles are dealt into more parts than two linked sets of that size
   can differ in, so linked sets have equal parts. Hashes of parts meet in buckets, each
   task sends a hash once, and equal hashes tie documents into clusters.
   Chance ties join ever more documents as their number grows. From a large cluster, those that
   have too many shingles for themselves to link with anything go, and the others meet again.
3. Inside blocks of a cluster, inverted lists from shingle to document answer each document
   by T-occurrence search: the short lists are merged, the long ones only probed by binary
   search for what the merge has found (DivideSkip; Li, Lu and Lu, ICDE 2008), and documents
   with the required overlap are linked.
4. Linked documents form components, named by their smallest id.

Null and empty texts, and texts of white space alone, have an empty set and link with
nothing. Repeated ids are read as one document each; a null id is left out.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import FOLDED, Rolling, mix, pieces, shingles, words
from tessera.operators.graph import connected_components
from tessera.session import shared_dir

#: Shingles are told apart by so many bits; the bits above hold a text's place in its piece.
BITS = np.uint64(48)
MASK = np.uint64((1 << 48) - 1)
#: Documents in which to look for common shingles, and how many of these to know. Both only
#: decide how many candidates there are, not which documents link.
COMMON_SAMPLE = 10_000
COMMON_SHINGLES = 200_000
#: Shingles of large clusters that one task compares, about half of which it gets.
SHINGLES_TOGETHER = 4_000_000


def _sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: index of the first, distinct shingles (text by text), bounds."""
    rolling = Rolling()
    for first, data, bounds in pieces(column):
        starts, ends, at = words(data, bounds)
        hashes, text = shingles(rolling.load(data, FOLDED).of(starts, ends), at, width)
        # Batches hold fewer than 2^16 texts; Spark's default is 10,000 rows.
        keys = np.sort((text.astype(np.uint64) << BITS) | (hashes & MASK))
        keys = keys[np.diff(keys, prepend=np.uint64((1 << 64) - 1)) != 0]
        yield first, keys & MASK, np.searchsorted(keys >> BITS, np.arange(len(bounds)))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return totals[bounds[1:]] - totals[bounds[:-1]]


def shingle_digests(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, a, b): the size of each document's set and a 128-bit digest."""

    def digest(batches):
        for batch in batches:
            for first, tokens, bounds in _sets(batch.column("text"), width):
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(first, len(bounds) - 1),
                        "n_shingles": np.diff(bounds).astype(np.int64),
                        "a": _sums(mix(tokens), bounds).view(np.int64),
                        "b": _sums(mix(tokens + np.uint64(1 << 60)), bounds).view(np.int64),
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_shingles long, a long, b long")


class Parts:
    """How many parts the sets of each size are dealt into.

    Sizes fall into classes whose largest is at most 1 / threshold times the smallest, so
    linked sets lie in the same class or in neighbouring ones.
    """

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.largest = [0]

    def class_of(self, sizes: np.ndarray) -> np.ndarray:
        while self.largest[-1] <= sizes.max(initial=0):
            low = self.largest[-1] + 1
            self.largest.append(max(low, low * 100 // self.percent))
        return np.searchsorted(self.largest, sizes)

    def differing(self, kind: np.ndarray) -> np.ndarray:
        """The most shingles in which two linked sets differ, the larger being of this class."""
        while len(self.largest) <= kind.max(initial=0):
            self.class_of(np.array([self.largest[-1] + 1]))
        return 2 * np.asarray(self.largest)[kind] * (100 - self.percent) // (100 + self.percent)


def common_shingles(docs: DataFrame, width: int, n_docs: int) -> np.ndarray:
    """The most frequent shingles that a bounded sample of documents repeats, sorted."""

    def count(batches):
        for batch in batches:
            for _, tokens, _ in _sets(batch.column("text"), width):
                found, n = np.unique(tokens, return_counts=True)
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n)], ["token", "n"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(-(-n_docs // COMMON_SAMPLE) or 1)) == 0)
    counts = sample.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    common = counts.where("n >= 5").orderBy(F.desc("n"), "token").limit(COMMON_SHINGLES).select("token").toPandas()
    return np.sort(common["token"].to_numpy(np.int64).view(np.uint64))


def _part_hashes(
    tokens: np.ndarray, bounds: np.ndarray, parts: Parts, common: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of each set, for its own class and the next, with the set's index.

    There are a few parts more than needed, so linked sets have several equal parts. Those
    without a rare shingle would tie many unlike documents together; they are left out unless
    a set has so many that all its equal parts might be among them.
    """
    sizes = np.diff(bounds)
    rare = np.ones(len(tokens), bool)
    if len(common):
        rare = common[np.minimum(np.searchsorted(common, tokens), len(common) - 1)] != tokens
    owner = np.repeat(np.arange(len(sizes)), sizes)
    hashes, owners = [], []
    for step in (0, 1):
        kind = parts.class_of(sizes) + step
        differing = parts.differing(kind)
        spare = 3 + differing // 7
        count = np.where(sizes > 0, differing + 1 + spare, 0)
        base = np.concatenate([[0], np.cumsum(count)])
        cell = base[owner] + (mix(tokens) % count[owner].astype(np.uint64)).astype(np.int64)
        total = np.zeros(base[-1], np.uint64)
        np.add.at(total, cell, mix(tokens ^ np.uint64(0x5555)))
        telling = np.bincount(cell[rare], minlength=base[-1]) > 0
        of = np.repeat(np.arange(len(sizes)), count)
        filled = np.bincount(cell, minlength=base[-1]) > 0
        others, blank = (count - np.bincount(of[x], minlength=len(sizes)) for x in (telling, filled))
        keep = telling | (filled & (others > spare)[of]) | (blank > spare)[of]
        part = (np.arange(base[-1]) - base[of]).astype(np.uint64)
        salt = mix((kind[of].astype(np.uint64) << np.uint64(32)) | part)
        hashes.append(mix(total + salt)[keep])
        owners.append(of[keep])
    return np.concatenate(hashes), np.concatenate(owners)


def _dealt(hashes: np.ndarray, owners: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Sorted hashes and their owners, packed in a row for each bucket."""
    bucket = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1))
    rows = [
        # The top bits tell the bucket; 48 of the others tell the part.
        (k, (hashes[i:j] << np.uint64(8) >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6].tobytes(), owners[i:j].tobytes())
        for k, (i, j) in enumerate(zip(cuts, cuts[1:]))
        if i < j
    ]
    if rows:
        yield pa.record_batch([pa.array(x) for x in zip(*rows)], ["bucket", "keys", "ids"])


def _met(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a bucket and their owners, in order."""
    raw = np.frombuffer(b"".join(pdf["keys"]), np.uint8).reshape(-1, 6)
    keys = np.zeros((len(raw), 8), np.uint8)
    keys[:, :6] = raw
    keys, ids = keys.view(np.uint64)[:, 0], np.frombuffer(b"".join(pdf["ids"]), np.int64)
    order = np.lexsort((ids, keys))
    return keys[order], ids[order]


def unshared_shingles(docs: DataFrame, width: int, buckets: int) -> DataFrame:
    """(doc_id, alone): how many shingles no other document of the same ``cluster`` has.

    Only every other shingle is looked at, so a document may have more of them, but not fewer.
    """

    def deal(batches):
        for batch in batches:
            ids, cluster = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "cluster"))
            for first, tokens, bounds in _sets(batch.column("text"), width):
                row = first + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                some = mix(tokens) % np.uint64(2) == 0
                hashes, owners = mix(tokens[some] ^ mix(cluster[row[some]].view(np.uint64))), ids[row[some]]
                order = np.argsort(hashes)
                yield from _dealt(hashes[order], owners[order], buckets)

    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        keys, ids = _met(pdf)
        new = np.diff(keys, prepend=~keys[:1]) != 0
        found, n = np.unique(ids[new & np.append(new[1:], True)], return_counts=True)
        return pd.DataFrame({"doc_id": found, "n": n})

    dealt = docs.select("doc_id", "text", "cluster").mapInArrow(deal, "bucket long, keys binary, ids binary")
    counts = dealt.groupBy("bucket").applyInPandas(count, "doc_id long, n long")
    return counts.groupBy("doc_id").agg(F.sum("n").alias("alone"))


def candidate_edges(docs: DataFrame, width: int, percent: int, buckets: int, common: np.ndarray) -> DataFrame:
    """Edges (u, v) that connect all documents with an equal part, as stars."""

    def deal(batches):
        parts = Parts(percent)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
            for first, tokens, bounds in _sets(batch.column("text"), width):
                hashes, owner = _part_hashes(tokens, bounds, parts, common)
                found.append((hashes, ids[first + owner]))
            hashes, owners = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((owners, hashes))
            hashes, owners = hashes[order], owners[order]
            new = np.diff(hashes, prepend=~hashes[:1]) != 0
            # Within the batch, equal parts tie their documents here; one of them goes on.
            lead = owners[new][np.cumsum(new) - 1]
            edges = np.unique(np.stack([owners[~new], lead[~new]]), axis=1)
            yield pa.record_batch(
                [pa.array([-1]), pa.array([edges[0].tobytes()]), pa.array([edges[1].tobytes()])],
                ["bucket", "keys", "ids"],
            )
            hashes, owners = hashes[new], owners[new]
            yield from _dealt(hashes, owners, buckets)

    def tie(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf["bucket"].iloc[0] < 0:
            u, v = (np.frombuffer(b"".join(pdf[c]), np.int64) for c in ("keys", "ids"))
            return pd.DataFrame({"u": u, "v": v})
        keys, ids = _met(pdf)
        new = np.diff(keys, prepend=~keys[:1]) != 0
        lead = ids[new][np.cumsum(new) - 1]
        u, v = np.unique(np.stack([ids[~new], lead[~new]]), axis=1)
        return pd.DataFrame({"u": u, "v": v})

    dealt = docs.select("doc_id", "text").mapInArrow(deal, "bucket long, keys binary, ids binary")
    spread = F.when(F.col("bucket") < 0, F.xxhash64("keys") % buckets).otherwise(F.lit(0))
    return dealt.groupBy("bucket", spread).applyInPandas(tie, "u long, v long")


def t_occurrence_components(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of one set of its component, the same for all its members.

    ``sets`` are sorted arrays of distinct shingles. Each set queries the inverted lists of
    the sets that are no larger. Of sets that are already in one component, it is enough to
    find one that links with the query, so a group of copies costs one look at each member.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    root = np.arange(len(order))
    if not sizes.sum():
        return root
    tokens = np.concatenate([sets[i] for i in order])
    by = np.argsort(tokens, kind="stable")
    posting = np.repeat(np.arange(len(order)), sizes)[by]
    new = np.flatnonzero(np.diff(tokens[by], prepend=~tokens[by][:1]) != 0)
    length = np.diff(np.append(new, len(tokens)))
    term = np.empty(len(tokens), np.int64)
    term[by] = np.repeat(np.arange(len(new)), length)
    listed = np.repeat(np.arange(len(new)), length) * len(order) + posting
    at = np.concatenate([[0], np.cumsum(sizes)])
    smallest = np.searchsorted(sizes, -(-percent * sizes // 100))
    for q in range(1, len(order)):
        own = term[at[q] : at[q + 1]]
        own = own[length[own] > 1]
        # Any set that is no larger and links shares at least this many shingles.
        least = int(-(-percent * sizes[q] // 100))
        if len(own) < least or not least:
            continue
        own = own[np.argsort(length[own], kind="stable")]
        # The long lists are left out of the merge: as many as DivideSkip's cost rule says.
        n_long = min(least - 1, int(least / (0.01 * np.log2(length[own[-1]]) + 1)))
        short, long = own[: len(own) - n_long], own[len(own) - n_long :]
        spans = length[short]
        merged = posting[np.repeat(new[short] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())]
        merged = merged[(merged >= smallest[q]) & (merged < q)]
        shared = np.bincount(merged - smallest[q], minlength=1)
        left = np.flatnonzero(shared >= least - n_long)
        left = left[np.argsort(-shared[left], kind="stable")]
        while len(left):
            some = np.sort(np.unique(root[left + smallest[q]], return_index=True)[1])[:64]
            tried = left[some]
            probes = long[:, None] * len(order) + (tried + smallest[q])[None, :]
            spot = np.minimum(np.searchsorted(listed, probes), len(listed) - 1)
            both = shared[tried] + (listed[spot] == probes).sum(axis=0)
            linked = tried[100 * both >= percent * (sizes[q] + sizes[tried + smallest[q]] - both)] + smallest[q]
            for r in np.unique(root[linked]):
                root[root == r] = root[q]
            left = np.delete(left, some)
            left = left[root[left + smallest[q]] != root[q]]
    result = np.empty(len(order), np.int64)
    result[order] = np.asarray(order)[root]
    return result


def _packed_sets(docs: DataFrame, width: int) -> DataFrame:
    """The rows of ``docs`` with the shingles of ``text`` in its place, as ``tokens``."""
    kept = [f for f in docs.schema if f.name != "text"]

    def pack(batches):
        for batch in batches:
            rest = batch.drop_columns(["text"])
            for first, tokens, bounds in _sets(batch.column("text"), width):
                sets = pa.array([tokens[i:j].tobytes() for i, j in zip(bounds, bounds[1:])], pa.binary())
                yield rest.slice(first, len(bounds) - 1).append_column("tokens", sets)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return docs.select(*(f.name for f in kept), "text").mapInArrow(pack, f"{fields}, tokens binary")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, block: int = 4000) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100, over all documents.

    ``docs`` has a long ``doc_id`` and a string ``text``; other columns are ignored. Words
    are runs of characters other than ASCII white space, with A-Z read as a-z; a text with
    fewer than ``width`` words has its whole sequence as its only shingle. Returns (doc_id,
    n_shingles, component_id), where component_id is the smallest id that a document reaches
    by links, itself included. Clusters of more than ``block`` candidates lose the documents
    that can't link; where more are left, they are searched in pairs of blocks.
    """
    spark = docs.sparkSession
    folder = shared_dir(spark, "near_duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")

    def written(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    digests = written("digests", shingle_digests(docs, width))
    classes = digests.where("n_shingles > 0").groupBy("n_shingles", "a", "b").agg(F.min("doc_id").alias("lead"))
    n_docs = digests.count()
    buckets = max(64, n_docs // 2000)
    common = common_shingles(docs, width, n_docs)

    def clustered(name: str, some: DataFrame) -> DataFrame:
        edges = written(f"candidates{name}", candidate_edges(some, width, percent, buckets, common).distinct())
        clusters = connected_components(
            edges.select(F.explode(F.array("u", "v")).alias("id")), edges
        ).withColumnRenamed("component", "cluster")
        return clusters.join(classes, clusters.id == classes.lead).select("id", "cluster", "n_shingles")

    members = written("members", clustered("", docs))
    texts, before = docs, None
    while True:
        large = members.groupBy("cluster").agg(F.count("*").alias("n")).where(F.col("n") > block)
        crowd = members.join(large, "cluster", "left_semi")
        n, total = crowd.agg(F.count("*"), F.sum("n_shingles")).first()
        if not n or (before and n > 0.9 * before):
            break
        before, name = n, f"_{n}"
        texts = written(f"texts{name}", texts.join(crowd.select(F.col("id").alias("doc_id"), "cluster", "n_shingles"), "doc_id"))
        alone = unshared_shingles(texts, width, 1 + total // SHINGLES_TOGETHER)
        # A linked document shares this part of its shingles with a single other one.
        hopeless = texts.join(alone, "doc_id").where(F.col("alone") * 100 > F.col("n_shingles") * (100 - percent))
        texts = written(f"kept{name}", texts.join(hopeless.select("doc_id"), "doc_id", "left_anti").select("doc_id", "text"))
        members = written(
            f"members{name}", members.join(large, "cluster", "left_anti").select(members.columns).unionByName(clustered(name, texts))
        )
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / block).alias("chunks")).where("chunks > 1")
    small = F.col("chunks").isNull()
    placed = (
        members.join(sizes, "cluster", "left")
        .withColumn("chunk", F.pmod(F.xxhash64("id"), F.coalesce("chunks", F.lit(1))))
        .select(
            F.col("id").alias("doc_id"),
            F.when(small, F.array(F.pmod(F.xxhash64("cluster"), F.lit(buckets))))
            .otherwise(
                F.transform(
                    F.sequence(F.lit(0).cast("long"), F.coalesce("chunks", F.lit(1)) - 1),
                    lambda k: F.xxhash64("cluster", F.least(k, "chunk"), F.greatest(k, "chunk")),
                )
            )
            .alias("blocks"),
        )
    )

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop_duplicates("doc_id")
        ids = pdf["doc_id"].to_numpy()
        root = t_occurrence_components([np.frombuffer(x, np.uint64) for x in pdf["tokens"]], percent)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"u": ids[linked], "v": ids[root[linked]]})

    links = written(
        "links",
        _packed_sets(docs.join(placed.hint("merge"), "doc_id"), width)
        .select("doc_id", "tokens", F.explode("blocks").alias("block"))
        .groupBy("block")
        .applyInPandas(search, "u long, v long"),
    )
    linked = connected_components(links.select(F.explode(F.array("u", "v")).alias("id")), links)
    # Every member of a class takes the component of the class's smallest id; a component's
    # smallest id is the smallest of its classes' leads.
    components = classes.join(linked, classes.lead == linked.id, "left").select(
        "n_shingles", "a", "b", F.coalesce("component", "lead").alias("component_id")
    )
    return digests.join(components, ["n_shingles", "a", "b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the documents table: three-word shingles, similarity 0.9."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    return near_duplicates(docs, width=3, percent=90)
