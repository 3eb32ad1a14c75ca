"""Importance resampling, compared with a plain version on made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tessera.llm.importance_sampling import cutoff, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(docs, target, percent, least, buckets, longest):
    def features(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(x.encode()) % buckets for x in runs]

    source, wanted = Counter(), Counter()
    for _, text in docs:
        source.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    ratio = (source.total() + buckets) / (wanted.total() + buckets)
    rows = []
    for doc_id, text in docs:
        n_words, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) / (source[b] + 1) * ratio)) for b in found)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((n_words, doc_id, len(found), weight, weight + noise))
    able = sorted((r for r in rows if r[0] >= least), key=lambda r: (-r[4], r[1]))
    ranks = {r[1]: k + 1 for k, r in enumerate(able[: len(able) * percent // 100])}
    return sorted((*r[1:], ranks.get(r[1])) for r in rows)


@pytest.mark.parametrize("percent,least,longest", [(10, 20, 1), (33, 1, 2), (100, 0, 3), (0, 5, 1)])
def test_draws_what_a_plain_version_draws(spark, percent, least, longest):
    pick = random.Random(3)
    words = ["Alpha", "beta", "naïve", "x1", "Ünder", "gamma_ray", "don't", "語"]
    docs = [(k * 7, " ".join(pick.choices(words, k=pick.randint(0, 60)))) for k in range(150)]
    docs += [(1, None), (2, ""), (3, " .,;\n"), (4, "alpha " * 5000)]
    target = ["alpha BETA x1 x1", "gamma ray", None, ""]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    found = resample(table, texts, percent, least, 50, longest).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == plain(docs, target, percent, least, 50, longest)


def test_cutoff_is_exact_with_ties_and_uneven_partitions(spark):
    pick = random.Random(4)
    keys = [(pick.choice([5, 5, 7, -2, 90, 1000 + k]), k // 2) for k in range(300)]
    table = spark.createDataFrame(keys, "score long, doc_id long").repartition(7, "score")
    ordered = sorted(keys, key=lambda r: (-r[0], r[1]))
    assert [cutoff(table, n) for n in (1, 2, 77, 299, 300)] == [ordered[n - 1] for n in (1, 2, 77, 299, 300)]


def test_repeated_rows_and_empty_tables(spark):
    texts = spark.createDataFrame([("a b",)], "text string")
    same = spark.createDataFrame([(1, "a b c")] * 10 + [(None, "a b c")], "doc_id long, text string")
    ranks = [r["rank"] for r in resample(same, texts, 50, 1).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4, 5] and len(ranks) == 11
    assert resample(same.limit(0), texts).count() == 0
    assert resample(same, texts.limit(0), 50, 1).count() == 11
