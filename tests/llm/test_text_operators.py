"""Operators on texts, compared with plain versions on small made-up documents."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tessera.llm import (
    decontamination,
    fingerprints,
    language_id,
    language_model,
    line_dedup,
    packing,
    similarity_join,
    substring_dedup,
    toxicity,
    web_archive,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared lines, and odd ones."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeéß", k=pick.randint(2, 8))) for _ in range(400)]

    def text(n):
        return "".join(w + pick.choice("    \n") for w in pick.choices(vocabulary, k=n))

    base = [text(n) for n in (3, 8, 60, 150, 400)]
    near = [b.replace(b.split()[-1], "changed") for b in base]
    shared = [text(30) + base[2] + text(40) for _ in range(4)]
    odd = [None, "", "  \n\n ", "x", "one TWO\nthree", text(6000)]
    texts = [*base, *near, *base[2:], *shared, *odd]
    return [(k * 7 % 101, t) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The extra columns carry names that operators use inside.
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, doc int, bucket string")


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_near_duplicates_link_exactly_the_similar(docs, rows, width, percent):
    sets = {}
    for i, t in rows:
        w = words_of(t)
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    component = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {k: low if v == high else v for k, v in component.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.near_duplicates(docs, width, percent).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in sets}


def test_large_clusters_are_searched_in_pairs_of_blocks(docs):
    whole = similarity_join.near_duplicates(docs).collect()
    assert sorted(similarity_join.near_duplicates(docs, block=2).collect()) == sorted(whole)


def test_documents_with_text_of_their_own_leave_large_clusters(spark):
    pick = random.Random(3)
    made_up = [" ".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=100)) for _ in range(4)]
    texts = [made_up[0], made_up[0] + " end", made_up[0][:40] + made_up[1], made_up[2]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, cluster long")
    alone = {r.doc_id: r.alone for r in similarity_join.unshared_shingles(docs, 5, 3).collect()}
    assert alone.get(0, 0) == 0 and alone.get(1, 0) <= 1
    assert all(20 < alone[i] < 80 for i in (2, 3))



def test_repeated_lines_go_but_first_ones_stay(docs, rows):
    seen, expected = set(), {}
    for i, text in sorted(rows):
        lines = (text or "").split("\n")
        filled = [k for k, line in enumerate(lines) if line]
        gone = set()
        for a, b in zip(filled, filled[1:]):
            if (lines[a], lines[b]) in seen:
                gone |= {a, b}
            seen.add((lines[a], lines[b]))
        for a in filled:
            if len(words_of(lines[a])) >= 5 or len(lines[a].encode()) >= 60:
                gone |= {a} if lines[a] in seen else set()
                seen.add(lines[a])
        expected[i] = text if not gone else "\n".join(x for k, x in enumerate(lines) if k not in gone)
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_removed"]
    assert {r.doc_id: r.text for r in got.collect()} == expected


def test_a_repeated_long_line_goes_by_itself(spark):
    # Made-up texts: one sentence between lines that differ, and as a text of its own.
    long, unspaced = "Some words under some licence.", "許可" * 10
    texts = [f"a\n{long}\nshort\nb", f"c\n{long}\nd\nshort", long, unspaced, f"e\n{unspaced}\nf"]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {0: texts[0], 1: "c\nd\nshort", 2: "", 3: unspaced, 4: "e\nf"}


@pytest.mark.parametrize("frequent", [substring_dedup.FREQUENT, 3, 0])
def test_repeated_substrings(docs, rows, frequent):
    texts = [(i, (t or "").encode()) for i, t in rows]
    starts = Counter(t[k : k + 200] for _, t in texts for k in range(len(t) - 199))
    expected = {}
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if starts[t[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        expected[i] = (sum(gone), bytes(x for x, g in zip(t, gone) if not g))
    got = substring_dedup.drop_repeated_substrings(docs, frequent=frequent).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in got} == expected


def test_repeated_windows_are_counted_without_a_self_join(docs):
    plan = substring_dedup.drop_repeated_substrings(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window [" in plan and "LeftSemi" not in plan


def test_matches_by_the_compressed_index():
    pick = random.Random(3)
    for _ in range(60):
        least, base = pick.choice([1, 3, 16, 20]), bytes(pick.choices(b"ab", k=120))
        texts = [base[k : k + pick.randint(0, 90)] for k in (pick.randint(0, 100) for _ in range(4))]
        starts = Counter(t[k : k + least] for t in texts for k in range(len(t) - least + 1))
        expected = []
        for t in texts:
            expected += [k + least <= len(t) and starts[t[k : k + least]] > 1 for k in range(len(t))] + [False]
        assert substring_dedup.long_matches(texts, least).tolist() == expected


def test_language_model_lists_are_packed_exactly():
    pick = np.random.default_rng(7)
    for n in (1, 7, 8, 1000):
        keys = np.unique(pick.integers(1 << 40, 1 << 63, n, dtype=np.uint64) * np.uint64(2))
        assert (language_model._keys(language_model._packed_keys(keys, 1 << 40), 1 << 40) == keys).all()
        counts = np.append(pick.integers(1, 4, n) ** 20, [1, 2, 254, 255, 256])
        assert (language_model._counts(language_model._packed_counts(counts), n + 5) == counts).all()


@pytest.mark.parametrize("order,chars", [(2, 1000), (language_model.ORDER, 20_000), (language_model.ORDER, language_model.BLOCK_CHARS)])
def test_language_model_scores(docs, rows, order, chars):
    lists = {i: words_of(t) for i, t in rows}
    counts = Counter(tuple(x[k : k + n]) for x in lists.values() for n in range(1, order + 1) for k in range(len(x) - n + 1))
    total = sum(map(len, lists.values()))

    def score(x, k):
        longest = min(k + 1, order)
        for n in range(longest, 1, -1):
            own = tuple(x[k - n + 1 : k + 1])
            if counts[own] > 1:
                return math.log(0.4 ** (longest - n) * counts[own] / counts[own[:-1]])
        return math.log(0.4 ** (longest - 1) * counts[x[k],] / total)

    for r in language_model.score_documents(docs, order, chars, 100).collect():
        own = lists[r.doc_id]
        assert r.n_words == len(own)
        assert r.log_score == pytest.approx(sum(score(own, k) for k in range(len(own))), rel=1e-5)


def test_winnowing_keeps_each_window_minimum_rightmost():
    hashes = np.random.default_rng(1).integers(0, 9, 300, dtype=np.uint64) << np.uint64(32)
    expected = {max(k + j for j in range(7) if hashes[k + j] == hashes[k : k + 7].min()) for k in range(294)}
    assert set(fingerprints.winnow(hashes, 7).tolist()) == expected


def test_fingerprints_of_equal_and_odd_texts(docs, rows):
    found = fingerprints.add_fingerprints(docs.select("doc_id", "text"), {"text": "print"})
    prints = {r.doc_id: r.print for r in found.collect()}
    assert all(prints[a] == prints[b] for (a, x), (b, y) in combinations(rows, 2) if (x or "") == (y or ""))
    assert all((prints[i] == "") == (not t) for i, t in rows)
    alike = found.select(fingerprints.likeness("print", "print").alias("same")).collect()
    assert all(r.same == 1 for r in alike)


def test_short_texts_share_fingerprints_with_edited_copies(spark):
    # Made-up texts; the copy has another last quarter.
    pick = random.Random(6)
    texts = ["".join(pick.choices("abcdefgh ", k=n)) for n in range(20, 128)]
    rows = [(t, t[: len(t) - len(t) // 4] + "".join(pick.choices("uvwxyz", k=len(t) // 4))) for t in texts]
    found = fingerprints.add_fingerprints(spark.createDataFrame(rows, "a string, b string"), {"a": "x", "b": "y"}, near={"near": ("x", "y")})
    got = found.select("near", fingerprints.likeness("x", "y").alias("same")).collect()
    assert all(r.near == r.same > 0 for r in got)


def test_languages_of_held_out_texts(spark):
    # Made-up languages: each has its own letters and endings.
    pick = random.Random(2)
    ends = {"aa": ["ing", "the", "wha"], "bb": ["sch", "keit", "ung"], "cc": ["ción", "mente", "llo"]}
    texts = [(k, lang, " ".join("".join(pick.choices(ends[lang], k=2)) for _ in range(12))) for k in range(30) for lang in ends]
    rows = [*texts, (90, None, "x"), (91, "aa", None), (92, "bb", "123 !")]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    profiles = language_id.language_profiles(df.where("doc_id % 3 <> 1"))
    got = language_id.predict_language(df.where("doc_id % 3 = 1 or doc_id > 90"), profiles).collect()
    assert all(r.lang_pred == r.lang for r in got if r.doc_id < 90)
    assert {r.doc_id: (r.lang_pred, r.score) for r in got if r.doc_id > 90} == {91: ("und", 0.0), 92: ("und", 0.0)}
    assert all(0 <= r.score <= 1 for r in got)


def test_toxicity_of_held_out_texts(spark):
    # Made-up insults in made-up prose.
    pick = random.Random(4)
    plain = ["".join(pick.choices("abcdefgh", k=9)) for _ in range(300)]
    rows = []
    for k in range(900):
        own, toxic = pick.choices(plain, k=30), k % 4 == 0
        rows.append((k, " ".join([*own, *(pick.sample(["zonkhead", "flurbface", "grubwit"], 2) if toxic else [])]), int(toxic)))
    df = spark.createDataFrame([*rows, (1000, None, None), (1001, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df.where("doc_id % 3 <> 1"), df.where("doc_id % 3 <> 1"))
    got = df.select("doc_id", "toxic", toxicity.toxicity_score("text", model).alias("score")).collect()
    assert all((r.score >= 0.7) == (r.toxic == 1) for r in got)


def test_benchmark_passages(spark, docs, rows):
    text = rows[4][1].split()
    item, edited = " ".join(text[100:140]), " ".join([*text[200:229], "other"])
    items = spark.createDataFrame([(1, item), (2, edited), (3, None), (4, " "), (5, "not in any text at all")], "item_id long, text string")
    got = decontamination.with_benchmark_passages(docs, items).selectExpr("doc_id", "inline(passages)").collect()
    holders = {i for i, t in rows if t and item in " ".join(t.split())}
    assert {r.doc_id for r in got if r.item_id == 1} == holders
    assert {r.doc_id for r in got if r.item_id == 2} >= {rows[4][0]}
    assert not {r.item_id for r in got} - {1, 2}


def test_edited_copies_of_benchmark_items_are_found(spark):
    # Made-up items, copied with other first words, or with one word more or less.
    pick = random.Random(8)
    vocabulary = ["".join(pick.choices("abcdefghij", k=6)) for _ in range(3000)]
    items, texts = [], []
    for k in range(60):
        item = pick.choices(vocabulary, k=pick.randint(60, 90))
        at, around = pick.randint(1, len(item) - 2), pick.choices(vocabulary, k=90)
        items.append((k, " ".join(item)))
        for copy in (["other", "words", *item[2:]], item[:at] + item[at + 1 :], [*item[:at], "more", *item[at:]]):
            texts.append((len(texts), " ".join([*around[: 20 + k], *copy, *around[20 + k :]])))
    docs, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.with_benchmark_passages(docs, benchmark).selectExpr("doc_id", "inline(passages)").collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(k, k // 3) for k in range(len(texts))}


def test_packing_is_gapless_and_whole(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    got = packing.pack_documents(docs, path, capacity=256).toPandas()
    lengths = got.groupby("doc_id")["length"].sum().to_dict()
    assert lengths == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in rows}
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert own["length"].sum() <= 256
    assert got["sequence_id"].nunique() <= packing.fewest_bins(got["length"].to_numpy(), 256) + 2


def test_words_are_tokenized_as_in_their_texts(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [
        "", None, "a0b 0 00 x0", "<|endoftext|> <|ENDOFTEXT|> Ab<|endoftext|>cd", "\t \x0b a\u0301 \u0301b \u0130I\u0307 \u03a3\u03a3 \u212a",
        "it's 's DON'T 10,000.00 \uff10 \u0660", "x" * 5000 + " 0", "a\r\nb\u2028c\u00a0d",
    ]
    whole, want = Tokenizer.from_file(path), []
    for k, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [ids[i : i + 100] for i in range(0, len(ids), 100)]
        want += [(k, n, 100 * n, len(cut), zlib.crc32(cut.tobytes())) for n, cut in enumerate(cuts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, packing.token_pieces(docs, path, capacity=100).collect())) == want


def test_archive_round_trip(spark, scratch_dir):
    large = "<p>" + "é" * 100
    pages = [(3, "http://a.b.com/x", large), (1, "http://A.b.com/x#top", large), (2, None, None), (4, "http://[bad", "a\r\n\r\nWARC/1.1\r\n")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    web_archive.write_index(web_archive.write_archives(df, scratch_dir), scratch_dir, block_lines=2)
    got = {r.page_id: r for r in web_archive.read_archives(spark, scratch_dir).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None)
    }
    assert all(r.payload_digest == hashlib.sha256((h or "").encode()).hexdigest() for i, _, h in pages for r in [got[i]])
    assert bytes(got[4].payload) == pages[3][2].encode()
    assert [r[0] for r in web_archive.look_up(scratch_dir, "http://a.b.com/x")] == [1, 3]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    for operator in (
        similarity_join.near_duplicates,
        line_dedup.drop_repeated_lines,
        substring_dedup.drop_repeated_substrings,
        language_model.score_documents,
    ):
        assert operator(none).count() == 0
    assert language_id.predict_language(none, {}).count() == 0
