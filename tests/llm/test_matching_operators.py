"""Joins and searches against brute force on small rows."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from hourglass.llm import decontaminate, ngram_join, personal_data, vector_search


def _groups(texts, n=5, percent=75):
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    sets = [{tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set() for w in words]
    group = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= percent * len(one | other):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_similar_documents_equal_brute_force(spark):
    draw = random.Random(4)
    passage = " ".join(f"p{i}" for i in range(50))
    texts = [None, "", "two words", "Two WORDS", "two word", "zero\0byte in a word of six", "zero byte in a word of six"]
    for _ in range(12):
        words = [f"w{draw.randint(0, 5000)}" for _ in range(draw.randint(20, 150))]
        texts.append(" ".join(words))
        for _ in range(draw.randint(0, 4)):
            # Chains of edits: neighbours are similar, the ends may not be.
            words = [*words]
            words[draw.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
        texts.append(f"{passage} {texts[-1]}")
    # Many texts that share half their words and miss the threshold: they meet in many places and are never linked.
    common = [f"c{i}" for i in range(60)]
    texts += [" ".join([*common, *(f"own{i}x{j}" for j in range(draw.randint(14, 30)))]) for i in range(40)]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, size string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(rows).collect()}
    assert got == _groups(texts)


def test_sets_that_share_a_passage_with_one_other_are_compared_once(spark, monkeypatch):
    left = []

    def counted(df, label, saved=ngram_join.saved):
        out = saved(df, label)
        if label == "open-tiles":
            left.append(out.count())
        return out

    monkeypatch.setattr(ngram_join, "saved", counted)
    # Made up: texts in twos with half of their words in common, which is too little for a link.
    texts = [" ".join([*(f"shared{i // 2}x{j}" for j in range(40)), *(f"own{i}x{j}" for j in range(40))]) for i in range(12)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.component_id == r.doc_id for r in ngram_join.similar_documents(rows).collect())
    assert left == [0, 0]


def test_tiles_with_the_same_sets_count_once(spark):
    groups = {1: (10, 11), 2: (10, 11), 3: (10, 11, 12), 4: (10, 11, 12), 5: (10, 13, 12), 6: (10, 11, 13, 12), 7: (10, 14, 12)}
    tiles = spark.createDataFrame([(shingle, s) for shingle, sets in groups.items() for s in sets], "shingle long, set long")
    twos, larger = ngram_join._different_tiles(tiles)
    assert [tuple(r) for r in twos.collect()] == [(10, 11)]
    assert sorted(r.shingle for r in larger.collect()) == [3, 5, 6, 7]


def test_bitmaps_never_overstate_a_difference():
    draw = np.random.default_rng(5)
    for size in (1, 31, 32, 500):
        a, b = draw.integers(0, 1 << 62, size, dtype=np.uint64), draw.integers(0, 1 << 62, size // 2, dtype=np.uint64)
        both = np.union1d(a, b)
        one, other = ngram_join.bitmap(a), ngram_join.bitmap(both)
        while len(other) > len(one):
            other = other[: len(other) // 2] ^ other[len(other) // 2 :]
        assert sum(int(x).bit_count() for x in (one ^ other).view(np.uint64)) <= len(both) - len(np.unique(a))


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(6)
    vectors = [(i, (draw.normal(size=6) * draw.choice([0.1, 1, 30])).tolist()) for i in range(120)]
    vectors += [(200 + i, vectors[0][1]) for i in range(8)] + [(300, None), (301, [float("nan")] * 6), (302, [None] * 6), (350, [0.0] * 6)]
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in vector_search.top_products(rows, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()]
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors if i not in (300, 301, 302)}
    want = []
    for q in sorted(i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == want


def test_personal_data(spark):
    # Made up: addresses and numbers that belong to nobody; the name stands only beside its address.
    texts = [f"text {i} and more {chr(97 + i) * 3} Zorblax zb@example.org wrote {i * 7} letters" for i in range(6)]
    texts += [f"wrote text and more letters number {i}" for i in range(40)]
    texts += ["é card 4111 1111 1111 1111, ip 10.0.0.256 10.0.0.25", "call +1 (555) 010-9999 now", "1 " * 20_000, "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(rows).collect()}
    assert len(got) == len(texts)
    assert got[46] == [("card", 7, 26), ("ip", 42, 51)] and got[47] == [("phone", 5, 22)] and got[49] == got[50] == []
    assert [texts[0][a:b] for kind, a, b in got[0] if kind == "term"] == ["Zorblax"]
    clean = {r.doc_id: r.text for r in personal_data.sanitize_documents(rows).collect()}
    assert clean[0] == "text 0 and more aaa  [EMAIL] wrote 0 letters"
    assert clean[47] == "call [PHONE] now" and clean[50] is None and clean[10] == texts[10]


def test_revealing_terms_are_found_in_whole_texts(spark):
    # Made up for this test: the name stands far from its address, and twice.
    far = "and more letters " * 8
    texts = [f"Zorblax {far}{chr(97 + i) * 3} zb@example.org {i * 7} {far}by ZORBLAX." for i in range(6)]
    texts += [f"and more letters by number {i}" for i in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.sanitize_documents(rows).collect()}
    assert clean == {i: t.replace("Zorblax", "").replace("ZORBLAX", "").replace("zb@example.org", "[EMAIL]") for i, t in enumerate(texts)}


def _alignment(item, words):
    """The best local alignment, cell by cell."""
    above, best = [0] * (len(words) + 1), 0
    for one in item:
        row = [0]
        for j, other in enumerate(words):
            row.append(max(0, above[j] + (2 if one == other else -1), above[j + 1] - 1, row[j] - 1))
        best, above = max(best, *row), row
    return best / (2 * len(item))


def test_test_items_equal_full_alignment(spark):
    # Made up for this test: copies with more and more words changed, added and left out, among common words.
    draw = random.Random(8)
    common = [f"c{i}" for i in range(12)]
    items = [[draw.choice([*common, f"w{draw.randint(0, 500)}"]) for _ in range(size)] for size in [3, 4, 5, 5, 6, 8, 11, 17, 30, 40, 40]]
    items += [["same"] * 7, ["a", "b"], []]
    texts = [[], ["c1"]]
    for item in items * 8:
        copy = []
        for word in item:
            edit = draw.random() * draw.choice([1, 2, 4])
            copy += [word] if edit > 0.45 else draw.choice([[], ["new"], [word, "new"], ["new", word]])
        texts.append([*draw.choices(common, k=draw.randint(0, 30)), *copy, *draw.choices(common, k=draw.randint(0, 30))])
    texts.append([w for i, word in enumerate(items[-4]) for w in ([word, "added"] if i % 2 else [word])])
    texts.append(["c1", *items[2][:2], "changed", *items[2][3:]])
    documents = spark.createDataFrame([(i, " ".join(t), "clash") for i, t in enumerate(texts)] + [(-1, None, None)], "doc_id long, text string, score string")
    held = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (-1, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in decontaminate.find_test_items(documents, held).collect()}
    want = {(d, i): _alignment(item, text) for d, text in enumerate(texts) for i, item in enumerate(items) if len(item) > 2}
    assert got == {k: score for k, score in want.items() if score >= (0.6 if len(items[k[1]]) > 3 else 5 / 6)}
    assert len({i for _, i in got}) == 12 and len(got) > 60
    assert decontaminate.find_test_items(documents.limit(0), held).count() == decontaminate.find_test_items(documents, held.limit(0)).count() == 0
