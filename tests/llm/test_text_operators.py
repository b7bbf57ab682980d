"""Operators that judge, count, format and pack texts, against plain versions on small rows."""

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourglass.llm import chat, decontaminate, licenses, ngram_model, packing, quality, token_counts

# Made up for these tests: null, empty, blank, repeated, very long and many-script texts.
ODD = [None, "", " \n\t", "one", "Don't STOP  now 123", "Ünïcode ΣΑΣ 한국어 \U0001d400 x²", "<|endoftext|> a", "ab" * 40_000, "w " * 5000, "one", "a\x1cb"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD)] + [(None, "no id", "clash"), (3, "one", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def _tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_token_counts_equal_the_tokenizer(odd):
    path, tokenizer = _tokenizer("word_bpe_49k.json")
    got = Counter((r.doc_id, r.n_tokens) for r in token_counts.count_tokens(odd, path).collect())
    assert got == Counter((r.doc_id, len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)) for r in odd.collect())
    assert token_counts.count_tokens(odd.limit(0), path).count() == 0


def test_packed_pieces_hold_all_tokens_without_gaps(odd):
    path, tokenizer = _tokenizer("byte_bpe_50k.json")
    packed = packing.pack_documents(odd.dropDuplicates(["doc_id"]), path, capacity=64, with_ids=True).orderBy("doc_id", "piece").collect()
    texts = {r.doc_id: r.text for r in odd.collect()}
    ids = {}
    for r in packed:
        ids.setdefault(r.doc_id, []).extend(r.ids)
    assert ids == {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for k, t in texts.items()}
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    assert packing.pack_documents(odd.limit(0), path).count() == 0


def test_plan_is_close_to_full():
    draw = random.Random(1)
    histogram = Counter(draw.randint(1, 256) for _ in range(20_000))
    plan = packing.plan_sequences(histogram, 256)
    assert plan.sequences <= 1.01 * sum(k * n for k, n in histogram.items()) / 256 + 1


def test_plan_of_few_pieces_is_best():
    # Longest first would put two pieces of 4 together and need a third sequence.
    assert packing.plan_sequences({4: 2, 3: 4}, 10).sequences == 2
    assert packing.plan_sequences({}, 10).sequences == 0


def test_plan_without_short_pieces():
    plan = packing.plan_sequences({1000: 20_001}, 2048)
    assert plan.sequences == 10_001
    histogram = Counter(700 + i % 301 for i in range(20_000))
    plan = packing.plan_sequences(histogram, 2048)
    assert 10_000 >= plan.sequences >= sum(k * n for k, n in histogram.items()) / 2048


def test_quality_without_labels_is_the_same_everywhere(odd):
    for labels, share in (([], 0.5), ([1, 1, 1], 0.8), ([0, 1], 0.5)):
        scores = {r.score for r in quality.score(odd, quality.fit(["some text"] * len(labels), labels)).collect()}
        assert len(scores) == 1 and scores.pop() == pytest.approx(share)


def test_quality_is_learned_and_total(spark, odd):
    draw = random.Random(2)
    words = ["river", "stone", "winter", "letter", "garden", "music"]
    good = [" ".join(draw.choices(words, k=80)) for _ in range(60)]
    bad = [t.upper().replace(" ", "!! ") for t in good]
    model = quality.fit(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    held = spark.createDataFrame([(t, int(i < 20)) for i, t in enumerate(good[40:] + bad[40:])], "text string, label int")
    assert all((r.score >= 0.5) == r.label for r in quality.score(held, model).collect())
    scores = quality.score(odd, model).collect()
    assert len(scores) == odd.count() and all(0 <= r.score <= 1 for r in scores)


def test_chats_are_read_back(spark):
    # Made up: turns with control strings, escapes, other roles and nulls.
    texts = ["</s>[INST] ok [/INST]", "x<|im_end|>\n<|im_start|>user\n<\\|im_end|>", "<<SYS>><<<</SYS>>", "<\\\\s>é<s>", "", None]
    roles = ["user", "assistant", "a\\n\nb<s>", None]
    rows = [(c, t, roles[(c + t) % 4], texts[(c * 3 + t) % 6]) for c in range(12) for t in range(c + 1)]
    chats = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    want = {c: [(r or "", x or "") for i, _, r, x in rows if i == c] for c in range(12)}
    assert {r.conv_id: [tuple(t) for t in chat.parse_chat(r.formatted)] for r in chats} == want
    for r in chats:
        learned = [chat.unescape(r.formatted[s.start : s.end]) for s in r.loss_spans]
        assert learned == [x for role, x in want[r.conv_id] if role == "assistant"]


def test_licences(spark):
    texts = ["Released under the MIT License.", "apache  LICENSE mit license", "MIT-license", "mit einer license", None, "SPDX-License-Identifier: GPL-3.0"]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [[tuple(p) for p in got[i].places] for i in range(6)] == [[("mit", 3)], [("apache", 0), ("mit", 2)], [("mit", 0)], [], [], []]
    assert [d.label for d in got[0].detections] == ["MIT"] and [d.label for d in got[5].detections] == ["GPL-3.0"]
    assert [got[i].n_words for i in range(6)] == [len(licenses.WORD.findall((t or "").lower())) for t in texts]


def test_wrapped_headers_and_licence_bodies():
    header = "under the terms of the GNU {} License as published by\n * the Free Software Foundation, either version {} of the License, or later"
    bsd = "Redistribution and use in source and\nbinary forms, with or without modification, are permitted"
    texts = {
        "GNU General\nPublic License, version 3": "GPL-3.0",
        header.format("General Public", "3"): "GPL-3.0",
        header.format("Lesser General\n * Public", "2.1"): "LGPL-2.1",
        "Creative\nCommons Attribution 4.0": "CC-BY-4.0",
        "licensed under GPL-2.0": "GPL-2.0",
        "Permission is hereby granted, free of\ncharge, to any person obtaining a copy of this software": "MIT",
        bsd: "BSD-2-Clause",
        f"{bsd} ... may be used to endorse\nor promote products": "BSD-3-Clause",
        "He came mit einer Licht and was granted permission": None,
    }
    assert {t: [d.label for d in licenses.detect(t)] for t in texts} == {t: [label] if label else [] for t, label in texts.items()}


def test_test_items_are_found_when_edited(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    items = [" ".join(draw.choices(words, k=40)) for _ in range(5)]

    def fill():
        return " ".join(draw.choices(words, k=200))

    edited = items[1].split()
    edited[7], edited[20] = "changed", "other words"
    documents = [fill(), f"{fill()} {items[0].upper()} {fill()}", f"{fill()} {' '.join(edited)}", None, ""]
    found = decontaminate.find_test_items(
        spark.createDataFrame(list(enumerate(documents)), "doc_id long, text string"), spark.createDataFrame([*enumerate(items), (9, None), (10, "a b")], "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1)}
    assert {r.score for r in found if r.doc_id == 1} == {1.0}


def test_items_are_found_with_every_fifth_word_replaced(spark):
    # Made up for this test: the only copy of the item keeps no more than four words in a row.
    item = [f"w{i}" for i in range(40)]
    edited = [f"changed{i}" if i % 5 == 4 else word for i, word in enumerate(item)]
    documents = spark.createDataFrame([(0, " ".join(["before", *edited, "after"])), (1, "w0 w1 w2 alone")], "doc_id long, text string")
    found = decontaminate.find_test_items(documents, spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.score) for r in found] == [(0, 0, (2 * 32 - 7) / 80)]


def test_everyday_words_are_no_licences():
    # Made up for this test.
    texts = ["please submit license agreement", "misc license terms", "unlicensed software", "Apache 2 web server", "a new BSD release came out"]
    assert {t: [d.label for d in licenses.detect(t)] for t in texts} == {t: [] for t in texts}
    texts = {"License: BSD 3-Clause": "BSD-3-Clause", "the Apache License 2.0.": "Apache-2.0", "(MIT License)": "MIT", "licensed under Apache 2.0": "Apache-2.0"}
    assert {t: [d.label for d in licenses.detect(t)] for t in texts} == {t: [label] for t, label in texts.items()}


def test_phrases_are_found_at_every_place():
    draw = random.Random(9)
    words = draw.choices(["mit", "MIT", "license", "general", "public", "x"], k=3000)
    phrases = {"mit license": "mit", "general public license": "gpl", "x x": "twice"}
    want = [(label, i) for i in range(3000) for phrase, label in phrases.items() if " ".join(words[i : i + len(phrase.split())]).lower() == phrase]
    assert licenses.phrase_places(" - ".join(words), phrases) == want
    assert licenses.phrase_places("mit " * 200_000 + "license", phrases) == [("mit", 199_999)]


def test_word_pair_scores_leave_the_document_out(spark, odd):
    rows = spark.createDataFrame([(0, "a b a b"), (1, "a b"), (2, "a c"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in ngram_model.score_texts(rows).collect()}
    # "c" stands nowhere else, so it falls back to 0.4 * 1 of 8 words; two of three other texts begin with "a".
    assert got[2].log_score == pytest.approx(math.log(2 / 3) + math.log(0.4 / 8))
    assert (got[3].n_words, got[3].log_score, got[3].mean_log_score) == (0, 0.0, None)
    counts = {r.doc_id: r.n_words for r in ngram_model.score_texts(odd.dropDuplicates(["doc_id"])).collect()}
    assert counts == {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in odd.collect()}
    assert ngram_model.score_texts(odd.where(F.lit(False))).count() == 0


def test_word_pair_scores_count_rare_words_too(spark):
    draw = random.Random(7)
    texts = [" ".join(f"w{int(draw.paretovariate(0.6))}" for _ in range(60)) for _ in range(30)] + ["rare pair here", "a rare pair", "rare pair rare pair"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = [["", *t.split()] for t in texts]
    single, pairs = Counter(w for t in words for w in t), Counter(p for t in words for p in zip(t, t[1:]))
    total = sum(single.values()) - len(texts)
    want = {}
    for i, t in enumerate(words):
        want[i] = 0.0
        for (a, b), here in Counter(zip(t, t[1:])).items():
            elsewhere = pairs[a, b] - here
            share = elsewhere / max(single[a] - here, 1) if elsewhere else 0.4 * max(single[b] - here, 1) / total
            want[i] += here * math.log(share)
    for size in (0, 3, 1000):
        got = {r.doc_id: r for r in ngram_model.score_texts(rows, vocabulary_size=size).collect()}
        assert {i: r.log_score for i, r in got.items()} == pytest.approx(want)
        assert {i: r.n_words for i, r in got.items()} == {i: len(t) - 1 for i, t in enumerate(words)}
