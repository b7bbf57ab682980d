"""Removal of repeated passages against a search through all earlier strings."""

import random

import numpy as np
import pytest

from hourglass.llm import repeats


def _plain(texts, length):
    """Kept bytes of each text; ``texts`` are in order."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if (own := data[i : i + length]) in seen:
                gone[i : i + length] = True
            seen.add(own)
        out.append((len(data), bytes(b for b, g in zip(data, gone, strict=True) if not g), int((np.diff(np.concatenate([[0], gone, [0]]).astype(int)) == 1).sum())))
    return out


def _texts():
    draw = random.Random(11)

    def passage(n):
        return " ".join(draw.choice(["une", "élan", "the", "word", "x9", "\U0001f600"]) + str(draw.randint(0, 99)) for _ in range(n))

    shared = [passage(n) for n in (9, 14, 40, 200)]
    texts = [None, "", "short", "a" * 700, "b" + "a" * 130, "ab" * 300, shared[3], shared[3]]
    for _ in range(60):
        words = shared[3].split(" ")
        words[draw.randrange(len(words))] = "edit"
        texts += [" ".join(words), passage(draw.randint(0, 30)) + draw.choice(shared) + passage(draw.randint(0, 30)) + draw.choice(shared)]
    return texts


@pytest.mark.parametrize("crowd", [repeats.CROWD, 3])
def test_removal_equals_plain_search(spark, monkeypatch, crowd):
    """With a small limit, most strings are compared one by one; the result stays."""
    monkeypatch.setattr(repeats.repeated_strings, "__defaults__", (crowd,))
    texts = _texts()
    rows = [(i - 5, text, 1, "clash") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows + [rows[9]] * 2, "doc_id long, text string, start int, unit string")
    got = {r.doc_id: (r.n_bytes, bytes(r.kept), len(r.removed)) for r in repeats.remove_repeats(documents.repartition(6)).collect()}
    assert got == {i - 5: want for i, want in enumerate(_plain(texts, 100))}


def test_texts_that_are_cut_lose_no_string(spark):
    long = np.random.default_rng(1).integers(97, 123, repeats.SLICE * 2 + 500, np.uint8).tobytes().decode()
    rows = spark.createDataFrame([(1, long), (2, "." + long[300_000:])], "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(rows).collect()}
    assert got == {1: long.encode(), 2: b"."}


def test_missing_and_shared_ids(spark):
    text = "0123456789" * 3 + "".join(map(str, range(60)))
    rows = spark.createDataFrame([(1, text), (None, text), (2, text + "!"), (2, text + "?")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, len(r.kept)) for r in repeats.remove_repeats(rows).collect())
    assert got == [(0, len(text)), (1, 0), (2, 1), (2, 1)]


def test_an_empty_table_stays_empty(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
