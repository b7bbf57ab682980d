"""Vector codes against plain rounds that look at every entry each time."""

import numpy as np
import pytest

from hourglass.llm import vector_codes


def _plain(vectors, parts, entries, rounds):
    books = [[v[p] for v in vectors[:entries]] for p in range(parts)]
    for turn in range(rounds + 1):
        codes = [[min(range(len(books[p])), key=lambda e, p=p, v=v: (sum((v[p] - books[p][e]) ** 2), e)) for p in range(parts)] for v in vectors]
        if turn == rounds:
            break
        for p in range(parts):
            for e in range(len(books[p])):
                own = [v[p] for v, code in zip(vectors, codes, strict=True) if code[p] == e]
                if own:
                    books[p][e] = sum(own) // len(own)
    return codes, [int(sum(((v[p] - books[p][c]) ** 2).sum() for p, c in enumerate(code))) for v, code in zip(vectors, codes, strict=True)], books


@pytest.mark.parametrize("n", [3, 400])
def test_codes_equal_plain_rounds(spark, n):
    draw = np.random.default_rng(13)
    middles = draw.normal(size=(9, 8))
    values = [(i, (middles[i % 9] * draw.choice([0.2, 1]) + draw.normal(size=8) * 0.2).tolist()) for i in range(n)]
    values += [(1000 + i, values[0][1]) for i in range(5)]
    odd = [(None, values[1][1]), (2, None), (-5, [None] * 8), (-4, [float("nan")] * 8), (-3, [float("inf")] * 8), (4, [1.0] * 4), (5, []), (-2, [1e30] * 8)]
    rows = spark.createDataFrame(values + odd, "vec_id long, embedding array<double>").selectExpr("*", "'clash' as code", "1 as vector")
    coded, books = vector_codes.encode_vectors(rows.repartition(4), parts=4, entries=6, rounds=5, scale=64)
    whole = [np.floor(64 * np.array(v)).astype(int).reshape(4, 2) for _, v in values]
    codes, errors, want = _plain(whole, 4, 6, 5)
    assert books.tolist() == [[entry.tolist() for entry in book] for book in want]
    got = sorted((r.vec_id, r.code, r.error) for r in coded.collect())
    assert got == sorted((i, code, error) for (i, _), code, error in zip(values, codes, errors, strict=True))


def test_no_vectors_make_empty_codebooks(spark):
    coded, books = vector_codes.encode_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert coded.collect() == [] and books.size == 0


def test_bounds_spare_most_scans(monkeypatch):
    draw = np.random.default_rng(7)
    vectors = np.floor(1000 * (draw.normal(size=(5, 1, 4)).repeat(200, 0) * 3 + draw.normal(size=(1000, 1, 4)) * 0.1)).astype(np.int64)
    books = [vectors[[0, 200, 400, 600, 800]].transpose(1, 0, 2)]
    state, _ = vector_codes.assigned(vectors, None, books)
    books.append(books[0] + 5)
    looked_at = []
    monkeypatch.setattr(vector_codes, "scanned", lambda parts, entries, scan=vector_codes.scanned: looked_at.append(len(parts)) or scan(parts, entries))
    again, _ = vector_codes.assigned(vectors, state, books)
    assert (again.code == state.code).all() and sum(looked_at) < 100
