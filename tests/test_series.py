"""Runs and gaps in ordered series against a walk through each sorted series, for several slice widths."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from hourglass.operators import series
from tests.helpers import ts

START = ts("2025-03-03T22:30:00Z")


def _rows():
    draw = random.Random(5)
    rows = []
    for key in ("a", "b", None, "quiet"):
        at = 0
        for i in range(1 if key == "quiet" else 150):
            at += draw.choice([0, 0, 1, 30, 3600, 90_000])
            rows.append((key, START + timedelta(seconds=at), i, draw.choice(["up", "up", "down", None]), draw.randint(0, 99)))
    return rows + rows[10:13]  # repeated rows count each time


@pytest.mark.parametrize("width", ["1 minute", "1 hour", "1 day", "400 day"])
def test_runs_do_not_depend_on_slices(spark, width):
    rows, walks = _rows(), defaultdict(list)
    for row in sorted(rows, key=lambda r: r[1:3]):
        walks[row[0]].append(row)
    want = []
    for key, walk in walks.items():
        runs = [list(run) for _, run in groupby(walk, key=lambda r: r[3])]
        for run, after in zip(runs, [*runs[1:], None], strict=True):
            want.append((key, run[0][3], run[0][2], run[-1][2], after and after[0][2], len(run), max(r[4] for r in run)))
    df = spark.createDataFrame(rows, "k string, t timestamp, n int, state string, v int")
    got = series.state_runs(df, ["k"], ["t", "n"], "state", {"size": ("sum", F.lit(1)), "peak": ("max", F.col("v"))}, width)
    got = got.select("k", "state", "first.n", "last.n", "follows.n", "size", "peak").collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, want))


@pytest.mark.parametrize("width", ["1 minute", "1 day", "400 day"])
def test_gaps_do_not_depend_on_slices(spark, width):
    rows, times = _rows(), defaultdict(set)
    for key, t, *_ in rows:
        times[key].add(t)
    want = {}
    for key, own in times.items():
        own = sorted(own)
        gaps = [(b - a, -a.timestamp(), a, b) for a, b in zip(own, own[1:], strict=False)]
        want[key] = max(gaps)[2:] if gaps else (None, None)
    df = spark.createDataFrame([r[:2] for r in rows] + [("a", None)], "k string, t timestamp")
    got = series.widest_gaps(df, ["k"], "t", width).withColumns({c: F.unix_micros(c) for c in ("gap_start", "gap_end")}).collect()
    assert {r.k: (r.gap_start, r.gap_end) for r in got} == {k: tuple(t and round(t.timestamp() * 1_000_000) for t in g) for k, g in want.items()}
