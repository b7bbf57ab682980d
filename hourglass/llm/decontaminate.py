"""Copies of test items in training documents, edited ones included.

The rarer word pairs of each item are seeds: where a document holds enough of
them close together, the words around them are aligned with the item, so changed,
added and missing words only lower the score.  How many pairs every good enough
copy keeps follows from the scores of the alignment, so no such copy is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from hourglass.llm.wordhash import ALPHANUMERIC, Words, chunks, grams, word_hashes

#: Test items are sent to the tasks in slices of about so many bytes; each slice takes its own two passes over the documents.
SLICE_BYTES = 8 << 20
MATCH, MISMATCH, GAP = 2, -1, -1
#: Whatever its length, a copy scores at least as much as three matching words less one edit.
LEAST_SCORE = 3 * MATCH - 1


def alignment_score(item: np.ndarray, words: np.ndarray) -> float:
    """Smith-Waterman score of the best local alignment, as a share of the score of a full copy."""
    steps = -GAP * np.arange(1, len(words) + 1)
    above, best = np.zeros(len(words) + 1, np.int64), 0
    for word in item:
        row = np.maximum(above[:-1] + np.where(words == word, MATCH, MISMATCH), above[1:] + GAP)
        # A gap in the item carries a score to the right; all such steps at once are a running maximum.
        row = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + steps) - steps, 0)
        best = max(best, int(row.max(initial=0)))
        above[1:] = row
    return best / (MATCH * len(item))


class Item(NamedTuple):
    """A test item's words, the seeds it is looked up by, and what each copy of it has at least."""

    words: np.ndarray
    #: Share of a full copy's score.
    share: float
    #: Length of the runs of words that are compared: 2, or 1 for items too short to keep a pair.
    n: int
    #: How many of its runs stand in every copy that reaches ``share``.
    kept: int

    @classmethod
    def of(cls, words: np.ndarray, least: float) -> Item:
        """Count what an alignment of ``m`` matches and ``e`` edits keeps when its score, ``2 m - e``, is high enough.

        At least ``share`` of the item's ``L`` words match.  Edits part the matches
        into at most ``e + 1`` runs, which leaves ``m - e - 1`` pairs or more, and
        that is least when all words match: ``(2 share - 1) L - 1``.
        """
        size = len(words)
        share = max(least, LEAST_SCORE / (MATCH * max(size, 1)))
        pairs = ceil((2 * share - 1) * size - 1 - 1e-9)
        return cls(words, share, 2, pairs) if pairs > 0 else cls(words, share, 1, ceil(share * size - 1e-9))

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct hashes of its runs, and how often each occurs."""
        return np.unique(grams(Words(self.words, np.array([0, len(self.words)])), self.n)[0], return_counts=True)

    def reach(self) -> int:
        """No copy that reaches ``share`` is spread over more words of a text."""
        return ceil(len(self.words) * (1 + MATCH * (1 - self.share)))


class Seeds:
    """Runs of words of test items, sorted by hash, and the items that each belongs to."""

    def __init__(self, items: list[Item], counts: dict[int, int] | None = None):
        """Take all runs, or with ``counts`` in the documents only the rarer ones of each item."""
        self.items = items
        runs, need = [], []
        for item in items:
            own, times = item.runs() if item.share <= 1 else (np.empty(0, np.uint64), np.empty(0, np.int64))
            spare = 0
            if counts is not None:
                # Half of what every copy keeps may be left out: the other half still stands in the text.
                order = np.argsort([-counts.get(int(g), 0) for g in own], kind="stable")
                out = np.cumsum(times[order]) <= item.kept // 2
                spare, own = int(times[order][out].sum()), own[order][~out]
            runs.append(own)
            need.append(item.kept - spare)
        of = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        run = np.concatenate([np.empty(0, np.uint64), *runs])
        order = np.argsort(run, kind="stable")
        self.run, self.item = run[order], of[order]
        self.need = np.array(need, np.int64)
        self.reach = np.array([item.reach() for item in items], np.int64)
        self.lengths = sorted({item.n for item in items})

    def counts(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The runs that stand in the texts, and how often each does."""
        found = [np.empty(0, np.uint64)]
        for n in self.lengths:
            run = grams(words, n)[0]
            found.append(run[np.searchsorted(self.run, run, "right") > np.searchsorted(self.run, run)])
        return np.unique(np.concatenate(found), return_counts=True)

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of a word's index and an item with a seed that starts there."""
        places, items = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for n in self.lengths:
            run, at = grams(words, n)
            first, last = np.searchsorted(self.run, run), np.searchsorted(self.run, run, "right")
            there = np.flatnonzero(last > first)
            sizes = (last - first)[there]
            within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            places.append(np.repeat(at[there], sizes))
            items.append(self.item[np.repeat(first[there], sizes) + within])
        return np.concatenate(places), np.concatenate(items)

    def matches(self, words: Words) -> list[tuple[int, int, float]]:
        """Text, item and score of each copy that reaches its item's share."""
        at, item = self.hits(words)
        text = np.searchsorted(words.first, at, "right") - 1
        order = np.lexsort((at, item, text))
        at, text, item = at[order], text[order], item[order]
        reach = self.reach[item]
        # Seeds that lie close together belong to one stretch, which is aligned once.
        fresh = np.ones(len(at), bool)
        fresh[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (at[1:] - at[:-1] > reach[1:])
        first = np.flatnonzero(fresh)
        last = np.append(first, len(at))[1:]
        enough = last - first >= self.need[item[first]]
        best: dict[tuple[int, int], float] = {}
        for a, b in zip(first[enough], last[enough], strict=True):
            t, i = int(text[a]), int(item[a])
            own = self.items[i]
            near = words.hashes[max(words.first[t], at[a] - reach[a]) : min(words.first[t + 1], at[b - 1] + reach[a] + own.n)]
            # No alignment matches more of the item's words than stand in the stretch.
            if np.isin(own.words, near).mean() >= own.share - 1e-9:
                best[t, i] = max(best.get((t, i), 0.0), alignment_score(own.words, near))
        return [(t, i, score) for (t, i), score in best.items() if score >= self.items[i].share - 1e-9]


def find_test_items(
    documents: DataFrame, items: DataFrame, least: float = 0.6, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id"
) -> DataFrame:
    """Pairs of a document and a test item that it holds a copy of, with the alignment's ``score`` up to 1.

    Every document is found in which the best alignment scores ``least`` or more,
    whatever was edited.  Words are letters and digits without case.  Of items
    of three words all must be there, and shorter ones, null texts and empty ones
    match nothing.  Repeated rows give repeated pairs.
    Whole documents are searched, without shuffling them; only ``items`` are sent
    to the tasks, in slices of bounded size.  A first pass counts each slice's word
    pairs in all documents, to seed the search with the rarer ones.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    held = items.select(F.col(item_column).alias("item"), F.col("text"))
    slices = 1 + (held.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SLICE_BYTES
    schema = StructType([rows.schema["id"], held.schema["item"], StructField("score", DoubleType())])

    def of_slice(number: int) -> DataFrame:
        own = held.where(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == number).collect()
        keys = [r["item"] for r in own]
        texts = [Item.of(word_hashes([(r["text"] or "").encode("utf-8", "replace")], ALPHANUMERIC).hashes, least) for r in own]
        every = Seeds(texts)

        def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, part in chunks(batch["text"].tolist()):
                    run, count = every.counts(word_hashes(part, ALPHANUMERIC))
                    yield pd.DataFrame({"run": run.view(np.int64), "count": count})

        counts = rows.select("text").mapInPandas(counted, "run long, count long").groupBy("run").agg(F.sum("count").alias("count")).toPandas()
        seeds = Seeds(texts, dict(zip(counts["run"].to_numpy(np.int64).view(np.uint64).tolist(), counts["count"].tolist(), strict=True)))

        def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids = batch["id"].tolist()
                found = [(ids[start + t], keys[i], score) for start, part in chunks(batch["text"].tolist()) for t, i, score in seeds.matches(word_hashes(part, ALPHANUMERIC))]
                yield pd.DataFrame(found, columns=schema.names)

        return rows.mapInPandas(aligned, schema)

    found = reduce(DataFrame.unionByName, map(of_slice, range(slices)))
    return found.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "score")
