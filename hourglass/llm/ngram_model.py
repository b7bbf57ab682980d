"""Scores of documents under a word-pair model with stupid backoff, counted over all of them.

Every word and every pair counts by itself.  The most frequent words have numbers
and their counts are sent to the tasks; all others go by their hash, and are
counted where their pairs meet.  A pair that stands nowhere else falls back to
the second word alone, times a constant.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from hourglass.llm.storage import saved
from hourglass.llm.wordhash import Words, chunks, mix, word_hashes

BACKOFF = 0.4
#: Number of a text's beginning; frequent words follow by frequency.  Rare words are negative: their hash with the top bit set.
START = 0
_TOP = np.uint64(1 << 63)
#: Pairs of the first DENSE numbers are counted in one table.  Every other pair has a word that
#: makes up less than one in DENSE of all words, so no pair is common enough to overload a task.
DENSE = 1024
#: What a row brings: a text's sum over pairs of the dense table, a pair of numbered words, or a pair sent to its
#: second or first word because that one is rare.  Pairs of two rare words are sent to both.
SUM, NUMBERED, TO_SECOND, TO_FIRST = range(4)


class Vocabulary:
    """Numbers and counts of the most frequent words."""

    def __init__(self, words: pd.DataFrame, total: int, texts: int):
        hashes = words["word"].to_numpy(np.int64)
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], order + 1
        self.counts = np.concatenate([[texts], words["count"].to_numpy(np.int64)])
        self.total = max(1, total)

    def pairs(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, word before and own word of every word, as numbers or hashes."""
        hashes = _signed(words.hashes)
        place = np.minimum(np.searchsorted(self.hashes, hashes), max(0, len(self.hashes) - 1))
        own = np.where(self.hashes[place] == hashes, self.numbers[place], hashes) if len(self.hashes) else hashes
        before = np.concatenate([[START], own[:-1]])[: len(own)]
        sizes = np.diff(words.first)
        before[words.first[:-1][sizes > 0]] = START
        return np.repeat(np.arange(len(sizes)), sizes), before, own


def _signed(hashes: np.ndarray) -> np.ndarray:
    return (hashes | _TOP).view(np.int64)


def _near(before: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Whether pairs stand in the dense table."""
    return (np.minimum(before, own) >= 0) & (np.maximum(before, own) < DENSE)


def word_totals(rows: DataFrame) -> DataFrame:
    """How often each word, as a hash, stands in all texts."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = [word_hashes(texts).hashes for _, texts in chunks(batch["text"].tolist())]
            words, counts = np.unique(_signed(np.concatenate([np.empty(0, np.uint64), *held])), return_counts=True)
            yield pd.DataFrame({"word": words, "count": counts})

    return rows.select("text").mapInPandas(counted, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _dense_counts(rows: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Counts of all pairs of the first numbers, as a table of fixed size."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(DENSE * DENSE, np.int64)
        for batch in batches:
            for _, texts in chunks(batch["text"].tolist()):
                _, before, own = vocabulary.pairs(word_hashes(texts))
                near = _near(before, own)
                totals += np.bincount(before[near] * DENSE + own[near], minlength=len(totals))
        seen = np.flatnonzero(totals)
        yield pd.DataFrame({"pair": seen, "count": totals[seen]})

    counts = rows.select("text").mapInPandas(counted, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count")).toPandas()
    table = np.zeros(DENSE * DENSE, np.int64)
    table[counts["pair"].to_numpy()] = counts["count"].to_numpy()
    return table


def score_texts(df: DataFrame, vocabulary_size: int = 1 << 17, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per id with ``n_words``, ``log_score`` and their ratio ``mean_log_score``.

    Words are runs without white space, A-Z lower-cased.  What a document holds
    itself is left out of the counts that judge it, so text found nowhere else
    scores low.  Rows with the same id, null included, are scored as one
    document.  Documents without words have a sum of 0 and no mean.
    ``vocabulary_size`` is how many words' counts are sent to the tasks; it
    changes no score.
    """
    rows = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    totals = saved(word_totals(rows), "word-totals")
    total = totals.agg(F.sum("count")).first()[0] or 0
    top = totals.orderBy(F.col("count").desc(), "word").limit(vocabulary_size).toPandas()
    vocabulary = Vocabulary(top, total, rows.count())
    dense = _dense_counts(rows, vocabulary)
    width = len(vocabulary.counts)

    def log_score(before: np.ndarray, own: np.ndarray, here: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """Log of one occurrence's score, given its count in this document and the counts of both words and the pair in all."""
        single = BACKOFF * np.maximum(own - here, 1) / vocabulary.total
        return np.log(np.where(pair > here, (pair - here) / np.maximum(before - here, 1), single))

    def paired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, texts in chunks(batch["text"].tolist()):
                text, before, own = vocabulary.pairs(word_hashes(texts))
                n_words = np.bincount(text, minlength=len(texts))
                keys = mix(mix(mix(text.astype(np.uint64)) + before.view(np.uint64)) + own.view(np.uint64))
                _, first, here = np.unique(keys, return_index=True, return_counts=True)
                text, before, own = text[first], before[first], own[first]
                near = _near(before, own)
                known = log_score(vocabulary.counts[before[near]], vocabulary.counts[own[near]], here[near], dense[before[near] * DENSE + own[near]])
                ids = batch["id"].iloc[start : start + len(texts)]
                # Sums are spread over all tasks.
                spread = np.arange(len(texts)) * 7919 + len(first)
                yield pd.DataFrame({"id": ids, "role": SUM, "at": spread, "other": 0, "here": n_words, "score": np.bincount(text[near], known * here[near], len(texts))})
                numbered, second, other = np.flatnonzero(~near & (before >= 0) & (own >= 0)), np.flatnonzero(own < 0), np.flatnonzero(before < 0)
                rows = np.concatenate([numbered, second, other])
                yield pd.DataFrame({
                    "id": ids.take(text[rows]),
                    "role": np.repeat([NUMBERED, TO_SECOND, TO_FIRST], [len(numbered), len(second), len(other)]),
                    "at": np.concatenate([before[numbered] * width + own[numbered], own[second], before[other]]),
                    "other": np.concatenate([np.zeros(len(numbered), np.int64), before[second], own[other]]),
                    "here": here[rows],
                    "score": 0.0,
                })

    numbers = [StructField(c, LongType()) for c in ("role", "at", "other", "here")]
    pair_schema = StructType([rows.schema["id"], *numbers, StructField("score", DoubleType())])
    pairs = rows.mapInPandas(paired, pair_schema).repartition("at")
    # Each occurrence of a rare word is the second of one pair, so these add up to the word's count.
    counted = pairs.withColumn("everywhere", F.sum("here").over(Window.partitionBy("at", "role", "other"))).withColumn(
        "word_count", F.sum(F.when(F.col("role") == TO_SECOND, F.col("here")).otherwise(0)).over(Window.partitionBy("at"))
    )

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            role, at, other, here, pair, word_count = (batch[c].to_numpy() for c in ("role", "at", "other", "here", "everywhere", "word_count"))
            numbered = np.where(role == NUMBERED, at, 0)
            of_other = vocabulary.counts[np.maximum(other, 0)]
            before = np.select([role == NUMBERED, role == TO_FIRST], [vocabulary.counts[numbered // width], word_count], of_other)
            own = np.select([role == NUMBERED, role == TO_SECOND], [vocabulary.counts[numbered % width], word_count], of_other)
            # Of two rare words, the first knows the count that a repeated pair needs, and the second that of any other.
            counts = (role != SUM) & ((other >= 0) | ((pair > here) == (role == TO_FIRST)))
            score = np.where(counts, here * log_score(before, own, here, pair), batch["score"].to_numpy())
            yield pd.DataFrame({"id": batch["id"], "n_words": np.where(role == SUM, here, 0), "score": score})

    result_schema = StructType([rows.schema["id"], StructField("n_words", LongType()), StructField("score", DoubleType())])
    result = counted.mapInPandas(scored, result_schema).groupBy("id")
    result = result.agg(F.sum("n_words").alias("n_words"), F.sum("score").alias("log_score"))
    return result.select(F.col("id").alias(id_column), "n_words", "log_score", F.expr("try_divide(log_score, n_words)").alias("mean_log_score"))
