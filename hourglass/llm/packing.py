"""Packing tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from hourglass.llm.pretokens import Remembered, splitter
from hourglass.llm.storage import saved

#: How byte-level vocabularies of this family split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Prices are revised this many times for each set of configurations.
PRICINGS = 200


class Encoder:
    """Token ids of whole texts as little-endian 32-bit bytes, remembering the ids of words seen before."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.special = re.compile("(" + ("|".join(map(re.escape, special)) or "(?!)") + ")")
        self.split = splitter(SPLIT)
        self.words = Remembered(lambda word: array("I", tokenizer.encode(word, add_special_tokens=False).ids).tobytes())

    def __call__(self, text: str) -> bytes:
        parts = self.special.split(text)
        words = (self.split(part) if i % 2 == 0 else [part] for i, part in enumerate(parts))
        return b"".join(b"".join(map(self.words.__getitem__, part)) for part in words)


@cache
def encoder(path: str) -> Encoder:
    """One encoder per worker process and vocabulary."""
    return Encoder(path)


def token_pieces(
    df: DataFrame, vocabulary: str, capacity: int, end_id: int = 0, with_ids: bool = False, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's token ids followed by ``end_id``, cut only where they exceed ``capacity``.

    The first piece takes what is left over, so that all later ones are full.
    Columns: the id, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if
    asked for, ``ids``.  A null text is empty and gives one piece of one token.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(vocabulary), array("I", [end_id]).tobytes()
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"], strict=True):
                ids = encode(text or "") + end
                total = len(ids) // 4
                edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    own = ids[4 * a : 4 * b]
                    rows.append((key, piece, a, b - a, zlib.crc32(own), *([np.frombuffer(own, "<i4")] if with_ids else [])))
            yield pd.DataFrame(rows, columns=schema.names).astype({"id": batch["id"].dtype})

    rows = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    numbers = [StructField("piece", IntegerType())] + [StructField(c, LongType()) for c in ("start", "length", "ids_crc32")]
    schema = StructType([rows.schema["id"], *numbers, *([StructField("ids", ArrayType(IntegerType()))] if with_ids else [])])
    return rows.mapInPandas(cut, schema).withColumnRenamed("id", id_column)


def best_configuration(prices: np.ndarray, capacity: int) -> np.ndarray:
    """Lengths of the pieces that fill one sequence at the highest total price, by dynamic programming.

    ``prices[l]`` is the price of a piece of length ``l``; lengths may repeat.
    """
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        values = prices[1 : room + 1] + best[room - 1 :: -1] if room > 1 else prices[1:2] + best[:1]
        last[room] = 1 + values.argmax()
        best[room] = values[last[room] - 1]
    lengths, room = [], capacity
    while room > 0:
        # A length without a price stands for tokens that stay empty.
        if prices[last[room]] > 0:
            lengths.append(last[room])
        room -= last[room]
    return np.array(lengths, np.int64)


def fractional_packing(demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Configurations and how often to use each, nearly solving the linear program over the length histogram.

    Multiplicative weights: the price of a length falls by a constant factor
    with the share of its pieces that is already placed, and each round adds the
    configuration that is worth most.  The result is scaled to exceed no demand.
    """
    there = np.flatnonzero(demand)
    placed = np.zeros(capacity + 1)
    chosen: dict[tuple[int, ...], float] = {}
    for _ in range(PRICINGS):
        prices = np.zeros(capacity + 1)
        prices[there] = there * np.exp(-placed[there])
        lengths = best_configuration(prices, capacity)
        kinds, counts = np.unique(lengths, return_counts=True)
        times = (demand[kinds] / counts).min()
        placed[kinds] += times * counts / demand[kinds]
        key = tuple(lengths.tolist())
        chosen[key] = chosen.get(key, 0) + times
    return [(np.array(key), times / placed.max()) for key, times in chosen.items()]


class Plan(NamedTuple):
    """Runs of equal sequences: piece number ``rank`` onwards of ``length`` goes to ``sequence`` onwards at ``offset``."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def plan_sequences(histogram: dict[int, int], capacity: int) -> Plan:
    """Place every piece of a length histogram; its size is bounded by ``capacity``, whatever the number of pieces.

    The linear program is solved and rounded for what is left until that places
    little more, or a tenth of the pieces is left; these are filled best-fit, longest first.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    used = np.zeros(capacity + 1, np.int64)
    runs, sequences, total = [], 0, left.sum()

    def place(lengths: np.ndarray, times: int) -> None:
        nonlocal sequences
        offset = 0
        for length in lengths.tolist():
            runs.append((length, used[length], sequences, offset))
            used[length] += times
            left[length] -= times
            offset += length
        sequences += times

    before = None
    while left.sum() > total // 10 and (before is None or left.sum() < 0.7 * before):
        before = left.sum()
        solution = fractional_packing(left.astype(float), capacity)
        # Rounding down never asks for more pieces than there are, but in a short table it may place none.
        down = max(times for _, times in solution) >= 1
        for lengths, times in solution:
            kinds, counts = np.unique(lengths, return_counts=True)
            whole = int(times) if down else min(round(times), int((left[kinds] // counts).min()))
            # Nearly full sequences only: what fits badly now may fit with the rest.
            if whole and lengths.sum() >= 0.995 * capacity:
                place(lengths, whole)
    while left.any():
        lengths, room, have = [], capacity, left.copy()
        while room and len(fits := np.flatnonzero(have[: room + 1])):
            lengths.append(fits[-1])
            have[fits[-1]] -= 1
            room -= fits[-1]
        kinds, counts = np.unique(lengths, return_counts=True)
        place(np.array(lengths), int((left[kinds] // counts).min()))
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    return Plan(*table.T, sequences)


def pack(pieces: DataFrame, capacity: int, id_column: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, which are gapless from 0 in each sequence.

    ``pieces`` has the id, ``piece`` and ``length``, from 1 to ``capacity``;
    other columns are kept.  Only the histogram of lengths reaches the driver.
    Pieces of one length are numbered in shares of about a million, so that a
    very common length is no single task.  An empty table stays empty.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(histogram, capacity)
    shares = 64 + sum(histogram.values()) // 1_000_000
    share = F.pmod(F.xxhash64(id_column, "piece"), F.lit(shares)).alias("_share")
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("length", share).agg(F.count("*").alias("_count"))
    firsts = sizes.select("length", "_share", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy("length", "_share").orderBy(id_column, "piece"))
    ranked = pieces.select("*", share).withColumn("_rank", within - 1).join(firsts, ["length", "_share"])
    ranked = ranked.select(*pieces.columns, (F.col("_rank") + F.col("_first")).alias("_rank"))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scale = int(plan.rank.max(initial=0)) + 1
        starts = plan.length * scale + plan.rank
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["_rank"].to_numpy()
            run = np.searchsorted(starts, length * scale + np.minimum(rank, scale - 1), "right") - 1
            batch["sequence_id"] = plan.sequence[run] + rank - plan.rank[run]
            batch["offset"] = plan.offset[run]
            yield batch[schema.names]

    return ranked.mapInPandas(placed, schema)


def pack_documents(
    df: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Tokenize documents once and pack them: the columns of ``token_pieces`` with those of ``pack``."""
    pieces = token_pieces(df, vocabulary, capacity, end_id, with_ids, id_column, text_column)
    return pack(saved(pieces, "token-pieces"), capacity, id_column)
