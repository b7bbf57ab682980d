"""Token counts of whole texts under a byte-pair vocabulary, without making token ids."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hourglass.llm.pretokens import Remembered, splitter


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left once the adjacent pair of lowest rank, leftmost first, has been merged again and again."""
    size = len(symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    waiting = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in ranks]
    heapify(waiting)
    merges = 0
    while waiting:
        rank, i = heappop(waiting)
        j = after[i]
        if j >= size or ranks.get((symbols[i], symbols[j])) != rank:
            continue  # one of the two has been merged since
        symbols[i] += symbols[j]
        symbols[j] = ""
        after[i] = after[j]
        if after[i] < size:
            before[after[i]] = i
            if (new := ranks.get((symbols[i], symbols[after[i]]))) is not None:
                heappush(waiting, (new, i))
        if before[i] >= 0 and (new := ranks.get((symbols[before[i]], symbols[i]))) is not None:
            heappush(waiting, (new, before[i]))
        after[j] = size
        merges += 1
    return size - merges


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (i for i in range(256) if i not in printable)
    table = {i: chr(i) for i in printable} | {i: chr(256 + k) for k, i in enumerate(others)}
    return [table[i] for i in range(256)]


class TokenCounter:
    """Counts tokens as a ``tokenizers`` file with lower-casing, a split pattern and byte-level merges defines them.

    Strings of special tokens inside a text count as one token each.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        model = rules["model"]
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.suffix = model["end_of_word_suffix"] or ""
        self.bytes = byte_symbols()
        self.split = splitter(next(p["pattern"]["Regex"] for p in rules["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        self.special = re.compile("|".join(re.escape(t["content"]) for t in rules["added_tokens"]) or r"(?!)")
        self.words = Remembered(self._word)

    def _word(self, word: str) -> int:
        symbols = [self.bytes[b] for b in word.encode("utf-8", "replace")]
        symbols[-1] += self.suffix
        return merged_length(symbols, self.ranks)

    def _plain(self, text: str) -> int:
        if not text.isascii():
            # Letters are lowered one by one: no special form of sigma at a word's end.
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
        return sum(map(self.words.__getitem__, self.split(text.lower())))

    def __call__(self, text: str | None) -> int:
        parts = self.special.split(text or "")
        return sum(map(self._plain, parts)) + len(parts) - 1


@cache
def counter(path: str) -> TokenCounter:
    """One counter per worker process and vocabulary."""
    return TokenCounter(path)


def count_tokens(df: DataFrame, vocabulary: str, limit: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``vocabulary`` is the path of a tokenizer file that every worker can open.
    Every input row gives one row, repeated rows and null ids too; a null text
    counts as empty.  Other columns are ignored.  There is no shuffle.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = counter(vocabulary)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "n_bytes": batch["n_bytes"], "n_tokens": [count(t) for t in batch["text"]]})

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = df.select(F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    schema = StructType([rows.schema["id"], StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    return rows.mapInPandas(counted, schema).select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
