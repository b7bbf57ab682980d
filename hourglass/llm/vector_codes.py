"""Short codes for vectors: each part of a vector becomes the number of the nearest entry of a small codebook.

Codebooks are learned in rounds over all vectors.  Between rounds, each vector part
keeps a lower bound on its distance to every entry but its own, with the round
that the bound was measured in.  All past codebooks are at hand, so the bound
shrinks by the net way that entries have moved since then, which is never longer than the
sum of their steps.  Only where a part's exact distance to its own entry exceeds
what is left of the bound are all entries looked at again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from hourglass.llm.storage import saved
from hourglass.llm.vector_search import whole_numbers

#: Components beyond this would make squared distances inexact.
LARGEST = 1 << 27


class State(NamedTuple):
    """What rounds leave for each vector and part: its entry, the round when all entries were last looked at, and the bound from then."""

    code: np.ndarray
    seen: np.ndarray
    others: np.ndarray


def _squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    difference = parts - entries
    return np.einsum("...i,...i->...", difference, difference)


def scanned(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row, the first of equals, and a bound below its distance to any other."""
    distances = _squared(parts[:, None], entries[None])
    code = distances.argmin(1)
    distances[np.arange(len(parts)), code] = np.iinfo(np.int64).max
    return code, np.sqrt(distances.min(1)) * (1 - 1e-12)


def assigned(vectors: np.ndarray, before: State | None, codebooks: Sequence[np.ndarray]) -> tuple[State, np.ndarray]:
    """The state after assigning to the newest codebooks, and each part's squared distance to its entry.

    ``vectors`` has the axes row, part and component; each of ``codebooks``, one
    for every round so far, has part, entry and component.
    """
    newest, now = codebooks[-1], len(codebooks) - 1
    code, seen, others = (np.empty(vectors.shape[:2], kind) for kind in (np.int64, np.int64, np.float64))
    for part in range(vectors.shape[1]):
        own = vectors[:, part]
        stale = np.ones(len(own), bool)
        if before:
            code[:, part], seen[:, part], others[:, part] = (s[:, part] for s in before)
            moved = np.sqrt(np.array([_squared(book[part], newest[part]) for book in codebooks]))
            # The way of the entry that moved furthest, one's own left out, by round and own entry.
            furthest = np.array([np.delete(moved, entry, axis=1).max(1, initial=0) for entry in range(moved.shape[1])]).T
            left = others[:, part] - furthest[seen[:, part], code[:, part]] * (1 + 1e-12)
            stale = np.sqrt(_squared(own, newest[part][code[:, part]])) * (1 + 1e-12) >= left
        code[stale, part], others[stale, part] = scanned(own[stale], newest[part])
        seen[stale, part] = now
    distance = _squared(vectors, newest[np.arange(vectors.shape[1]), code])
    return State(code, seen, others), distance


def _matrix(column: pd.Series, width: int, kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *column]).astype(kind, copy=False).reshape(-1, width)


def _in_parts(vectors: pd.Series, parts: int, width: int) -> np.ndarray:
    return _matrix(vectors, width, np.int64).reshape(len(vectors), parts, width // parts)


def _assign_all(rows: DataFrame, parts: int, width: int, codebooks: Sequence[np.ndarray]) -> DataFrame:
    """The rows with their new state and the distances to their entries."""

    def moved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            before = State(*(_matrix(batch[c], parts, kind) for c, kind in (("code", np.int64), ("seen", np.int64), ("others", np.float64)))) if "code" in batch else None
            state, distance = assigned(_in_parts(batch["vector"], parts, width), before, codebooks)
            yield batch.assign(code=list(state.code), seen=list(state.seen), others=list(state.others), distance=distance.sum(1))

    state = [StructField("code", ArrayType(IntegerType())), StructField("seen", ArrayType(IntegerType())), StructField("others", ArrayType(DoubleType())), StructField("distance", LongType())]
    kept = [field for field in rows.schema if field.name in ("number", "vector")]
    return rows.select([c for c in rows.columns if c != "distance"]).mapInPandas(moved, StructType(kept + state))


def _next_codebook(rows: DataFrame, parts: int, width: int, codebook: np.ndarray) -> np.ndarray:
    """Each entry's mean over all vector parts assigned to it, rounded down; unused entries stay."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, counts = np.zeros_like(codebook), np.zeros(codebook.shape[:2], np.int64)
        for batch in batches:
            vectors, code = _in_parts(batch["vector"], parts, width), _matrix(batch["code"], parts, np.int64)
            for part in range(parts):
                np.add.at(totals[part], code[:, part], vectors[:, part])
                counts[part] += np.bincount(code[:, part], minlength=counts.shape[1])
        numbers = np.concatenate([totals.ravel(), counts.ravel()])
        yield pd.DataFrame({"at": np.flatnonzero(numbers), "total": numbers[numbers != 0]})

    found = rows.select("vector", "code").mapInPandas(summed, "at int, total long").groupBy("at").agg(F.sum("total").alias("total")).toPandas()
    numbers = np.zeros(codebook.size + codebook[:, :, 0].size, np.int64)
    numbers[found["at"]] = found["total"]
    totals, counts = numbers[: codebook.size].reshape(codebook.shape), numbers[codebook.size :].reshape(codebook.shape[:2])[:, :, None]
    return np.where(counts > 0, totals // np.maximum(counts, 1), codebook)


def encode_vectors(df: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The code of every vector as ``id_column``, ``code`` (one entry number for each part) and ``error``, and the codebooks.

    Vectors are rounded down to multiples of 1 / ``scale`` and cut into ``parts``
    of equal width.  Codebooks start as the parts of the vectors with the smallest
    ids, and take ``rounds`` rounds.  ``error`` is the squared distance of a vector
    to its entries.  All of this is done in whole
    numbers, so it is exact however rows are dealt out.  The codebooks have the axes
    part, entry and component.

    Rows without an id or a vector, or with a component that is null, not finite
    or beyond ``LARGEST`` / ``scale``, take no part, nor do vectors that are not as
    wide as the first of them.  Fewer rows than ``entries`` make shorter codebooks, and no rows
    empty ones.  Repeated rows count each time; rows of one id are ordered by their vectors.
    """
    rows = df.select(F.col(id_column).alias("number"), whole_numbers(F.col(vector_column), scale).alias("vector"))
    rows = rows.where(F.col("number").isNotNull() & F.forall("vector", lambda x: F.abs(x) <= LARGEST) & (F.size("vector") > 0))
    first = rows.orderBy("number", "vector").first()
    width = len(first["vector"]) if first else parts
    if width % parts:
        raise ValueError(f"{width} components cannot be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == width).select("number", F.col("vector").cast("array<int>").alias("vector"))
    start = rows.orderBy("number", "vector").limit(entries).toPandas()["vector"]
    codebooks = [_in_parts(start, parts, width).transpose(1, 0, 2)]
    for _ in range(rounds if first else 0):
        rows = saved(_assign_all(rows, parts, width, codebooks), "vector-codes")
        codebooks.append(_next_codebook(rows, parts, width, codebooks[-1]))
    coded = _assign_all(rows, parts, width, codebooks)
    return coded.select(F.col("number").alias(id_column), "code", F.col("distance").alias("error")), codebooks[-1]
