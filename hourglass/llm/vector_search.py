"""Exact search for the vectors with the highest inner products, by buckets of similar length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.storage import saved

#: Vectors in one bucket, and queries that meet a bucket together, at most.
BUCKET, QUERIES = 4096, 1024
#: Where a query needs at least this cosine, looking at its largest coordinate first pays off.
STEEP = 0.9
_ANY = int(np.iinfo(np.int64).min)
_BLOCK = "width int, ids binary, values binary, least binary, longest double"
_FOUND = "query_id long, vec_id long, score long"


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component as double, or null where one is missing or not finite."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(doubles, lambda x: F.floor(x * float(scale))))


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors in blocks of up to ``size`` of equal width and, since sorted by length, of similar length."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, rows in batch.groupby(batch["vector"].str.len()):
                for i in range(0, len(rows), size):
                    part = rows.iloc[i : i + size]
                    values = np.concatenate(part["vector"].to_list()).astype(np.int64)
                    block = (width, part["vec_id"].to_numpy(np.int64).tobytes(), values.tobytes(), part["least"].to_numpy(np.int64).tobytes(), part["length"].max())
                    yield pd.DataFrame([block], columns=["width", "ids", "values", "least", "longest"])

    order = F.col("length").desc(), F.col("vec_id")
    return vectors.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(packed, _BLOCK)


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; small ones go through floating point, which is faster and as exact there."""
    reach = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, queries.shape[1])
    if reach < 2**53:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


def candidates(query: np.ndarray, needed: float, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows of a bucket, longest first, that can reach the product ``needed`` with ``query``.

    By length: no product exceeds that of both lengths.  By coordinate, where the
    bucket needs a high cosine c: for unit vectors q and v with a cosine of c or
    more, v's coordinate lies within sqrt((1 - c*c) * (1 - q*q)) of c*q or beyond.
    """
    own = np.sqrt(float(query.astype(np.float64) @ query))
    if needed <= 0 or own == 0:
        return np.arange(len(vectors))
    reach = int(np.searchsorted(-lengths, -needed / own * (1 - 1e-9), "right"))
    if not reach or (cosine := needed / (own * lengths[0])) < STEEP:
        return np.arange(reach)
    cosine = min(1.0, cosine)
    at = int(np.abs(query).argmax())
    unit = abs(query[at]) / own
    lowest = cosine * unit - np.sqrt(max(0.0, (1 - cosine**2) * (1 - unit**2)))
    return np.flatnonzero(vectors[:reach, at] * np.sign(query[at]) >= (lowest - 1e-9) * lengths[:reach] - 1e-6)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, the smaller id first among equals."""
    if len(scores) > k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= edge)
        return kept[np.lexsort((ids[kept], -scores[kept]))][:k]
    return np.lexsort((ids, -scores))


def search_bucket(query_ids: np.ndarray, queries: np.ndarray, needed: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """Each query's best ``k`` of one bucket, itself left out, that reach what it needs."""
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
    possible = [candidates(q, n, vectors, lengths) for q, n in zip(queries, needed, strict=True)]
    # Queries that can use much of the bucket are multiplied together, the others with their few candidates.
    wide = np.array([len(p) > len(ids) // 8 for p in possible], bool)
    together = iter(products(queries[wide], vectors))
    found = []
    for i, own in enumerate(possible):
        scores = next(together)[own] if wide[i] else products(queries[i : i + 1], vectors[own])[0]
        usable = (ids[own] != query_ids[i]) & (scores >= needed[i])
        own, scores = own[usable], scores[usable]
        best = _best(scores, ids[own], k)
        found += [(int(query_ids[i]), int(a), int(b)) for a, b in zip(ids[own[best]], scores[best], strict=True)]
    return found


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _searched(queries: DataFrame, buckets: DataFrame, k: int) -> DataFrame:
    """Every block of queries against every bucket of the same width."""
    asked = queries.select("width", F.struct("ids", "values", "least").alias("queries"))
    held = buckets.select("width", F.struct("ids", "values").alias("vectors"))

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, queries, vectors in zip(batch["width"], batch["queries"], batch["vectors"], strict=True):
                query_ids, least, ids = (np.frombuffer(b, np.int64) for b in (queries["ids"], queries["least"], vectors["ids"]))
                asked, values = (np.frombuffer(side["values"], np.int64).reshape(len(side["ids"]) // 8, width) for side in (queries, vectors))
                yield pd.DataFrame(search_bucket(query_ids, asked, least, ids, values, k), columns=["query_id", "vec_id", "score"])

    return asked.join(held, "width").repartition(F.xxhash64("queries.ids", "vectors.ids")).mapInPandas(searched, _FOUND)


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row where ``is_query`` holds.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.  Vectors
    are rounded down to multiples of 1 / ``scale``, and scores are exact whole
    numbers.  Equal scores follow the smaller id; fewer candidates give fewer
    rows.  Rows with a null id or vector, or with a component that is null or
    not finite, take no part; vectors only meet those of their own width.  Ids
    are unique long numbers.

    Each block of queries first meets the bucket of the longest vectors; what it
    finds there is the least that other buckets must offer.  Blocks travel, so
    neither side is ever held whole anywhere.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), whole_numbers(F.col(vector_column), scale).alias("vector"), is_query.alias("is_query"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    rows = rows.select("*", length.alias("length"), F.lit(_ANY).alias("least"))
    buckets = saved(_blocks(rows.drop("is_query"), BUCKET), "vector-buckets").withColumn("bucket", F.xxhash64("ids"))
    first = F.broadcast(buckets.groupBy("width").agg(F.max_by("bucket", "longest").alias("bucket")))
    queries = rows.where("is_query").drop("is_query")
    near = saved(_searched(_blocks(queries, QUERIES), buckets.join(first, ["width", "bucket"], "left_semi"), k), "first-products")
    least = _top(near, k).groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
    queries = queries.drop("least").join(least.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").fillna(_ANY, "least")
    rest = _searched(_blocks(queries, QUERIES), buckets.join(first, ["width", "bucket"], "left_anti"), k)
    return _top(near.unionByName(rest), k).select("query_id", "rank", "vec_id", "score")
