"""Connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.storage import saved


def _to_least(pairs: DataFrame, wider: bool) -> DataFrame:
    """Tie neighbours to their common least node: those above each node if ``wider``, else those below it.

    ``pairs`` has ``a`` above ``b``.  No list of neighbours is ever gathered.
    """
    sides = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if wider else pairs
    least = sides.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    tied = sides.join(least, "a")
    moved = tied.where(F.col("b") > F.col("a")) if wider else tied.where(F.col("b") != F.col("least"))
    moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (moved if wider else moved.unionByName(least.select("a", F.col("least").alias("b")))).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with its component's least node as ``component``.

    ``links`` has two columns of one type, in any order.  The number of rounds
    grows with the logarithm of the longest chain; each is written to the shared
    folder, and rounds end when the pairs no longer change.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    pairs = saved(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before = None
    while before != (state := pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()):
        before = state
        pairs = saved(_to_least(_to_least(pairs, True), False), "links")
    least = pairs.select(F.col("b").alias("node")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(least.select("node", F.col("node").alias("component")))
