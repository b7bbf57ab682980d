"""Exact similarity join of documents on their word n-grams, and the groups that its links make.

Two sets of shingles whose Jaccard similarity reaches the threshold must share
one of their first few shingles in any common order, so documents meet in tiles
of one such shingle and one band of set sizes.  The order puts shingles of many
documents last: then a passage that half the corpus holds brings nobody together.
Where a tile turns out crowded all the same, its sets are dealt out once more
with that shingle behind the others.
Within a tile, bitmaps bound the overlap from above before sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from hourglass.llm.components import components
from hourglass.llm.storage import saved
from hourglass.llm.wordhash import chunks, shingle_sets
from hourglass.session import limit_batches

#: Shingles counted together in one task; those with fewer than LOCAL documents there count as rare.
BLOCK, LOCAL = 2_000_000, 3
#: At most so many shingles, the most frequent, are moved to the end of the order.  This bounds what tasks are sent.
FREQUENT = 1 << 20
#: Sets in a tile from which its shingle counts as frequent, too.
CROWD = 16
#: Words of the shortest bitmap.
SHORT = 8
#: Tiles that each set names to others, so that two sets that share many tiles come out of one.
NAMED = 16


class Late(NamedTuple):
    """Shingles at the end of the order: sorted hashes, and in how many documents each was seen."""

    shingles: np.ndarray
    seen: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> Late:
        """The most frequent of the counted shingles."""
        top = counts.orderBy(F.col("documents").desc(), "shingle").limit(FREQUENT).select("shingle", "documents").toPandas()
        return cls(np.empty(0, np.uint64), np.empty(0, np.int64)).with_more(top["shingle"].to_numpy(np.int64).view(np.uint64), top["documents"].to_numpy(np.int64))

    def with_more(self, shingles: np.ndarray, seen: np.ndarray) -> Late:
        """These and others, none of which is here yet."""
        shingles, seen = np.append(self.shingles, shingles), np.append(self.seen, seen)
        order = np.argsort(shingles)
        return Late(shingles[order], seen[order])

    def split(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A sorted set's other shingles, and those that stand here, the rarest first."""
        if not len(self.shingles):
            return own, own[:0]
        at = np.minimum(np.searchsorted(self.shingles, own), len(self.shingles) - 1)
        late = self.shingles[at] == own
        return own[~late], own[late][np.argsort(self.seen[at[late]], kind="stable")]


def _sets(texts: list[str | None], n: int) -> Iterator[np.ndarray]:
    for _, held in chunks(texts):
        yield from shingle_sets(held, n)


def frequent_shingles(texts: DataFrame, n: int) -> Late:
    """The shingles that stand in most documents.

    Every document is counted.  What is left out only costs time, never a link.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def frequent() -> pd.DataFrame:
            shingles = np.concatenate([np.empty(0, np.uint64), *held])
            held.clear()
            shingles.sort()
            first = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1])[: len(shingles)])
            counts = np.diff(first, append=len(shingles))
            return pd.DataFrame({"shingle": shingles[first[counts >= LOCAL]].view(np.int64), "documents": counts[counts >= LOCAL]})

        for batch in batches:
            for own in _sets(batch["text"].tolist(), n):
                held.append(own)
                size += len(own)
                if size >= BLOCK:
                    yield frequent()
                    size = 0
        yield frequent()

    counts = texts.select("text").mapInPandas(counted, "shingle long, documents long").groupBy("shingle").agg(F.sum("documents").alias("documents"))
    return Late.of(counts.where(F.col("documents") >= 8 * LOCAL))


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit for each class of hashes: whether an odd number of shingles falls into it.

    Two sets differ in as many shingles as their bitmaps differ in bits, or more.
    There are two bits for each shingle at least, in a power of two of 64-bit words, ``SHORT`` or more.
    """
    words = max(SHORT, 1 << (len(shingles) // 32).bit_length())
    odd = np.bincount((shingles % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def signatures(texts: DataFrame, n: int, percent: int, frequent: Late) -> DataFrame:
    """Each row's set: its size, a hash that names it, its bitmap, and the first shingles that a similar set must share."""

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, own in zip(batch["key"], _sets(batch["text"].tolist(), n), strict=True):
                size = len(own)
                rare, common = frequent.split(own)
                first = size + percent * size // -100 + 1 if size else 0
                name = np.bitwise_xor.reduce(own * np.uint64(0x9E3779B97F4A7C15) ^ (own >> np.uint64(29)), initial=np.uint64(size))
                rows.append((key, size, name.view(np.int64), bitmap(own), rare[:first].view(np.int64), common[: max(0, first - len(rare))].view(np.int64)))
            yield pd.DataFrame(rows, columns=schema.names)

    numbers = ArrayType(LongType())
    schema = StructType([*(StructField(c, LongType()) for c in ("key", "size", "set")), *(StructField(c, numbers) for c in ("bits", "rare", "common"))])
    return texts.mapInPandas(signed, schema)


def _folded(bits: str, other: str) -> Column:
    """A bitmap at the width of another that is half as wide: classes of hashes fall together in pairs."""
    width = F.size(other)
    halves = F.zip_with(F.slice(bits, 1, width), F.slice(bits, width + 1, width), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(bits) > width, halves).otherwise(F.col(bits))


def _short(bits: str) -> list[Column]:
    """A bitmap at the least width, one column for each word."""

    def word(i: int) -> Column:
        folded = F.filter(bits, lambda _, at: at % SHORT == i)
        return F.aggregate(folded, F.lit(0).cast("long"), lambda s, x: s.bitwiseXOR(x)).alias(f"{bits}{i}")

    return [word(i) for i in range(SHORT)]


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and bitmaps leave room for enough overlap."""
    bits = F.zip_with(_folded(f"{a}_bits", f"{b}_bits"), _folded(f"{b}_bits", f"{a}_bits"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return _enough(a, b, percent, F.aggregate(bits, F.lit(0), lambda s, x: s + x))


def _enough(a: str, b: str, percent: int, differing: Column) -> Column:
    """Whether two sets that differ in so many shingles at least may be similar."""
    small, large = F.least(f"{a}_size", f"{b}_size"), F.greatest(f"{a}_size", f"{b}_size")
    most = F.least((small + large - differing) / 2, small)
    return (100 * small >= percent * large) & (100 * most >= percent * (small + large - most))


def _verified(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs of sets that are similar enough, by exact intersection of their sorted shingles."""

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sides = zip(_sets(batch["a_text"].tolist(), n), _sets(batch["b_text"].tolist(), n), strict=True)
            shared = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in sides]
            yield batch.loc[[100 * both >= percent * (total - both) for both, total in shared], ["a", "b"]]

    pairs = saved(pairs.select("a", "b").distinct(), "pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    texts = saved(texts.join(needed, "set", "left_semi"), "pair-texts")
    sides = [texts.select(F.col("set").alias(side), F.col("text").alias(f"{side}_text")) for side in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "a_text", "b_text").mapInPandas(compared, "a long, b long")


def _meeting_places(rare: DataFrame, common: DataFrame) -> DataFrame:
    """Tiles with two different sets at least, as ``shingle``, ``set`` and whether the shingle is ``rare``.

    Rare shingles are dealt out once and counted where they land.  Frequent ones
    may be shared by a large part of all rows: they are summed before they move,
    and joined back in a way that Spark can split.
    """
    rare = rare.select("set", F.explode("rare").alias("shingle")).repartition("shingle")
    common = common.select("set", F.explode("common").alias("shingle")).distinct()
    found = []
    for entries in (rare, common):
        shared = entries.groupBy("shingle").agg(F.min("set").alias("least"), F.max("set").alias("most")).where("least != most")
        found.append(entries.join(shared.select("shingle"), "shingle"))
    return found[0].distinct().withColumn("rare", F.lit(True)).unionByName(found[1].withColumn("rare", F.lit(False)))


def _uncrowded(tiles: DataFrame, signed: DataFrame, texts: DataFrame, n: int, percent: int, frequent: Late) -> DataFrame:
    """Tiles in which similar sets meet, without the crowded ones of rare shingles.

    Two similar sets that meet in no other tile stand in a crowded one both.  So
    it is enough to deal out the sets of crowded tiles among themselves, in an
    order that has the crowded shingles at its end.
    """
    counts = tiles.where("rare").groupBy("shingle").agg(F.count("*").alias("documents")).where(F.col("documents") >= CROWD)
    crowded = saved(counts.orderBy(F.col("documents").desc(), "shingle").limit(FREQUENT), "crowded")
    more = Late.of(crowded)
    crowded = F.broadcast(crowded.select("shingle"))
    moved = tiles.where("rare").join(crowded, "shingle", "left_semi").select("set").distinct()
    keys = signed.join(moved, "set", "left_semi").groupBy("set").agg(F.min("key").alias("key")).select("key")
    again = signatures(texts.join(keys, "key", "left_semi"), n, percent, frequent.with_more(*more))
    again = saved(again.select("set", "rare", "common"), "crowded-sets")
    # Tiles of the two orders stay apart, also where they have a shingle in common.
    second = _meeting_places(again, again).withColumn("shingle", F.xxhash64("shingle"))
    return tiles.join(crowded, "shingle", "left_anti").unionByName(second).select("shingle", "set")


def _different_tiles(tiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a`` and ``b`` that fill a tile, and the ``shingle`` of one tile for each larger group of sets.

    A passage that texts share makes a tile of each of its shingles, and many of
    them hold the very same sets.  Two hashes of 64 bits tell the groups apart.
    """
    group = [F.bit_xor(F.xxhash64("set", F.lit(seed))).alias(f"group{seed}") for seed in (1, 2)]
    held_by = tiles.groupBy("shingle").agg(F.min("set").alias("a"), F.max("set").alias("b"), F.count("*").alias("sets"), *group)
    larger = held_by.where("sets > 2").groupBy("a", "b", "sets", "group1", "group2").agg(F.min("shingle").alias("shingle"))
    return held_by.where("sets = 2").select("a", "b").distinct(), larger.select("shingle")


def _open_tiles(banded: DataFrame, links: DataFrame) -> DataFrame:
    """Tiles whose sets the links do not tie together yet, with each set's ``component``."""
    tied = components(links).withColumnRenamed("node", "set")
    grouped = banded.drop("tiles").join(tied, "set", "left").withColumn("component", F.coalesce("component", "set"))
    apart = grouped.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    return saved(grouped.join(apart.select("shingle"), "shingle").select("shingle", "band", "set", "component"), "open-tiles")


def _least_tiles(tiles: DataFrame) -> DataFrame:
    """The ``NAMED`` least shingles of each set's tiles as ``named``."""
    place = F.row_number().over(Window.partitionBy("set").orderBy("shingle"))
    least = tiles.select("set", "shingle", place.alias("place")).where(F.col("place") <= NAMED)
    return least.groupBy("set").agg(F.collect_list("shingle").alias("named"))


def _meeting(tiles: DataFrame) -> DataFrame:
    """Pairs ``a`` and ``b`` of sets of different components in each tile, with the tile's other columns for both.

    A set meets those of its own band and of the next: larger ones cannot be similar.
    """
    sides = [[F.col(c).alias(side if c == "set" else f"{side}_{c}") for c in tiles.columns if c not in ("shingle", "band")] for side in "ab"]
    one = tiles.select("shingle", F.col("band").alias("own"), F.explode(F.array(F.col("band"), F.col("band") + 1)).alias("band"), *sides[0])
    pairs = one.join(tiles.select("shingle", "band", *sides[1]), ["shingle", "band"])
    return pairs.where((F.col("a_component") != F.col("b_component")) & ((F.col("band") != F.col("own")) | (F.col("a") < F.col("b"))))


def _once(pairs: DataFrame) -> DataFrame:
    """Pairs without those that both sets can tell to meet in a tile before this one, too."""
    earlier = F.array_min(F.array_intersect("a_named", "b_named")) < F.col("shingle")
    return pairs.where(~F.coalesce(earlier, F.lit(False))).select("a", "b")


def similar_documents(df: DataFrame, n: int = 5, percent: int = 75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id with ``n_shingles`` and ``component_id``, the least id that links lead to, its own included.

    Two texts link when 100 times the shingles they share is at least ``percent``
    times those of either.  Words are runs without white space, A-Z lower-cased;
    a text of fewer than ``n`` words is one shingle, and null or empty texts are
    linked with nothing.  Every input row gives one row; equal rows have equal
    results, and a null id never names a component of others.

    Copies count once.  First every set is compared with two sets of each of its
    tiles, which is all there is to do for tiles of two.  Strays in larger ones are compared
    with one more drawn at random, which ties large groups of near copies together; sets that
    still lie apart meet tile by tile.  No pair within a group that is already tied is formed,
    and none across groups is left out.
    """
    limit_batches(df.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = df.select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(F.col(id_column), text).alias("key"))
    texts = rows.select("key", "text")
    frequent = frequent_shingles(texts, n)
    signed = signatures(texts, n, percent, frequent)
    # Rare first shingles take as much room as the texts, so they are made again where they are dealt out.
    rare, signed = signed.select("set", "rare"), saved(signed.drop("rare"), "signatures")
    tiles = saved(_meeting_places(rare, signed), "first-tiles")
    tiles = saved(_uncrowded(tiles, signed, texts, n, percent, frequent), "tiles")
    chosen = signed.join(tiles.groupBy("set").agg(F.count("*").alias("tiles")), "set").groupBy("set").agg(F.first("tiles").alias("tiles"), F.min("key").alias("key"), F.first("size").alias("size"), F.first("bits").alias("bits"))
    band = F.floor(F.log(F.col("size")) / float(np.log(100 / percent)) + 1e-9).alias("band")
    chosen = saved(chosen.select("*", band), "sets")
    # One key stands for each set, so equal rows are dropped where the join has put them.
    held = saved(texts.join(chosen.select("key", "set"), "key").dropDuplicates(["key"]).select("set", "text"), "set-texts")
    described = [chosen.select(F.col("set").alias(s), F.col("size").alias(f"{s}_size"), F.col("bits").alias(f"{s}_bits")) for s in "ab"]

    twos, larger = _different_tiles(tiles)
    banded = tiles.join(larger, "shingle").join(chosen.select("set", "band", "tiles"), "set")
    banded = saved(banded, "larger-tiles")
    # Edits bring shingles that no other set has, so the text that others were copied from stands in most tiles.
    ends = banded.groupBy("shingle", "band").agg(F.max_by("set", F.struct("tiles", "set")).alias("origin"), F.max("set").alias("most"))
    stars = banded.join(ends, ["shingle", "band"]).select("set", F.explode(F.array("origin", "most")).alias("end")).where("set != end")
    stars = stars.select(F.least("set", "end").alias("a"), F.greatest("set", "end").alias("b")).unionByName(twos).distinct()
    stars = stars.join(described[0], "a").join(described[1], "b").where(_may_link("a", "b", percent))
    links = saved(_verified(stars, held, n, percent), "links")

    # In a large group of near copies, some are unlike those two.  Each tile draws another set at random for them.
    open_tiles = _open_tiles(banded, links)
    drawn = open_tiles.groupBy("shingle", "band").agg(F.min_by(F.struct("set", "component"), F.xxhash64("set", "shingle")).alias("drawn"))
    strays = open_tiles.join(drawn, ["shingle", "band"]).where(F.col("component") != F.col("drawn.component"))
    strays = strays.select(F.least("set", "drawn.set").alias("a"), F.greatest("set", "drawn.set").alias("b")).distinct()
    strays = strays.join(described[0], "a").join(described[1], "b").where(_may_link("a", "b", percent))
    links = saved(links.unionByName(_verified(strays, held, n, percent)), "links")

    open_tiles = _open_tiles(banded, links)
    # Sets take a short bitmap along, so that few pairs come out of a tile.
    described_tiles = open_tiles.join(_least_tiles(open_tiles), "set").join(chosen.select("set", "size", *_short("bits")), "set")
    differing = reduce(add, (F.bit_count(F.col(f"a_bits{i}").bitwiseXOR(F.col(f"b_bits{i}"))) for i in range(SHORT)))
    meeting = _once(_meeting(described_tiles).where(_enough("a", "b", percent, differing))).distinct()
    meeting = meeting.join(described[0], "a").join(described[1], "b").where(_may_link("a", "b", percent))
    links = links.unionByName(_verified(meeting, held, n, percent))

    members = rows.select("id", "key").join(signed.select("key", "size", "set").distinct(), "key")
    members = members.join(components(links).withColumnRenamed("node", "set"), "set", "left")
    group = F.when(F.col("size") > 0, F.coalesce("component", "set"))
    least = members.where("size > 0").groupBy(group.alias("group")).agg(F.min("id").alias("least"))
    return members.withColumn("group", group).join(least, "group", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("least", "id").alias("component_id")
    )
