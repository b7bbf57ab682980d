"""Removes passages that stand earlier in the corpus, byte by byte, and keeps the first copy of each.

A string of ``length`` bytes is a repeat where its longest previous factor, the
longest string that starts there and also starts earlier, is that long.  Suffix
arrays give it, but no task could sort the suffixes of a whole corpus.  So strings
meet by their content: of the short grams inside a string, the one with the least
hash is its anchor, and equal strings have equal anchors.  Neighbouring strings
mostly share one, so they travel together, as one unit.

Units that equal an earlier one are repeats as a whole.  Only where different units
share an anchor are their texts fetched, and their suffixes sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from hourglass.llm.storage import saved
from hourglass.llm.wordhash import mix

#: Bytes of the grams that anchors are chosen from.
GRAM = 32
#: Bytes handled together; longer texts are cut into strings of this many starts.
SLICE = 1 << 20
#: Units that share an anchor from which each of their strings is compared by itself, in no single task.
CROWD = 1 << 15
#: Anchors below this stand for units that are known to be repeats already.
KNOWN = 1 << 10
_PLACE = (1 << 21) - 1
_ODD = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


class Hashes:
    """Hashes of any strings of one buffer, each in constant time."""

    def __init__(self, data: np.ndarray):
        powers, back = np.full(len(data) + 1, _ODD, np.uint64), np.full(len(data) + 1, pow(_ODD, -1, 1 << 64), np.uint64)
        powers[0] = back[0] = 1
        np.multiply.accumulate(back, out=back)
        self.back = back
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * np.multiply.accumulate(powers, out=powers)[:-1])])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def units(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with a common anchor: first start, number of starts, hashes of the anchor and of the whole run.

    ``ends`` are those of the texts in ``data``, which no string crosses.
    """
    inside = np.ones(max(0, len(data) - length + 1), bool)
    for end in ends:
        inside[max(0, end - length + 1) : end] = False
    starts = np.flatnonzero(inside)
    if not len(starts):
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    hashes = Hashes(data)
    grams = np.arange(len(data) - GRAM + 1)
    # The place in the low bits makes the first of equal grams the anchor, in every copy alike.
    least = hashes.of(grams, grams + GRAM) & ~np.uint64(_PLACE) | grams.astype(np.uint64)
    width, wanted = 1, length - GRAM + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    anchors = (np.minimum(least[starts], least[starts + wanted - width]) & np.uint64(_PLACE)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    counts = np.diff(np.append(new, len(starts)))
    first, anchor = starts[new], anchors[new]
    return first, counts, hashes.of(anchor, anchor + GRAM), hashes.of(first, first + counts + length - 1)


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a binary column in one buffer, and where each begins and ends."""
    texts = column.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def _slices(offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts dealt into groups of about ``SLICE`` bytes: number, begin and end of each.  Long texts are cut, overlapping so that no string is lost."""
    rows, begins, ends, size = [], [], [], 0
    for row, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        for at in range(begin, end - length + 1, SLICE):
            rows.append(row)
            begins.append(at)
            ends.append(min(end, at + SLICE + length - 1))
            size += ends[-1] - at
            if size >= SLICE:
                yield np.array(rows), np.array(begins), np.array(ends)
                rows, begins, ends, size = [], [], [], 0
    if rows:
        yield np.array(rows), np.array(begins), np.array(ends)


def _in_order(batch: pa.RecordBatch, keys: list[str]) -> pa.RecordBatch:
    """Rows in the order of the corpus; missing ids stand first."""
    return batch.take(pc.sort_indices(batch, sort_keys=[(k, "ascending") for k in keys], null_placement="at_start"))


def _batch_units(batch: pa.RecordBatch, length: int) -> Iterator[np.ndarray]:
    data, offsets = _bytes(batch["text"])
    for rows, begins, ends in _slices(offsets, length):
        held = np.concatenate([data[a:b] for a, b in zip(begins, ends, strict=True)])
        bounds = np.concatenate([[0], np.cumsum(ends - begins)])
        first, counts, anchor, unit = units(held, bounds[1:], length)
        of = np.searchsorted(bounds, first, "right") - 1
        yield np.array([rows[of], first - bounds[of] + begins[of] - offsets[rows[of]], counts, anchor.view(np.int64), unit.view(np.int64)])


def _dealt(texts: DataFrame, length: int) -> DataFrame:
    """The units of all texts.  Those with an earlier copy in the same batch are merged and marked as known repeats."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = _in_order(batch, ["id", "version"])
            names = list(zip(batch["id"].to_pylist(), batch["version"].to_pylist(), strict=True))
            batch = batch.filter(pa.array([i == 0 or name != names[i - 1] for i, name in enumerate(names)], pa.bool_()))
            row, start, count, anchor, unit = np.concatenate([np.empty((5, 0), np.int64), *_batch_units(batch, length)], axis=1)
            order = np.argsort(unit, kind="stable")
            later = np.zeros(len(unit), bool)
            later[order[1:]] = (unit[order[1:]] == unit[order[:-1]]) & (anchor[order[1:]] == anchor[order[:-1]])
            goes_on = np.concatenate([[False], later[1:] & later[:-1] & (row[1:] == row[:-1])])[: len(later)]
            heads = np.flatnonzero(~goes_on)
            if len(heads):
                count = np.add.reduceat(count, heads)
            row, start, anchor, unit, later = (c[heads] for c in (row, start, anchor, unit, later))
            anchor = np.where(later, unit & (KNOWN - 1), anchor)
            numbers = start.astype(np.int32), count[: len(heads)].astype(np.int32), anchor, unit
            columns = [*(batch[c].take(pa.array(row)) for c in ("id", "version")), *map(pa.array, numbers)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    numbers = [StructField("start", IntegerType()), StructField("count", IntegerType()), StructField("anchor", LongType()), StructField("unit", LongType())]
    schema = StructType([texts.schema["id"], texts.schema["version"], *numbers])
    return texts.mapInArrow(found, schema)


def _same_text(a: str, b: str) -> Column:
    return F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id")) & (F.col(f"{a}.version") == F.col(f"{b}.version"))


def _place() -> Column:
    return F.struct("id", "version", "start")


def _earliest(units: DataFrame) -> DataFrame:
    """Of all units with the same content, the first."""
    return units.groupBy("anchor", "unit").agg(F.min(_place()).alias("first"), F.min("count").alias("count"))


def _later(units: DataFrame, earliest: DataFrame) -> DataFrame:
    """The units that are not the first with their content."""
    return units.join(earliest.select("anchor", "unit", "first"), ["anchor", "unit"]).where(_place() > F.col("first")).select("id", "version", "start", "count")


def _cut(contested: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Units with their texts."""
    wanted = contested.groupBy("id", "version").agg(F.collect_list(F.struct("anchor", "start", "count", "rivals")).alias("units"))
    held = texts.dropDuplicates(["id", "version"]).alias("t").join(wanted.alias("w"), _same_text("t", "w")).select("t.*", F.explode("units").alias("u"))
    piece = F.substring(F.col("text"), F.col("u.start") + 1, F.col("u.count") + (length - 1))
    return held.select("id", "version", "u.anchor", "u.start", "u.count", "u.rivals", piece.alias("text"))


def previous_factors(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether the longest previous factor at each of the ascending ``starts`` reaches ``length``.

    Suffixes are sorted by their first ``length`` bytes, and equal ones by place.
    So if any smaller place begins with the same string, one stands right before
    in this order; the next smaller place need not be looked for.
    """
    if not len(starts):
        return np.empty(0, bool)
    eight = min(8, length)
    words = reduce(lambda word, i: word << np.uint64(8) | data[i : len(data) - eight + 1 + i], range(eight), np.uint64(0))
    keys = [words[starts + at] for at in [*range(0, length - eight, eight), length - eight]]
    order = np.lexsort(keys[::-1])
    repeated = np.zeros(len(starts), bool)
    repeated[order[1:]] = np.logical_and.reduce([key[order[1:]] == key[order[:-1]] for key in keys])
    return repeated


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches joined and cut so that units with a common anchor stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        if held and len(anchors) and sum(map(len, held)) >= CROWD:
            edge = int(np.searchsorted(anchors, held[-1]["anchor"][-1].as_py(), "right"))
            if edge < len(anchors):
                yield pa.concat_batches([*held, batch.slice(0, edge)])
                held, batch = [], batch.slice(edge)
        held += [batch] if len(batch) else []
    if held:
        yield pa.concat_batches(held)


def _sorted_out(pieces: DataFrame, length: int) -> DataFrame:
    """The repeats among units that share an anchor, found in suffix order."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_tiles(batches):
            batch = _in_order(batch, ["id", "version", "start"])
            data, offsets = _bytes(batch["text"])
            counts = batch["count"].to_numpy().astype(np.int64)
            of = np.repeat(np.arange(len(counts)), counts)
            within = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
            repeated = previous_factors(data, offsets[of] + within, length)
            head = repeated & ~np.concatenate([[False], repeated[:-1] & (of[1:] == of[:-1])])
            at = np.flatnonzero(head)
            size = np.bincount(np.cumsum(head)[repeated] - 1, minlength=len(at))
            rows = pa.array(of[at])
            start = batch["start"].to_numpy()[of[at]] + within[at]
            yield pa.RecordBatch.from_arrays([batch["id"].take(rows), batch["version"].take(rows), pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32))], names=schema.names)

    schema = StructType([pieces.schema[c] for c in ("id", "version", "start", "count")])
    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(found, schema)


def _one_by_one(pieces: DataFrame, length: int) -> DataFrame:
    """Every string of the units as a unit of its own, named by two hashes."""

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                data, offsets = _bytes(part["text"])
                counts = part["count"].to_numpy().astype(np.int64)
                of = np.repeat(np.arange(len(counts)), counts)
                within = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
                begin = offsets[of] + within
                hashes, middle = Hashes(data), begin + length // 2
                one, other = hashes.of(begin, middle), hashes.of(middle, begin + length)
                start = (part["start"].to_numpy()[of] + within).astype(np.int32)
                numbers = start, np.ones(len(of), np.int32), one.view(np.int64), other.view(np.int64)
                columns = [*(part[c].take(pa.array(of)) for c in ("id", "version")), *map(pa.array, numbers)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    schema = StructType([*(pieces.schema[c] for c in ("id", "version", "start", "count", "anchor")), StructField("unit", LongType())])
    return pieces.mapInArrow(single, schema)


def repeated_strings(texts: DataFrame, length: int, crowd: int = CROWD) -> DataFrame:
    """Where strings stand that also start earlier, as ``id``, ``version``, ``start`` and ``count`` of neighbouring starts."""
    known = F.col("anchor").between(0, KNOWN - 1)
    shared = _dealt(texts, length).groupBy("anchor").agg(F.count("*").alias("units")).where((F.col("units") > 1) | known)
    dealt = saved(_dealt(texts, length).join(shared.select("anchor"), "anchor"), "shared-units")
    earliest = saved(_earliest(dealt.where(~known)), "first-units")
    repeats = dealt.where(known).select("id", "version", "start", "count").unionByName(_later(dealt.where(~known), earliest))

    rivals = earliest.groupBy("anchor").agg(F.count("*").alias("rivals")).where(F.col("rivals") > 1)
    contested = earliest.join(rivals, "anchor").select("anchor", "first.*", "count", "rivals")
    pieces = saved(_cut(contested, texts, length), "unit-texts")
    alone = _one_by_one(pieces.where(F.col("rivals") >= crowd), length)
    return repeats.unionByName(_sorted_out(pieces.where(F.col("rivals") < crowd), length)).unionByName(_later(alone, _earliest(alone)))


def remove_repeats(df: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id with ``n_bytes``, the ``removed`` spans of its text and the bytes that are ``kept``.

    Texts are taken as UTF-8.  A byte goes if a string of ``length`` bytes that
    covers it also starts earlier: in a row with a smaller id, or before in the
    same text; copies may overlap.  Spans have ``start`` and ``end``, count bytes from 0, and
    neither touch nor overlap.  They may cut a character in two, so ``kept`` is binary.

    Null texts are empty.  Null ids come first.  Rows that share an id but not the
    text follow each other in a fixed order; rows that are equal count as one, and
    each gets its result.  ``length`` is 40 at least.
    """
    if length < GRAM + 8:
        raise ValueError(f"repeats must have {GRAM + 8} bytes at least")
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = df.select(F.col(id_column).alias("id"), F.hash(text).alias("version"), text.cast("binary").alias("text"))
    end = (F.col("start") + F.col("count") + (length - 1)).alias("end")
    spans = repeated_strings(texts, length).groupBy("id", "version").agg(F.sort_array(F.collect_list(F.struct("start", end))).alias("spans"))
    joined = texts.alias("t").join(spans.alias("s"), _same_text("t", "s"), "left").select("t.id", "text", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, kept = [], []
            for text, starts, ends in zip(*(batch[c].to_pylist() for c in ("text", "starts", "ends")), strict=True):
                own: list[dict[str, int]] = []
                for start, end in zip(starts or (), ends or (), strict=True):
                    if own and start <= own[-1]["end"]:
                        own[-1]["end"] = max(end, own[-1]["end"])
                    else:
                        own.append({"start": start, "end": end})
                edges = [0, *(at for span in own for at in (span["start"], span["end"])), len(text)]
                found.append(own)
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            sizes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], sizes, pa.array(found, spans_type), pa.array(kept, pa.binary())], names=["id", "n_bytes", "removed", "kept"])

    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_bytes long, removed array<struct<start:int,end:int>>, kept binary"
    return joined.mapInArrow(removed, schema).withColumnRenamed("id", id_column)
