"""Lines gathered into files that close by size, age or idle time.

An open file is the state of a stateful operator, so it spans micro-batches and
restarts; the engine's timeouts close it when no more lines come.  Every closed
file is one row, which the text sink writes as one file.  Stored lines are rolled
by the same rules, with the time at which each line came as the clock.

Each day has ``slots`` open files at a time, which take its lines by hash, so that
a busy day is written by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

CLOSED = "dt string, value string, line_count long, bytes long, opened_ms long, closed_ms long, closed_by string"
_OPEN = "value string, line_count long, bytes long, opened_ms long, written_ms long"


class Limits(NamedTuple):
    """A file closes with the line that fills ``max_bytes``, or so many milliseconds after its first or last line."""

    max_bytes: int = 1 << 20
    max_age_ms: int = 5 * 60_000
    max_idle_ms: int = 2 * 60_000


@dataclass
class OpenFile:
    """Lines that wait for their file to close; times are in milliseconds."""

    opened_ms: int
    written_ms: int
    bytes: int = 0
    line_count: int = 0
    parts: list[str] = field(default_factory=list)

    def add(self, line: str, now: int) -> None:
        self.parts.append(line)
        self.line_count += 1
        self.bytes += len(line.encode("utf-8", "replace")) + 1
        self.written_ms = max(now, self.written_ms)

    def due(self, limits: Limits) -> tuple[int, str]:
        """When the file closes if no more lines come, and by which limit."""
        return min((self.opened_ms + limits.max_age_ms, "age"), (self.written_ms + limits.max_idle_ms, "idle"))

    def closed(self, day: str | None, at: int, by: str) -> tuple:
        return day, "\n".join(self.parts), self.line_count, self.bytes, self.opened_ms, at, by


def roll(day: str | None, held: OpenFile | None, lines: Iterable[tuple[str, int]], limits: Limits) -> Iterator[tuple[tuple | None, OpenFile | None]]:
    """Add lines with their times in order; after each step give the file that closed, if any, and the one that is open."""
    for line, now in lines:
        if held and now >= held.due(limits)[0]:
            yield held.closed(day, *held.due(limits)), None
            held = None
        held = held or OpenFile(now, now)
        held.add(line, now)
        if held.bytes >= limits.max_bytes:
            yield held.closed(day, now, "size"), None
            held = None
        else:
            yield None, held


def _dealt(lines: DataFrame, slots: int, *more: str) -> DataFrame:
    return lines.select("dt", "value", *more, F.pmod(F.xxhash64("value"), F.lit(slots)).alias("slot"))


def roll_stored(lines: DataFrame, limits: Limits = Limits(), slots: int = 1) -> DataFrame:
    """Closed files of stored lines: ``dt``, ``value`` and the time ``at`` which each came.

    Lines are sorted and read as a stream, so a task holds one open file only.
    What is open at the end closes when its limits say.  Null lines are left out;
    lines without a time come first.
    """
    names = [part.split()[0] for part in CLOSED.split(", ")]

    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held = None, None
        for batch in batches:
            done = []
            for day, slot, value, now in zip(batch["dt"], batch["slot"], batch["value"], batch["at"], strict=True):
                if key != (day, slot):
                    if held:
                        done.append(held.closed(key[0], *held.due(limits)))
                    key, held = (day, slot), None
                for closed, held in roll(day, held, [(value, now)], limits):
                    if closed:
                        done.append(closed)
            yield pd.DataFrame(done, columns=names)
        if held:
            yield pd.DataFrame([held.closed(key[0], *held.due(limits))], columns=names)

    timed = lines.where("value IS NOT NULL").withColumn("at", F.coalesce(F.unix_millis("at"), F.lit(0)))
    ordered = _dealt(timed, slots, "at").repartition("dt", "slot").sortWithinPartitions("dt", "slot", "at", "value")
    return ordered.mapInPandas(files, CLOSED)


def roll_stream(lines: DataFrame, limits: Limits = Limits(), slots: int = 1) -> DataFrame:
    """Closed files of a stream of lines with ``dt`` and ``value``, by processing time."""
    names = [part.split()[0] for part in CLOSED.split(", ")]

    def files(key: Any, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now, held, done = state.getCurrentProcessingTimeMs(), None, []
        if state.exists:
            value, count, size, opened, written = state.get
            held = OpenFile(opened, written, size, count, [value])
        if not state.hasTimedOut:
            for batch in batches:
                for closed, held in roll(key[0], held, ((value, now) for value in batch["value"]), limits):
                    if closed:
                        done.append(closed)
        if held and now >= held.due(limits)[0]:
            done.append(held.closed(key[0], now, held.due(limits)[1]))
            held = None
        if held:
            state.update(("\n".join(held.parts), held.line_count, held.bytes, held.opened_ms, held.written_ms))
            state.setTimeoutDuration(held.due(limits)[0] - now)
        elif state.exists:
            state.remove()
        yield pd.DataFrame(done, columns=names)

    dealt = _dealt(lines.where("value IS NOT NULL"), slots)
    return dealt.groupBy("dt", "slot").applyInPandasWithState(files, CLOSED, _OPEN, "append", GroupStateTimeout.ProcessingTimeTimeout)


def write_closed(files: DataFrame, out_dir: str, batch_id: int = 0) -> None:
    """Write each row as one file under ``dt=<day>/batch=<id>/``; a replayed batch replaces its own files."""
    (files.select("value", "dt", F.lit(batch_id).cast("bigint").alias("batch"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", 1).partitionBy("dt", "batch").text(out_dir))


def run_rolling(lines: DataFrame, out_dir: str, checkpoint: str, limits: Limits = Limits(), slots: int = 1, every: str = "10 seconds") -> StreamingQuery:
    """Start writing a stream of lines (``dt``, ``value``) into rolling files; a file closes at most ``every`` later than it is due.

    The query looks for due files even when no lines come, so it is never idle:
    ``processAllAvailable`` does not return.  Files open when it stops go on after a restart.
    """
    return (roll_stream(lines, limits, slots).writeStream.outputMode("append")
            .foreachBatch(lambda files, batch_id: write_closed(files, out_dir, batch_id))
            .option("checkpointLocation", checkpoint).trigger(processingTime=every).start())
