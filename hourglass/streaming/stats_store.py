"""An hourly statistics table that a stream feeds, backfills rebuild and compactions tidy up.

Stream and backfills read the same topic, so each must know which messages the
other has counted.  Every load therefore notes the ranges of offsets that it counted:
a backfill takes in what the stream had counted, and the stream skips what a
backfill has counted.

Files are only ever added, in four folders:

``moments``      mergeable statistics of each load's own readings, by load, UTC day and sensor type
``counted``      ranges of offsets, by load
``loads``        one small file for each finished load, by generation
``generations``  one small file for each load that replaced all contents

A load writes what its own readings give and nothing else, so late readings cost no
more than others, and its work does not grow with what the table holds.  Readers
merge the loads since the last compaction or backfill.  A load's last step adds the one file that makes it count.  So readers see the
table before or after a load, a failed load leaves nothing visible, and earlier
states stay readable.  There may be many readers, but one load at a time.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourglass.operators import readings as rd
from hourglass.operators import stats
from hourglass.operators import tables as tbl
from hourglass.schemas import HOURLY_STATS_COLUMNS, STATS_KEYS

log = logging.getLogger(__name__)

_LOADS = "load string, kind string, batch_id bigint, batch_date date, message_count bigint, finished_at timestamp"
_MOMENTS = ("window_start timestamp, window_end timestamp, sensor_id string, location string, rows bigint, n bigint, "
            "mean double, m2 double, min_value double, max_value double, processed_at timestamp, "
            "load string, window_date date, sensor_type string")
_COUNTED = "topic string, partition int, block bigint, first_offset bigint, last_offset bigint, backfilled boolean, load string"

# The name of the time before anything was replaced.
_FIRST = "first"

# Ranges end at multiples of 2 ** BLOCK_BITS offsets, so that a busy partition is joined in many tasks.
BLOCK_BITS = 16


def _block() -> Column:
    return F.shiftright("offset", BLOCK_BITS).alias("block")


def offset_ranges(envelope: DataFrame) -> DataFrame:
    """The offsets present, as ranges without gaps within each block of offsets."""
    offsets = envelope.select("topic", "partition", "offset", _block()).distinct()
    place = F.row_number().over(Window.partitionBy("topic", "partition", "block").orderBy("offset"))
    return (offsets.withColumn("_run", F.col("offset") - place).groupBy("topic", "partition", "block", "_run")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")).drop("_run"))


def in_ranges(envelope: DataFrame, ranges: DataFrame, inside: bool) -> DataFrame:
    """The messages whose offset lies in one of the ``ranges``, or in none."""
    m, r = envelope.withColumn("_block", _block()).alias("m"), ranges.alias("r")
    same = ((F.col("m.topic") == F.col("r.topic")) & (F.col("m.partition") == F.col("r.partition"))
            & (F.col("m._block") == F.col("r.block")) & F.col("m.offset").between(F.col("r.first_offset"), F.col("r.last_offset")))
    return m.join(r, same, "left_semi" if inside else "left_anti").drop("_block")


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges of one kind that touch or overlap within a block, as one."""
    along = Window.partitionBy("topic", "partition", "block", "backfilled").orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(along.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first_offset") <= reached + 1, 0).otherwise(1)
    numbered = ranges.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("topic", "partition", "block", "backfilled", "_run")
            .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).drop("_run"))


class StatsStore:
    """The table under the folder ``root``, which only this class writes into.

    ``preview`` is how many aggregated rows of each load are printed.
    """

    def __init__(self, spark: SparkSession, root: str, preview: int = 0):
        self.spark, self.root, self.preview = spark, root.rstrip("/"), preview

    # Reading -------------------------------------------------------------------------------

    def _read(self, folders: list[str], schema: str, root: str) -> DataFrame:
        """Files with a declared schema and the partition columns below ``root``."""
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{root}").parquet(*(f"{self.root}/{f}" for f in folders))

    def _read_any(self, folder: str, schema: str, root: str) -> DataFrame:
        """The same for a folder that may not be there yet, which means no rows."""
        try:
            return self._read([folder], schema, root)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _generation(self, as_of: str | None = None) -> str:
        """The newest load that replaced all contents, up to ``as_of``."""
        found = self._read_any("generations", "generation string", "generations")
        newest = (found if as_of is None else found.where(F.col("generation") <= as_of)).agg(F.max("generation")).first()[0]
        return newest or _FIRST

    def _log(self, as_of: str | None = None) -> DataFrame:
        """What was loaded since all contents were last replaced."""
        folder = f"loads/{self._generation(as_of)}"
        found = self._read_any(folder, _LOADS, folder)
        return found if as_of is None else found.where(F.col("load") <= as_of)

    def _names(self, logged: DataFrame) -> list[str]:
        return [load for (load,) in logged.select("load").distinct().collect()]

    def _merged(self, loads: list[str]) -> DataFrame:
        """The moments of every hour and series over the given loads."""
        stored = self._read([f"moments/load={load}" for load in loads], _MOMENTS, "moments")
        return tbl.with_window_date(stats.merged_moments(stored, STATS_KEYS, [F.max(c).alias(c) for c in ("window_end", "processed_at")]))

    def _counted(self, loads: list[str]) -> DataFrame:
        """Ranges of offsets that the given loads counted."""
        return self._read([f"counted/load={load}" for load in loads], _COUNTED, "counted")

    def read(self, as_of: str | None = None) -> DataFrame:
        """The table now, or as it stood right after the load ``as_of``."""
        return stats.stats_of_moments(self._merged(self._names(self._log(as_of)))).select(*HOURLY_STATS_COLUMNS)

    def loads(self) -> DataFrame:
        """Every load so far: its name, kind, micro-batch, earliest broker day, messages and time."""
        return self._read_any("loads/*", _LOADS, "loads")

    # Loading -------------------------------------------------------------------------------

    def _next_name(self, logged: DataFrame) -> str:
        last = logged.agg(F.max("load")).first()[0]
        return f"{int(last.split('-')[0]) + 1 if last else 0:010d}-{uuid.uuid4().hex[:12]}"

    def _write(self, name: str, moments: DataFrame, ranges: DataFrame) -> None:
        columns = [c for c in self.spark.createDataFrame([], _MOMENTS).columns if c != "load"]
        (moments.select(*columns).hint("rebalance", *tbl.PARTITION_COLUMNS)
         .write.partitionBy(*tbl.PARTITION_COLUMNS).parquet(f"{self.root}/moments/load={name}"))
        ranges.select("topic", "partition", "block", "first_offset", "last_offset", "backfilled").write.parquet(f"{self.root}/counted/load={name}")

    def _finish(self, name: str, kind: str, batch_id: int | None, counts: tuple, generation: str) -> None:
        """Add the file that makes the load count; a new generation counts once it is named, too."""
        load = self.spark.createDataFrame([(name, kind, batch_id, counts[1], counts[0], datetime.now(timezone.utc))], _LOADS)
        load.coalesce(1).write.mode("append").parquet(f"{self.root}/loads/{generation}")
        if generation == name:
            self.spark.createDataFrame([(name,)], "generation string").coalesce(1).write.mode("append").parquet(f"{self.root}/generations")
        log.info("load %s (%s): %s messages", name, kind, counts[0])

    def _load(self, kind: str, messages: DataFrame, batch_id: int | None) -> None:
        replaces = kind == "backfill"
        name = self._next_name(self._log())
        counts = tuple(messages.agg(F.count(F.lit(1)), F.min(F.to_date("timestamp"))).first())
        now = F.lit(datetime.now(timezone.utc)).cast("timestamp")
        fresh = tbl.with_window_date(stats.partial_moments(rd.series_readings(messages)).withColumn("processed_at", now))
        self._write(name, fresh, offset_ranges(messages).withColumn("backfilled", F.lit(replaces)))
        if self.preview:
            stats.stats_of_moments(self._merged([name])).select(*HOURLY_STATS_COLUMNS).show(self.preview, truncate=False)
        self._finish(name, kind, batch_id, counts, name if replaces else self._generation())

    def _last_batch(self) -> int | None:
        return self._log().agg(F.max("batch_id")).first()[0]

    def load_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Count one micro-batch, but for messages that a backfill has counted; a replayed batch changes nothing."""
        last = self._last_batch()
        if last is not None and batch_id <= last:
            log.info("batch %s is loaded already", batch_id)
            return
        generation = self._generation()
        backfilled = self._counted([] if generation == _FIRST else [generation]).where("backfilled")
        self._load("stream", in_ranges(batch, backfilled, inside=False), batch_id)

    def feed(self, envelope_stream: DataFrame, checkpoint: str, available_now: bool = True, processing_time: str = "1 minute"):
        """Load a stream of broker envelopes: what is available by default, or on and on.

        The checkpoint keeps the stream's progress.  A store always needs the same
        one: it numbers the micro-batches, by which replays are recognised.
        """
        writer = envelope_stream.writeStream.foreachBatch(self.load_batch).option("checkpointLocation", checkpoint)
        if not available_now:
            return writer.trigger(processingTime=processing_time).start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    def backfill(self, topic: DataFrame, wanted: Column) -> None:
        """Replace all contents by the statistics of the topic's ``wanted`` messages and of all that were counted before."""
        wanted = F.coalesce(wanted, F.lit(False))
        counted = in_ranges(topic.where(~wanted), self._counted(self._names(self._log())), inside=True)
        self._load("backfill", topic.where(wanted).unionByName(counted), self._last_batch())

    def compact(self) -> None:
        """Write the current contents and ranges once more, together, so that readers have little to merge and touch few files.

        Earlier states stay readable, and so do the files of readers that have begun.
        """
        logged = self._log()
        name, loads = self._next_name(logged), self._names(logged)
        self._write(name, self._merged(loads), joined_ranges(self._counted(loads)))
        self._finish(name, "compaction", self._last_batch(), (0, None), name)
