"""The incremental hourly statistics job.

Each micro-batch of broker envelopes is decoded, aggregated per UTC hour and
sensor series, and written into the partitioned statistics table by
``foreachBatch``.  Two modes:

``replace``
    Newest batch wins: a batch row replaces the stored row with equal keys
    (plain equality, so keys with a null part are inserted each time).  An
    hour whose readings arrive over several batches keeps only the last
    batch's part of it.  A replayed batch replaces what its first attempt
    wrote, rows with null keys included.

``accumulate``
    The table always equals one aggregate over every reading so far.  Each
    batch stores mergeable partial moments, partitioned by (window_date,
    batch_id), and the touched (day, type) partitions are recomputed from all
    partials of those days.  A replayed batch overwrites its own partials, so
    it is never counted twice; late readings update their hour.

No watermark is used: late readings are never dropped, and no state grows in
the stream itself -- it lives in tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import codec
from hourglass.operators import readings as rd
from hourglass.operators import stats
from hourglass.operators import tables as tbl
from hourglass.schemas import STATS_KEYS

log = logging.getLogger(__name__)

PARTIALS = "partials"
LOADS = "loads"
STARTS = "starts"


def _wall_clock():
    return F.lit(datetime.now(timezone.utc)).cast("timestamp")


def _write_partitioned(df: DataFrame, path: str, partition_by: list[str], gathered: bool = True) -> None:
    """Idempotent write: replaces exactly the partitions present in ``df``, about one file each if ``gathered``."""
    ((df.hint("rebalance", *partition_by) if gathered else df)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _record_load(spark: SparkSession, record_count: int, batch_date, group_count: int, state_dir: str,
                 batch_id: int, processed_at) -> None:
    """One row per load: batch id and date, messages, touched groups, wall time (idempotent per batch)."""
    row = spark.createDataFrame([(batch_id, batch_date, record_count, group_count)],
                                "batch_id bigint, batch_date date, record_count bigint, group_count bigint")
    _write_partitioned(row.withColumn("processed_at", processed_at), f"{state_dir}/{LOADS}", ["batch_id"])


def _started_at(spark: SparkSession, state_dir: str, batch_id: int, clock: Callable[[], Column]) -> Column:
    """When the first attempt at a batch began; later attempts find the time that it left."""
    path = f"{state_dir}/{STARTS}/{batch_id}"

    def saved():
        try:
            return spark.read.schema("micros bigint").parquet(path).first()
        except AnalysisException:  # this is the first attempt
            return None

    if saved() is None:
        spark.range(1).select(F.unix_micros(clock()).alias("micros")).write.mode("append").parquet(path)
    return F.timestamp_micros(F.lit(saved()["micros"]))


def _accumulate(spark: SparkSession, readings: DataFrame, table: str, state_dir: str, batch_id: int,
                processed_at) -> int:
    """Store this batch's partials, then recompute the (day, type) partitions they touch.

    The write itself observes how many groups the batch touched, and on which
    days: only the folders of those days are listed and read back, so the work
    per batch does not grow with the table's history.  A join picks the
    partitions among them.  Returns the number of touched groups.
    """
    seen = Observation(f"partials-{batch_id}")
    parts = (stats.partial_moments(readings)
             .withColumn("processed_at", processed_at)
             .withColumn("window_date", F.to_date("window_start"))
             .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
             .observe(seen, F.count(F.lit(1)).alias("groups"),
                      F.collect_set(F.col("window_date").cast("string")).alias("days")))
    # Nearly all partials of a batch are of one day, so the tasks that made them write them.
    _write_partitioned(parts, f"{state_dir}/{PARTIALS}", ["window_date", "batch_id"], gathered=False)
    metrics = seen.get
    if metrics["days"]:
        stored = read_partials(spark, state_dir, sorted(metrics["days"]))
        touched = stored.where(F.col("batch_id") == batch_id)
        tbl.overwrite_partitions(spark, combine(tbl.in_partitions_of(stored, touched)), table)
    return int(metrics["groups"])


def read_partials(spark: SparkSession, state_dir: str, days: list[str] | None = None) -> DataFrame:
    """Stored partials, optionally of some days (``yyyy-MM-dd``) only.

    Naming the day folders means only they are listed, so the cost of a
    batch does not grow with the number of days and batches already stored.
    """
    root = f"{state_dir}/{PARTIALS}"
    if days is None:
        return spark.read.parquet(root)
    return spark.read.option("basePath", root).parquet(*(f"{root}/window_date={day}" for day in days))


def read_loads(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/{LOADS}").select(
        "batch_id", "batch_date", "record_count", "group_count", "processed_at")


def combine(partials: DataFrame) -> DataFrame:
    """Statistics table rows from partials; processed_at is the last load that changed the row."""
    out = stats.combine_partials(partials, STATS_KEYS,
                                 [F.max("window_end").alias("window_end"), F.max("processed_at").alias("processed_at")])
    return out.select("window_start", "window_end", "sensor_id", "sensor_type", "location", "avg_value",
                      "min_value", "max_value", "stddev_value", "reading_count", "processed_at")


def stats_as_of(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    """The accumulating table as it stood right after load ``batch_id`` (time travel over partials)."""
    return combine(read_partials(spark, state_dir).where(F.col("batch_id") <= batch_id))


def batch_writer(table: str, mode: str, state_dir: str,
                 clock: Callable[[], Column] = _wall_clock) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: skip empty batches, decode, aggregate, write.

    ``state_dir`` keeps what the job must remember of its batches.
    """
    if mode not in ("replace", "accumulate"):
        raise ValueError(f"mode must be 'replace' or 'accumulate', not {mode!r}")

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            log.info("batch %s: no data", batch_id)
            return
        spark = batch.sparkSession
        processed_at = _started_at(spark, state_dir, batch_id, clock) if mode == "replace" else clock()
        # The batch is read once; its size and date are observed on the way.
        seen = Observation(f"batch-{batch_id}")
        observed = batch.observe(seen, F.count(F.lit(1)).alias("n"), F.min(F.to_date("timestamp")).alias("d"))
        readings = rd.series_readings(observed)
        if mode == "replace":
            tbl.upsert_replace(spark, stats.hourly_stats(readings, processed_at), table, loaded_at=processed_at)
        else:
            groups = _accumulate(spark, readings, table, state_dir, batch_id, processed_at)
            summary = seen.get
            _record_load(spark, summary["n"], summary["d"], groups, state_dir, batch_id, processed_at)
        log.info("batch %s: merged into %s", batch_id, table)

    return process


def run_hourly_stats(spark: SparkSession, envelope_stream: DataFrame, table: str, checkpoint: str,
                     mode: str = "accumulate", state_dir: str | None = None, table_location: str | None = None,
                     available_now: bool = True, processing_time: str | None = None):
    """Create the table if absent, then run the job: by default process what is available and stop.

    The checkpoint keeps source progress, so the next run reads only new
    messages.  Without ``state_dir``, the job's state stands beside the checkpoint.
    With ``available_now=False`` the query keeps running on a
    ``processing_time`` trigger and is returned unstopped.
    """
    tbl.create_stats_table(spark, table, table_location)
    state_dir = state_dir or f"{checkpoint.rstrip('/')}-state"
    writer = envelope_stream.writeStream.foreachBatch(batch_writer(table, mode, state_dir)) \
        .option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        spark.catalog.refreshTable(table)
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()
