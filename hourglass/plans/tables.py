"""Jobs on the stored hourly statistics table: merges, partition overwrites, rebuilds, reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import readings as rd
from hourglass.operators import stats
from hourglass.operators import tables as tbl
from hourglass.schemas import HOURLY_STATS_COLUMNS, READING_FIELDS
from hourglass.session import ensure_utc, scratch_dir
from hourglass.sources import tables

# Default load windows of the table jobs, as envelope (broker) times.
MERGE_LOAD_END = "2025-03-10T00:00:00Z"
OVERWRITE_LOAD_START = "2025-03-05T00:00:00Z"
OVERWRITE_LOAD_END = "2025-03-06T00:00:00Z"
APPEND_SPLIT = "2025-03-17T00:00:00Z"


def _ts(text: str):
    return F.lit(text).cast("timestamp")


def load_stats(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Hourly statistics of the messages whose broker time lies in ``[start, end)``."""
    msgs = tables.sensor_messages(spark, folder)
    if start:
        msgs = msgs.where(F.col("timestamp") >= _ts(start))
    if end:
        msgs = msgs.where(F.col("timestamp") < _ts(end))
    return stats.hourly_stats(rd.series_readings(msgs))


def stored_table(spark: SparkSession, folder: str) -> str:
    """Copy the stored statistics into a fresh partitioned table of this run; returns its name."""
    name = tbl.run_table_name(spark, "hourly_stats")
    tbl.create_stats_table(spark, name, scratch_dir(spark, "hourly_stats"))
    tbl.overwrite_partitions(spark, tables.hourly_stats_base(spark, folder), name)
    return name


def merge_match(spark: SparkSession, folder: str, end: str = MERGE_LOAD_END) -> DataFrame:
    """How a load would merge into the stored table: updated, inserted or untouched rows."""
    ensure_utc(spark)
    return tbl.merge_classify(tables.hourly_stats_base(spark, folder), load_stats(spark, folder, end=end))


def upsert_replace(spark: SparkSession, folder: str, end: str = MERGE_LOAD_END) -> DataFrame:
    """Upsert one load into a copy of the stored table and return the table afterwards."""
    ensure_utc(spark)
    name = stored_table(spark, folder)
    tbl.upsert_replace(spark, load_stats(spark, folder, end=end), name)
    return tbl.read_stats(spark, name)


def overwrite_partitions(spark: SparkSession, folder: str, start: str = OVERWRITE_LOAD_START,
                         end: str = OVERWRITE_LOAD_END) -> DataFrame:
    """Write one day's load replacing only the (day, type) partitions it contains."""
    ensure_utc(spark)
    name = stored_table(spark, folder)
    tbl.overwrite_partitions(spark, load_stats(spark, folder, start, end), name)
    return spark.table(name).select("window_date", *HOURLY_STATS_COLUMNS)


def rebuild_stats_table(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill: recompute the table from the whole message history and swap it in atomically."""
    ensure_utc(spark)
    name = tbl.run_table_name(spark, "hourly_stats")
    root = scratch_dir(spark, "rebuild")
    # The table as earlier loads left it, then the backfill replacing it whole.
    tbl.rebuild_table(spark, tables.hourly_stats_base(spark, folder), name, root)
    tbl.rebuild_table(spark, load_stats(spark, folder), name, root)
    return tbl.read_stats(spark, name)


def repair_stats_table(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the newest row of every hour and series; the others move to the table ``hourly_stats_removed``.

    Returns the table after the repair.  Readers see both tables before or after it.
    """
    ensure_utc(spark)
    name = tbl.run_table_name(spark, "hourly_stats")
    rows = tbl.newest_rows(tables.hourly_stats_base(spark, folder))
    tbl.publish(spark, rows, scratch_dir(spark, "repaired"), {name: "NOT removed", f"{name}_removed": "removed"})
    return tbl.read_stats(spark, name)


def latest_stats(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n newest rows of the stored statistics (a distributed top-k)."""
    ensure_utc(spark)
    base = tables.hourly_stats_base(spark, folder)
    order = [F.desc("window_start"), F.asc_nulls_first("sensor_id"), F.asc_nulls_first("sensor_type"),
             F.asc_nulls_first("location"), F.desc("processed_at")]
    return base.orderBy(*order).limit(n)


def stats_by_type(spark: SparkSession, folder: str, sensor_type: str = "temperature") -> DataFrame:
    """Stored rows of one sensor type (exact match), newest hour first."""
    ensure_utc(spark)
    base = tables.hourly_stats_base(spark, folder)
    return (base.where(F.col("sensor_type") == F.lit(sensor_type))
            .select("window_start", "sensor_type", "location", "avg_value", "min_value", "max_value",
                    "reading_count")
            .orderBy(F.desc("window_start")))


def stats_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, readings and last load time per storage partition (UTC day, type)."""
    ensure_utc(spark)
    base = tables.hourly_stats_base(spark, folder)
    return base.groupBy(F.to_date("window_start").alias("window_date"), "sensor_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("reading_count").cast("bigint").alias("reading_total"),
        F.max("processed_at").alias("last_processed_at"),
    )


def append_readings_evolving(spark: SparkSession, folder: str, split: str = APPEND_SPLIT,
                             path: str | None = None) -> DataFrame:
    """Append readings in two loads, the second adding ``seq``; read back with merged schemas."""
    ensure_utc(spark)
    from hourglass.functions import codec

    path = path or scratch_dir(spark, "readings-append")
    msgs = tables.sensor_messages(spark, folder)
    first = rd.decode_readings(msgs.where(F.col("timestamp") < _ts(split)), keep=())
    first.select(*READING_FIELDS).write.mode("append").parquet(path)
    later = msgs.where(F.col("timestamp") >= _ts(split))
    readings2 = later.select(
        codec.lenient_reading(codec.untyped_reading(codec.utf8("value")), codec.utf8("value")).alias("r"),
        codec.json_object(codec.utf8("value"), "seq bigint").getField("seq").alias("seq"),
    ).select(*[F.col(f"r.{f}").alias(f) for f in READING_FIELDS], "seq")
    readings2.write.mode("append").option("mergeSchema", "true").parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path).select(*READING_FIELDS, "seq")
