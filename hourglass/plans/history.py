"""What the replacing upsert loses when an hour's readings arrive over several daily batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import readings as rd
from hourglass.functions.codec import hour_start
from hourglass.operators.stats import SERIES_KEYS, timed_groups
from hourglass.session import ensure_utc
from hourglass.sources import tables


def replace_losses(envelope: DataFrame) -> DataFrame:
    """Series-hours (no null key part) whose readings fall in two or more daily batches.

    Counts are taken per (hour, series, batch) first -- a small intermediate
    -- then folded per series-hour: batches, total readings, and the count of
    the last batch, which is all the replacing upsert keeps.
    """
    r = rd.series_readings(envelope)
    keyed = r.where(F.col("sensor_id").isNotNull() & F.col("sensor_type").isNotNull() & F.col("location").isNotNull())
    per_batch = timed_groups(keyed, [hour_start(F.col("event_time")).alias("window_start"), *SERIES_KEYS,
                                     F.to_date("broker_timestamp").alias("batch_date")],
                             [F.count(F.lit(1)).alias("n")])
    folded = per_batch.groupBy("window_start", *SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("batch_count"),
        F.sum("n").cast("bigint").alias("total_count"),
        F.max_by("n", "batch_date").cast("bigint").alias("kept_count"),
    )
    return folded.where(F.col("batch_count") >= 2)


def replace_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return replace_losses(tables.sensor_messages(spark, folder))
