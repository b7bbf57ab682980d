"""Decoding and statistics jobs over the broker message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import codec
from hourglass.operators import readings as rd
from hourglass.operators import stats
from hourglass.session import ensure_utc, scratch_dir
from hourglass.sources import tables


def parse_readings(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every message decoded leniently into the six reading fields plus broker time."""
    ensure_utc(spark)
    return rd.decode_readings(tables.sensor_messages(spark, folder), keep=keep)


def parse_readings_strict(spark: SparkSession, folder: str, reject_dir: str | None = None) -> DataFrame:
    """Accepted strict readings with partition and offset; rejects go to a reject folder.

    The decoded messages are written once, and both results are read from there.
    """
    ensure_utc(spark)
    strict = rd.strict_decode(tables.sensor_messages(spark, folder), keep=("topic", "partition", "offset"))
    decoded_dir, reject_dir = scratch_dir(spark, "strict-decoded"), reject_dir or scratch_dir(spark, "strict-rejects")
    raw = F.when(F.col("reject_reason").isNotNull(), F.col("payload"))
    strict.withColumn("payload", raw).write.parquet(decoded_dir)
    strict = spark.read.schema(strict.schema).parquet(decoded_dir)
    rd.rejected(strict).write.mode("errorifexists").parquet(reject_dir)
    return rd.accepted(strict).select(
        "sensor_id", "sensor_type", "location", "value", "unit", "timestamp", "partition", "offset")


def clean_readings(spark: SparkSession, folder: str, table: str | None = None, reject_dir: str | None = None) -> DataFrame:
    """The clean readings table, made anew from the whole topic; rejected messages go to a reject folder.

    Running the job again with the same ``table`` gives the same rows.  Readers of
    the table see the rows before or after a run.
    """
    ensure_utc(spark)
    from hourglass.operators import tables as tbl

    checked = rd.timed_verdict(tables.sensor_messages(spark, folder))
    decoded_dir = scratch_dir(spark, "timed-decoded")
    checked.withColumn("payload", F.when(F.col("reject_reason").isNotNull(), F.col("payload"))).write.parquet(decoded_dir)
    checked = spark.read.schema(checked.schema).parquet(decoded_dir)
    rejected = checked.where(F.col("reject_reason").isNotNull())
    rejected.select("topic", "partition", "offset", "reject_reason", "payload").write.mode("errorifexists").parquet(reject_dir or scratch_dir(spark, "timed-rejects"))
    name = table or tbl.run_table_name(spark, "clean_readings")
    tbl.publish(spark, rd.clean_readings(rd.accepted(checked)), scratch_dir(spark, "clean-readings"), {name: "true"})
    return spark.table(name)


def strict_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The messages the strict decoder sets aside, with partition, offset and reason."""
    ensure_utc(spark)
    return rd.rejected(rd.strict_decode(tables.sensor_messages(spark, folder)))


def reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """How many messages the strict decoder sets aside, per reason."""
    ensure_utc(spark)
    return (rd.rejected(rd.strict_decode(tables.sensor_messages(spark, folder)))
            .groupBy("reject_reason").agg(F.count(F.lit(1)).alias("message_count")))


def event_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's payload time text and its UTC instant (null when unreadable)."""
    ensure_utc(spark)
    r = rd.decode_readings(tables.sensor_messages(spark, folder), keep=("partition", "offset"))
    return r.select("partition", "offset", F.col("timestamp").alias("timestamp_text"),
                    codec.event_time(F.col("timestamp")).alias("event_time"))


def hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: mean, extremes, sample deviation and count per UTC hour and sensor series."""
    ensure_utc(spark)
    return stats.hourly_stats(rd.series_readings(tables.sensor_messages(spark, folder)))


def hourly_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly statistics per sensor type and location, across the sensors there."""
    ensure_utc(spark)
    return stats.window_stats(rd.series_readings(tables.sensor_messages(spark, folder)), "1 hour",
                              ["sensor_type", "location"])


def daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics per UTC day and sensor series over all the day's readings."""
    ensure_utc(spark)
    return stats.daily_stats(rd.series_readings(tables.sensor_messages(spark, folder)))


def minutely_stats(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Per-minute statistics by type and location, saved as their own table and read back."""
    ensure_utc(spark)
    from hourglass.operators import tables as tbl

    out = stats.minutely_stats(rd.series_readings(tables.sensor_messages(spark, folder)))
    name = table or tbl.run_table_name(spark, "minutely_stats")
    tbl.save_table(out, name, scratch_dir(spark, "minutely_stats"))
    return spark.table(name)


def hourly_stats_with_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly series statistics with counts of readings below and above the type's band."""
    ensure_utc(spark)
    return stats.hourly_stats_with_band_counts(
        rd.series_readings(tables.sensor_messages(spark, folder)), tables.type_bands(spark, folder))
