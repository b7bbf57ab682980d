"""Jobs over the broker envelope: offsets, peeks, batches, quality, repeats, lateness, roster checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourglass.operators import messages as msg
from hourglass.session import ensure_utc, scratch_dir
from hourglass.sources import sinks, tables
from hourglass.sources.envelope import envelope_file_stream
from hourglass.streaming.envelope import ingest, read_ingested


def topic_end_offsets(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return msg.topic_end_offsets(tables.sensor_messages(spark, folder))


def first_messages(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    ensure_utc(spark)
    return msg.first_messages(tables.sensor_messages(spark, folder), n)


def batch_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return msg.batch_record_counts(tables.sensor_messages(spark, folder))


def message_quality_hourly(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return msg.message_quality_hourly(tables.sensor_messages(spark, folder))


def duplicate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return msg.duplicate_payloads(tables.sensor_messages(spark, folder))


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return msg.late_readings(tables.sensor_messages(spark, folder))


def sensor_activity(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return msg.sensor_activity(tables.sensor_messages(spark, folder), tables.sensor_roster(spark, folder))


def sensor_silence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The longest silence of every sensor, and when it was."""
    ensure_utc(spark)
    return msg.silence_gaps(tables.sensor_messages(spark, folder))


def roster_mismatch_readings(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return msg.roster_mismatches(tables.sensor_messages(spark, folder), tables.sensor_roster(spark, folder))


def approx_active_sensors_daily(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return msg.approx_active_sensors_daily(tables.sensor_messages(spark, folder))


def keyed_json_publish(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Re-publish every readable reading as a keyed JSON message into envelope files."""
    ensure_utc(spark)
    out_dir = out_dir or scratch_dir(spark, "published")
    keyed = msg.keyed_messages(msg.object_readings(tables.sensor_messages(spark, folder)))
    sinks.write_envelope_files(keyed, out_dir)
    return spark.read.parquet(out_dir).select("key", "value")


def republish_topic(spark: SparkSession, folder: str, topic: str = "clean-readings") -> DataFrame:
    """Publish every readable reading in a new topic, and read that back as a stream from its beginning."""
    ensure_utc(spark)
    work = scratch_dir(spark, "republished")
    keyed = msg.keyed_messages(msg.object_readings(tables.sensor_messages(spark, folder)))
    sinks.publish_topic(keyed, f"{work}/topic", topic)
    ingest(spark, envelope_file_stream(spark, f"{work}/topic"), f"{work}/read", f"{work}/checkpoint")
    return read_ingested(spark, f"{work}/read")
