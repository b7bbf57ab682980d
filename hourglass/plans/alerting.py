"""Alerting jobs: band lookup, anomalies, alert records and their renderings and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import alerts as al
from hourglass.operators import readings as rd
from hourglass.plans.readings import clean_readings
from hourglass.session import ensure_utc, scratch_dir
from hourglass.sources import sinks, tables
from hourglass.streaming import rolling

_KEEP = ("topic", "partition", "offset")
_LOOKUP_COLUMNS = ["sensor_id", "sensor_type", "location", "value", "unit", "timestamp", "partition", "offset",
                   "normal_min", "normal_max"]


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return rd.accepted(rd.strict_decode(tables.sensor_messages(spark, folder), keep=_KEEP))


def _alerts(spark: SparkSession, folder: str) -> DataFrame:
    return al.alerts_from_strict(_accepted(spark, folder), tables.type_bands(spark, folder))


def threshold_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly parsed readings with their type's normal band (exact type match)."""
    ensure_utc(spark)
    return al.threshold_lookup(_accepted(spark, folder), tables.type_bands(spark, folder)).select(*_LOOKUP_COLUMNS)


def filter_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Readings strictly outside their type's normal band."""
    ensure_utc(spark)
    looked = al.threshold_lookup(_accepted(spark, folder), tables.type_bands(spark, folder))
    return al.filter_anomalies(looked).select(*_LOOKUP_COLUMNS)


def sensor_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert records of the whole message table (the batch form of the alert stream)."""
    ensure_utc(spark)
    return _alerts(spark, folder).drop("partition", "offset")


def alerts_json(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    a = _alerts(spark, folder)
    return a.select("partition", "offset", al.alert_json(a).alias("alert_json"))


def alert_text(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    a = _alerts(spark, folder)
    return a.select("partition", "offset", al.alert_text(a).alias("alert_text"))


def reading_text(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    r = _accepted(spark, folder)
    return r.select("partition", "offset", al.reading_text(r).alias("reading_text"))


def hourly_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return al.hourly_alert_counts(_alerts(spark, folder))


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents: each sensor's consecutive readings beyond the same bound, with their number and peak."""
    ensure_utc(spark)
    return al.alert_episodes(al.threshold_lookup(_accepted(spark, folder), tables.type_bands(spark, folder)))


def top_alerting_sensors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    ensure_utc(spark)
    return al.top_alerting_sensors(_alerts(spark, folder), k)


def propose_type_bands(spark: SparkSession, folder: str) -> DataFrame:
    """A normal band for each sensor type, from its own clean readings, so that types without one can be alerted on."""
    return al.propose_bands(clean_readings(spark, folder), tables.type_bands(spark, folder))


def unknown_type_readings(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return al.unknown_type_readings(_accepted(spark, folder), tables.type_bands(spark, folder))


def unit_mismatch_readings(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    bands = tables.type_bands(spark, folder)
    return al.unit_mismatches(al.threshold_lookup(_accepted(spark, folder), bands), bands)


def alert_day_folders(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the alerts as JSON lines into day folders and report the lines each folder holds."""
    ensure_utc(spark)
    out_dir = out_dir or scratch_dir(spark, "alerts")
    sinks.write_alert_files(_alerts(spark, folder), out_dir, batch_id=0)
    return (sinks.read_alert_files(spark, out_dir)
            .groupBy("dt").agg(F.count(F.lit(1)).alias("alert_count")))


def alert_file_rolling(spark: SparkSession, folder: str, limits: rolling.Limits = rolling.Limits(),
                       out_dir: str | None = None) -> DataFrame:
    """Write the alerts of the stored topic into files that close by size, age or idle time, and report each file.

    Alerts count as detected when their message arrived, as if the job had run then.
    """
    ensure_utc(spark)
    out_dir = out_dir or scratch_dir(spark, "alerts-rolled")
    arrived = tables.sensor_messages(spark, folder).withColumn("arrived", F.col("timestamp"))
    accepted = rd.accepted(rd.strict_decode(arrived, keep=(*_KEEP, "arrived")))
    alerts = al.alerts_from_strict(accepted, tables.type_bands(spark, folder), F.col("arrived"), (*_KEEP, "arrived"))
    lines = alerts.select(F.substring("detectedAt", 1, 10).alias("dt"), al.alert_json(alerts).alias("value"), F.col("arrived").alias("at"))
    closed = scratch_dir(spark, "alerts-closed")
    rolling.roll_stored(lines, limits).write.parquet(closed)
    files = spark.read.schema(rolling.CLOSED).parquet(closed)
    rolling.write_closed(files, out_dir)
    return files.select("dt", "line_count", "bytes", F.timestamp_millis("opened_ms").alias("opened_at"),
                        F.timestamp_millis("closed_ms").alias("closed_at"), "closed_by")
