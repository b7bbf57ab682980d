"""Read the Parquet tables the jobs work on, by name, from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Parquet carries its own schema."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sensor_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Broker envelope of the reading stream: topic, partition, offset, timestamp, key, value."""
    return read_table(spark, folder, "sensor_messages")


def type_bands(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "type_bands")


def sensor_roster(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_roster")


def hourly_stats_base(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hourly_stats_base")


def cluster_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cluster_snapshots")


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")
