"""Jobs over polled cluster status documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourglass.operators import snapshots as sn
from hourglass.session import ensure_utc, scratch_dir
from hourglass.sources import tables


def _snapshots(spark: SparkSession, folder: str):
    ensure_utc(spark)
    return tables.cluster_snapshots(spark, folder)


def cluster_status(spark: SparkSession, folder: str) -> DataFrame:
    return sn.cluster_status(_snapshots(spark, folder))


def cluster_workers(spark: SparkSession, folder: str) -> DataFrame:
    return sn.cluster_workers(_snapshots(spark, folder))


def cluster_apps(spark: SparkSession, folder: str) -> DataFrame:
    return sn.cluster_apps(_snapshots(spark, folder), include_completed=True)


def cluster_active_apps(spark: SparkSession, folder: str) -> DataFrame:
    return sn.cluster_apps(_snapshots(spark, folder), include_completed=False)


def running_apps(spark: SparkSession, folder: str) -> DataFrame:
    return sn.running_apps(_snapshots(spark, folder))


def app_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return sn.app_lookup(_snapshots(spark, folder)).select(
        "snapshot_id", "id", "name", "state", "cores", "memory_per_executor", "submitted_time")


def worker_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sn.worker_state_counts(_snapshots(spark, folder))


def cluster_hourly_utilization(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return sn.hourly_utilization(_snapshots(spark, folder))


def app_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return sn.app_last_seen(_snapshots(spark, folder))


def snapshot_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write rejected documents and records (with their raw text) to a quarantine folder; list them."""
    out_dir = out_dir or scratch_dir(spark, "snapshot-quarantine")
    sn.quarantine(_snapshots(spark, folder)).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir).select("snapshot_id", "item_kind", "item_index", "reason")


def worker_outages(spark: SparkSession, folder: str) -> DataFrame:
    """When each worker was first seen not alive, and when it was back."""
    return sn.worker_outages(_snapshots(spark, folder))
