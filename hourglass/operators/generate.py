"""Stand-in sensor readings generated at scale from the roster and the type bands."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import codec
from hourglass.functions.draws import pick_index, uniform
from hourglass.operators.ranking import ranked

# Shares of values inside the normal band, below it and above it.
NORMAL_SHARE = 0.90
LOW_SHARE = 0.05
# One reading every half second.
STEP_MICROS = 500_000


def _micros(iso: str) -> int:
    t = datetime.fromisoformat(iso.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return int(t.timestamp()) * 1_000_000 + t.microsecond


def generate_readings(spark: SparkSession, roster: DataFrame, bands: DataFrame, n: int = 1_000_000,
                      start: str = "2025-03-03T00:00:00Z", seed: int = 42,
                      partitions: int | None = None) -> DataFrame:
    """Readings i = 0..n-1: a sensor picked uniformly among roster sensors whose type has a band,
    time ``start + i * 0.5 s``, and a two-decimal value that is 90% uniform in the normal band,
    5% uniform below it (down to range_min) and 5% above it (up to range_max).

    Values are drawn in whole cents so rounding cannot move a value across a
    band bound.  Same ``seed`` and ``n`` give the same rows whatever the
    partitioning.
    """
    eligible = roster.join(bands.drop("unit"), "sensor_type", "inner").select(
        "sensor_id", "sensor_type", "location", "unit", "normal_min", "normal_max", "range_min", "range_max")
    indexed = ranked(eligible, [F.asc("sensor_id")], out="_idx").withColumn("_idx", F.col("_idx") - 1)
    size = indexed.count()
    if size == 0:
        raise ValueError("no roster sensor has a band")
    rows = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    i = F.col("id")
    picked = rows.select(
        "id",
        pick_index(uniform(seed, i, 0), F.lit(size)).alias("_idx"),
        uniform(seed, i, 1).alias("_kind"),
        uniform(seed, i, 2).alias("_u"),
    ).join(indexed, "_idx")

    def cents(c: str):
        return F.round(F.col(c) * 100).cast("bigint")

    u = F.col("_u")
    normal = cents("normal_min") + F.floor(u * (cents("normal_max") - cents("normal_min") + 1))
    low = cents("range_min") + F.floor(u * (cents("normal_min") - cents("range_min")))
    high = cents("normal_max") + 1 + F.floor(u * (cents("range_max") - cents("normal_max")))
    value_cents = (F.when(F.col("_kind") < NORMAL_SHARE, normal)
                   .when(F.col("_kind") < NORMAL_SHARE + LOW_SHARE, low)
                   .otherwise(high))
    ts = F.timestamp_micros(F.lit(_micros(start)) + i * F.lit(STEP_MICROS))
    return picked.select(
        "id", "sensor_id", "sensor_type", "location", "unit",
        (value_cents.cast("double") / 100.0).alias("value"),
        codec.iso_text(ts).alias("timestamp"),
    )
