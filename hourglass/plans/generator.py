"""Generate stand-in readings from the roster and bands and publish them as keyed JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourglass.operators.generate import generate_readings
from hourglass.operators.messages import keyed_messages
from hourglass.session import ensure_utc, scratch_dir
from hourglass.sources import sinks, tables


def reading_generator(spark: SparkSession, folder: str, n: int = 1_000_000, seed: int = 42,
                      start: str = "2025-03-03T00:00:00Z", out_dir: str | None = None) -> DataFrame:
    """Publish n keyed JSON messages as envelope files; returns their keys (sensor ids) and values."""
    ensure_utc(spark)
    readings = generate_readings(spark, tables.sensor_roster(spark, folder), tables.type_bands(spark, folder),
                                 n=n, start=start, seed=seed)
    out_dir = out_dir or scratch_dir(spark, "generated")
    sinks.write_envelope_files(keyed_messages(readings), out_dir)
    return spark.read.parquet(out_dir).select("key", "value")
