"""Event-time window statistics per sensor series, and their mergeable partial form."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourglass.functions import codec

SERIES_KEYS = ["sensor_id", "sensor_type", "location"]


def _moments(value: str = "value") -> list[Column]:
    v = F.col(value)
    return [
        F.avg(v).alias("avg_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.stddev_samp(v).alias("stddev_value"),
        F.count(F.lit(1)).alias("reading_count"),
    ]


def timed_groups(readings: DataFrame, buckets: list[Column], aggs: list[Column],
                 time_col: str = "event_time") -> DataFrame:
    """Group readings by ``buckets`` (derived from the event time), dropping readings without a time.

    The drop is a condition on an aggregate (the group's latest time), which
    Catalyst cannot push below the aggregation into the payload decode: the
    rows without a time form one null bucket per key that is discarded.
    """
    out = readings.groupBy(*buckets).agg(*aggs, F.max(time_col).alias("_latest"))
    return out.where(F.col("_latest").isNotNull()).drop("_latest")


def window_stats(
    readings: DataFrame,
    window: str = "1 hour",
    keys: list[str] | None = None,
    time_col: str = "event_time",
    processed_at: Column | None = None,
) -> DataFrame:
    """Statistics per tumbling, epoch-aligned ``[start, end)`` window and key.

    ``window`` is a fixed duration such as ``"1 hour"`` or ``"1 minute"``.

    Mean, extremes and sample deviation skip null values (deviation is null
    below two values); ``reading_count`` counts rows, null values included.
    Nulls in keys form groups of their own.  Plans as partial + final hash
    aggregation, so hot sensors are combined map-side before the shuffle.
    """
    keys = SERIES_KEYS if keys is None else keys
    width = codec.duration_micros(window)
    start = codec.bucket_start(F.col(time_col), width).alias("window_start")
    out = timed_groups(readings, [start, *keys], _moments(), time_col)
    cols = ["window_start", _window_end("window_start", width), *keys,
            "avg_value", "min_value", "max_value", "stddev_value", "reading_count"]
    if processed_at is not None:
        cols.append(processed_at.alias("processed_at"))
    return out.select(*cols)


def _window_end(start: str, width: int) -> Column:
    return F.timestamp_micros(F.unix_micros(start) + F.lit(width)).alias("window_end")


def hourly_stats(readings: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """The statistics table rows: one per UTC hour and (sensor_id, sensor_type, location)."""
    return window_stats(readings, "1 hour", SERIES_KEYS, processed_at=
                        F.current_timestamp() if processed_at is None else processed_at)


def daily_stats(readings: DataFrame) -> DataFrame:
    """One row per UTC day of event time and sensor series, over all the day's readings."""
    return timed_groups(readings, [F.to_date("event_time").alias("day"), *SERIES_KEYS], _moments())


def minutely_stats(readings: DataFrame) -> DataFrame:
    """Per-minute statistics by type and location, labelled ``yyyy-MM-dd HH:mm`` (UTC)."""
    minute = F.date_format("event_time", "yyyy-MM-dd HH:mm").alias("minute")
    return timed_groups(readings, [minute, "sensor_type", "location"], _moments())


def hourly_stats_with_band_counts(readings: DataFrame, bands: DataFrame) -> DataFrame:
    """Hourly series statistics plus how many readings fell below / above the type's band.

    The band is looked up by exact type on the readings before aggregating
    (bands are a small dimension, broadcast); null and NaN values count in
    neither direction and types without a band get zeros.
    """
    b = bands.select("sensor_type", "normal_min", "normal_max")
    joined = readings.join(b, "sensor_type", "left")
    v = F.col("value")
    finite = v.isNotNull() & ~F.isnan(v)
    low = F.sum(F.when(finite & (v < F.col("normal_min")), 1).otherwise(0)).cast("bigint")
    high = F.sum(F.when(finite & (v > F.col("normal_max")), 1).otherwise(0)).cast("bigint")
    width = codec.duration_micros("1 hour")
    start = codec.bucket_start(F.col("event_time"), width).alias("window_start")
    out = timed_groups(joined, [start, *SERIES_KEYS], [*_moments(), low.alias("low_count"), high.alias("high_count")])
    return out.select("window_start", _window_end("window_start", width), *SERIES_KEYS,
                      "avg_value", "min_value", "max_value", "stddev_value", "reading_count",
                      "low_count", "high_count")


# ---------------------------------------------------------------------------
# Mergeable partial statistics (Chan, Golub & LeVeque): a batch keeps, per key,
# rows, n (non-null values), mean, m2 = sum of squared deviations, min, max.
# Combining partials of any split of the readings gives the statistics of all
# of them, without ever adding raw squares (pressure sits near 1010 with a
# small spread, where sum-of-squares formulas lose all precision).
# ---------------------------------------------------------------------------

PARTIAL_COLUMNS = ["rows", "n", "mean", "m2", "min_value", "max_value"]


def partial_moments(readings: DataFrame, window: str = "1 hour", keys: list[str] | None = None) -> DataFrame:
    """Per-window-and-key partials of one batch of readings."""
    keys = SERIES_KEYS if keys is None else keys
    v = F.col("value")
    width = codec.duration_micros(window)
    start = codec.bucket_start(F.col("event_time"), width).alias("window_start")
    out = timed_groups(readings, [start, *keys], [
        F.count(F.lit(1)).alias("rows"),
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        (F.var_pop(v) * F.count(v)).alias("m2"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    ])
    return out.select("window_start", _window_end("window_start", width), *keys, *PARTIAL_COLUMNS)


def merged_moments(partials: DataFrame, keys: list[str], extra_aggs: list[Column] | None = None) -> DataFrame:
    """Partials of any split of the readings as one row for each of ``keys``, in which null equals null.

    Two passes over the partials of a key: the combined mean first, then the
    between-batch spread ``sum n * (mean - M)^2`` against it.  The mean of a
    single partial stays as it is, to the last bit.  NaN propagates as in a
    direct aggregate.
    """
    w = Window.partitionBy(*keys)
    filled = F.col("n") > 0
    weighted = F.try_divide(F.sum(F.when(filled, F.col("n") * F.col("mean"))).over(w), F.sum("n").over(w))
    single = F.count(F.when(filled, 1)).over(w) == 1
    mean = F.when(single, F.max(F.when(filled, F.col("mean"))).over(w)).otherwise(weighted)
    spread = F.when(filled, F.coalesce(F.col("m2"), F.lit(0.0)) + F.col("n") * F.pow(F.col("mean") - F.col("_M"), 2))
    return partials.withColumn("_M", mean).groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.sum("n").alias("n"),
        F.first("_M").alias("mean"),
        F.sum(spread).alias("m2"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        *(extra_aggs or []),
    )


def combine_partials(partials: DataFrame, keys: list[str], extra_aggs: list[Column] | None = None) -> DataFrame:
    """Recombine partials grouped by ``keys`` into avg/min/max/stddev/count.

    Groups with no non-null value get null statistics; fewer than two values
    give a null deviation.
    """
    return stats_of_moments(merged_moments(partials, keys, extra_aggs)).drop("rows", "n", "mean", "m2")


def stats_of_moments(partials: DataFrame) -> DataFrame:
    """Mean, deviation and count from partials with one row per key."""
    deviation = F.when(F.col("n") >= 2, F.sqrt(F.col("m2") / (F.col("n") - 1)))
    return partials.withColumns({"avg_value": F.col("mean"), "stddev_value": deviation, "reading_count": F.col("rows")})
