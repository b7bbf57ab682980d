"""Threshold alerts: band lookup by exact sensor type, out-of-band filter, alert records.

Everything here is a stateless row-wise chain after one broadcast lookup of
the (small) band table, so alerting pipelines into a single stage with no
shuffle, in batch and in streaming alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourglass.functions import codec
from hourglass.operators import series
from hourglass.schemas import ALERT_COLUMNS


def threshold_lookup(readings: DataFrame, bands: DataFrame) -> DataFrame:
    """Attach normal_min / normal_max by exact sensor_type; readings of other types are dropped."""
    b = bands.select("sensor_type", "normal_min", "normal_max")
    return readings.join(b, "sensor_type", "inner").select(*readings.columns, "normal_min", "normal_max")


def outside_band(value: Column, lo: Column, hi: Column) -> Column:
    """Strictly below or above the band; a value on a bound is normal and NaN never alerts."""
    return ~F.isnan(value) & ((value < lo) | (value > hi))


def filter_anomalies(looked_up: DataFrame) -> DataFrame:
    return looked_up.where(outside_band(F.col("value"), F.col("normal_min"), F.col("normal_max")))


def rejects_and_anomalies(strict: DataFrame, bands: DataFrame) -> DataFrame:
    """Rejected messages, once each, and accepted readings outside the band of their type, with that band's bounds.

    One pass over the decoded messages gives both.  Only rejected messages keep their ``payload``.
    """
    rejected = F.col("reject_reason").isNotNull()
    b = bands.select(F.col("sensor_type").alias("_type"), "normal_min", "normal_max")
    looked_up = strict.join(b, ~rejected & (F.col("sensor_type") == F.col("_type")), "left").drop("_type")
    noted = looked_up.where(rejected | outside_band(F.col("value"), F.col("normal_min"), F.col("normal_max")))
    return noted.withColumn("payload", F.when(rejected, F.col("payload")))


def alert_id(topic: Column, partition: Column, offset: Column) -> Column:
    """A stable, UUID-shaped id of the message (topic, partition, offset): equal on every run."""
    h = F.md5(F.concat_ws("/", topic, partition.cast("string"), offset.cast("string")))
    return F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4), h.substr(21, 12))


def build_alerts(anomalies: DataFrame, detected_at: Column | None = None,
                 keep: tuple[str, ...] = ("partition", "offset"), random_ids: bool = False) -> DataFrame:
    """Alert records (camelCase columns) for out-of-band readings, keeping message coordinates.

    ``detected_at`` is the detection clock (default: the query's current
    time), written as ISO-8601 text.  Ids identify the message, so a replay
    reproduces them; ``random_ids`` gives a fresh random UUID per alert instead.
    """
    clock = F.current_timestamp() if detected_at is None else detected_at
    low = F.col("value") < F.col("normal_min")
    ident = F.expr("uuid()") if random_ids else alert_id(F.col("topic"), F.col("partition"), F.col("offset"))
    return anomalies.select(
        *keep,
        ident.alias("alertId"),
        F.col("sensor_id").alias("sensorId"),
        F.col("sensor_type").alias("sensorType"),
        F.col("location"),
        F.col("value"),
        F.col("unit"),
        F.when(low, F.lit("LOW")).otherwise(F.lit("HIGH")).alias("alertType"),
        F.when(low, F.col("normal_min")).otherwise(F.col("normal_max")).alias("threshold"),
        F.col("timestamp"),
        codec.iso_text(clock).alias("detectedAt"),
    )


def alerts_from_strict(strict_accepted: DataFrame, bands: DataFrame, detected_at: Column | None = None,
                       keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    return build_alerts(filter_anomalies(threshold_lookup(strict_accepted, bands)), detected_at, keep)


def alert_json(alerts: DataFrame) -> Column:
    """One JSON object per alert with exactly the ten camelCase keys; nulls written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in ALERT_COLUMNS]), {"ignoreNullFields": "false"})


def alert_text(alerts: DataFrame) -> Column:
    """``ALERT[HIGH] id: 35.50 unit (threshold: 30.00) at location``; two decimals, half up."""
    return F.format_string("ALERT[%s] %s: %.2f %s (threshold: %.2f) at %s",
                           "alertType", "sensorId", "value", "unit", "threshold", "location")


def reading_text(readings: DataFrame) -> Column:
    """``SensorReading{sensorId='..', type='..', value=1.00, location='..'}`` for logs."""
    return F.format_string("SensorReading{sensorId='%s', type='%s', value=%.2f, location='%s'}",
                           "sensor_id", "sensor_type", "value", "location")


def hourly_alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerts per UTC hour of the reading's own time, sensor and direction."""
    t = codec.event_time(F.col("timestamp"))
    return (alerts.where(t.isNotNull())
            .groupBy(F.window(t, "1 hour").start.alias("window_start"),
                     F.col("sensorId").alias("sensor_id"), F.col("alertType").alias("alert_type"))
            .agg(F.count(F.lit(1)).alias("alert_count")))


def top_alerting_sensors(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The k sensors with most alerts (ties by id), ranked 1..k; a distributed top-k."""
    per_sensor = alerts.groupBy(F.col("sensorId").alias("sensor_id")).agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.count(F.when(F.col("alertType") == "LOW", 1)).alias("low_count"),
        F.count(F.when(F.col("alertType") == "HIGH", 1)).alias("high_count"),
    )
    order = [F.desc("alert_count"), F.asc("sensor_id")]
    top = per_sensor.orderBy(*order).limit(k)
    # The window runs over the k rows left after the top-k, never the full input.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "sensor_id", "alert_count", "low_count", "high_count")


def propose_bands(clean: DataFrame, bands: DataFrame, tail: float = 0.05, accuracy: int = 10_000) -> DataFrame:
    """A normal band for every sensor type that cuts off the lowest and the highest ``tail`` of its readings.

    The bounds are readings that occur.  They come from quantile summaries, which
    are merged across tasks and err by at most one in ``accuracy`` of the ranks.
    """
    rows = clean.where(F.col("sensor_type").isNotNull() & ~F.isnan("value"))
    quantiles = F.percentile_approx("value", [tail, 1 - tail], accuracy)
    ranges = rows.groupBy("sensor_type").agg(
        quantiles.alias("_q"), F.min("value").alias("range_min"), F.max("value").alias("range_max"), F.count(F.lit(1)).alias("reading_count"))
    units = rows.groupBy("sensor_type", "unit").agg(F.count(F.lit(1)).alias("_n"))
    units = units.groupBy("sensor_type").agg(F.min_by("unit", F.struct(-F.col("_n"), "unit")).alias("unit"))
    known = bands.select("sensor_type", F.lit(True).alias("_known")).distinct()
    return ranges.join(units, "sensor_type").join(known, "sensor_type", "left").select(
        "sensor_type", "unit", F.get("_q", F.lit(0)).alias("normal_min"), F.get("_q", F.lit(1)).alias("normal_max"),
        "range_min", "range_max", "reading_count", F.coalesce("_known", F.lit(False)).alias("has_band"))


def unknown_type_readings(strict_accepted: DataFrame, bands: DataFrame) -> DataFrame:
    """Readings whose sensor_type text has no band, by type: count and distinct sensors."""
    b = bands.select("sensor_type")
    return (strict_accepted.join(b, "sensor_type", "left_anti")
            .groupBy("sensor_type")
            .agg(F.count(F.lit(1)).alias("reading_count"), F.countDistinct("sensor_id").alias("sensor_count")))


def unit_mismatches(looked_up: DataFrame, bands: DataFrame) -> DataFrame:
    """(type, unit) pairs of band-eligible readings whose unit differs from the band's unit.

    Readings are counted per (type, unit) first, so the join to the bands
    sees one row per pair rather than one per reading.
    """
    per_unit = looked_up.groupBy("sensor_type", "unit").agg(F.count(F.lit(1)).alias("reading_count"))
    b = bands.select("sensor_type", F.col("unit").alias("expected_unit"))
    return (per_unit.join(b, "sensor_type", "inner")
            .where(F.col("unit") != F.col("expected_unit"))
            .select("sensor_type", "unit", "expected_unit", "reading_count"))


def alert_episodes(looked_up: DataFrame, slice_width: str = "1 day") -> DataFrame:
    """Runs of consecutive LOW or of consecutive HIGH readings of each sensor and type.

    Readings are ordered by their own time, then by message; a normal reading
    ends an episode, however much time lies between alerts.  Readings without a
    readable time and NaN values are left out.
    """
    value = F.col("value")
    timed = looked_up.withColumn("event_time", codec.event_time(F.col("timestamp"))).where(F.col("event_time").isNotNull() & ~F.isnan(value))
    side = F.when(value < F.col("normal_min"), "LOW").when(value > F.col("normal_max"), "HIGH").otherwise("NORMAL")
    runs = series.state_runs(
        timed.withColumn("alert_type", side), ["sensor_id", "sensor_type"], ["event_time", "topic", "partition", "offset"], "alert_type",
        {"alert_count": ("sum", F.lit(1)), "lowest": ("min", value), "highest": ("max", value)}, slice_width)
    return runs.where("alert_type != 'NORMAL'").select(
        "sensor_id", "sensor_type", "alert_type",
        F.col("first.event_time").alias("first_event_time"), F.col("last.event_time").alias("last_event_time"),
        F.col("alert_count").cast("bigint").alias("alert_count"),
        F.when(F.col("alert_type") == "LOW", F.col("lowest")).otherwise(F.col("highest")).alias("peak_value"),
        F.col("follows").isNull().alias("still_open"),
    )
