"""Reports over the broker envelope: offsets, peeks, batches, data quality, repeats, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions import codec
from hourglass.operators import readings as rd
from hourglass.operators import series


def topic_end_offsets(envelope: DataFrame) -> DataFrame:
    """Per topic partition: end offset (largest + 1) and the number of distinct offsets held.

    The distinct count is planned as a de-duplication on (topic, partition,
    offset) first, so one busy partition is spread over many tasks.
    """
    return envelope.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"),
        F.countDistinct("offset").alias("message_count"),
    )


def first_messages(envelope: DataFrame, n: int = 5) -> DataFrame:
    """The n messages with the smallest (partition, offset), key and value decoded as text."""
    return (envelope.orderBy("partition", "offset").limit(n)
            .select("partition", "offset", codec.utf8("key").alias("key"), codec.utf8("value").alias("value"),
                    "timestamp"))


def batch_date(envelope_ts: str = "timestamp"):
    """The daily micro-batch of a message: the UTC date of its broker time."""
    return F.to_date(envelope_ts)


def batch_record_counts(envelope: DataFrame) -> DataFrame:
    """Records per daily micro-batch, repeats and unreadable payloads included."""
    return envelope.groupBy(batch_date().alias("batch_date")).agg(F.count(F.lit(1)).alias("record_count"))


def message_quality_hourly(envelope: DataFrame) -> DataFrame:
    """Per partition and broker hour: messages, unreadable payloads, null / NaN values, bad times, rejects.

    One typed parse per message serves all the checks: the lenient value (a
    JSON number or bare NaN), the payload time text and the strict verdict.
    """
    text = codec.utf8("value")
    staged = envelope.select("partition", "timestamp", text.alias("payload"),
                             F.explode(F.array(codec.typed_payload(text))).alias("_p"))
    p = F.col("_p")
    v = p.getField("value")
    readable = codec.is_json_object(F.col("payload"), p)
    lenient_value = F.when(codec.variant_is_number(v), F.try_variant_get(v, "$", "double"))
    ts_text = codec.variant_text(p.getField("timestamp"))
    _, reason = codec.strict_check(p, F.col("payload"))
    flags = staged.select(
        "partition",
        F.window("timestamp", "1 hour").start.alias("window_start"),
        (~readable).alias("unreadable"),
        (readable & lenient_value.isNull()).alias("null_value"),
        (readable & F.coalesce(F.isnan(lenient_value), F.lit(False))).alias("nan_value"),
        (readable & codec.event_time(ts_text).isNull()).alias("bad_time"),
        reason.isNotNull().alias("rejected"),
    )
    return flags.groupBy("partition", "window_start").agg(
        F.count(F.lit(1)).alias("message_count"),
        count_if("unreadable").alias("unreadable_count"),
        count_if("null_value").alias("null_value_count"),
        count_if("nan_value").alias("nan_value_count"),
        count_if("bad_time").alias("bad_time_count"),
        count_if("rejected").alias("rejected_count"),
    )


def count_if(flag: str):
    return F.count(F.when(F.col(flag), 1))


def duplicate_payloads(envelope: DataFrame) -> DataFrame:
    """(key, value) byte pairs seen more than once: copies and distinct (partition, offset) pairs."""
    nonempty = envelope.where(F.col("value").isNotNull() & (F.octet_length("value") > 0))
    groups = nonempty.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("partition", "offset").alias("distinct_offsets"),
    )
    return (groups.where(F.col("copies") >= 2)
            .select(codec.utf8("key").alias("key"), codec.utf8("value").alias("value"), "copies",
                    "distinct_offsets"))


def late_readings(envelope: DataFrame) -> DataFrame:
    """Readings whose event day is before their broker day, with the lag in seconds."""
    r = rd.with_event_time(rd.decode_readings(envelope, keep=("partition", "offset")))
    late = r.where(F.col("event_time").isNotNull()
                   & (F.to_date("event_time") < F.to_date("broker_timestamp")))
    lag = (F.unix_micros("broker_timestamp") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return late.select("partition", "offset", "sensor_id", "event_time", "broker_timestamp",
                       lag.alias("lag_seconds"))


def sensor_activity(envelope: DataFrame, roster: DataFrame) -> DataFrame:
    """Per sensor in the roster or in the messages: message count and first / last event time.

    Messages are aggregated per sensor before meeting the roster, so the join
    sees one row per sensor whatever the skew of the stream.
    """
    r = rd.with_event_time(rd.decode_readings(envelope, keep=()))
    sent = (r.where(F.col("sensor_id").isNotNull() & (F.col("sensor_id") != ""))
            .groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("message_count"),
                 F.min("event_time").alias("first_event_time"),
                 F.max("event_time").alias("last_event_time")))
    reg = roster.select("sensor_id", "sensor_type", "location", F.lit(True).alias("_reg"))
    j = reg.join(sent, "sensor_id", "full_outer")
    return j.select(
        "sensor_id",
        F.coalesce(F.col("_reg"), F.lit(False)).alias("in_roster"),
        "sensor_type", "location",
        F.coalesce(F.col("message_count"), F.lit(0)).cast("bigint").alias("message_count"),
        "first_event_time", "last_event_time",
    )


def silence_gaps(envelope: DataFrame, slice_width: str = "1 day") -> DataFrame:
    """Per sensor, the longest time between consecutive event times; null for a sensor with only one."""
    r = rd.with_event_time(rd.decode_readings(envelope, keep=()))
    gaps = series.widest_gaps(r.where(F.col("sensor_id") != ""), ["sensor_id"], "event_time", slice_width)
    seconds = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1_000_000.0)
    return gaps.withColumn("gap_seconds", seconds)


def roster_mismatches(envelope: DataFrame, roster: DataFrame) -> DataFrame:
    """Per registered sensor, readings whose type or location text differs from the roster's.

    Readings are first counted per (sensor_id, sensor_type, location), which
    absorbs hot sensors before the join to the roster.
    """
    r = rd.decode_readings(envelope, keep=())
    per_text = r.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id", "sensor_type", "location").agg(
        F.count(F.lit(1)).alias("n"))
    reg = roster.select("sensor_id", F.col("sensor_type").alias("reg_type"),
                                          F.col("location").alias("reg_location"))
    j = per_text.join(reg, "sensor_id", "inner")
    type_bad = F.col("sensor_type").isNull() | (F.col("sensor_type") != F.col("reg_type"))
    loc_bad = ~F.col("location").eqNullSafe(F.col("reg_location"))
    out = j.groupBy("sensor_id").agg(
        F.sum(F.when(type_bad, F.col("n")).otherwise(0)).cast("bigint").alias("type_mismatch_count"),
        F.sum(F.when(loc_bad, F.col("n")).otherwise(0)).cast("bigint").alias("location_mismatch_count"),
    )
    return out.where((F.col("type_mismatch_count") > 0) | (F.col("location_mismatch_count") > 0))


def approx_active_sensors_daily(envelope: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sensors per UTC event day (HyperLogLog++, ~1% relative error)."""
    r = rd.with_event_time(rd.decode_readings(envelope, keep=()))
    ok = r.where(F.col("event_time").isNotNull() & F.col("sensor_id").isNotNull() & (F.col("sensor_id") != ""))
    return ok.groupBy(F.to_date("event_time").alias("day")).agg(
        F.approx_count_distinct("sensor_id", rsd).alias("active_sensors_estimate"))


def keyed_messages(readings: DataFrame) -> DataFrame:
    """Readings as broker messages: key = UTF-8 sensor id (null for null or empty), value = JSON bytes."""
    c = F.col
    js = codec.reading_json(c("sensor_id"), c("sensor_type"), c("location"), c("value"), c("unit"), c("timestamp"))
    return readings.select(
        F.encode(F.nullif(c("sensor_id"), F.lit("")), "UTF-8").alias("key"),
        F.encode(js, "UTF-8").alias("value"),
    )


def object_readings(envelope: DataFrame) -> DataFrame:
    """Lenient readings of the messages whose payload is a JSON object."""
    return rd.decode_readings(envelope, keep=(), objects_only=True)
