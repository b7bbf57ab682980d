"""From broker envelopes to readings: lenient and strict decoding, event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions import codec
from hourglass.schemas import READING_FIELDS, READING_STRING_FIELDS


def decode_readings(envelope: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset"),
                    objects_only: bool = False) -> DataFrame:
    """Lenient decode: one row per message with the six reading fields and broker time.

    Broken, empty or null payloads give six nulls; a quoted, null or missing
    value gives a null value; the texts are kept exactly as written.
    With ``objects_only``, messages that are not one JSON object are left out.
    """
    # The single-element explode is an optimizer barrier: later filters on the
    # fields are not pushed below it, where each would parse the payload again.
    staged = envelope.select(*keep, codec.utf8("value").alias("_text"), F.col("timestamp").alias("broker_timestamp"))
    staged = staged.select("*", F.explode(F.array(codec.untyped_reading(F.col("_text")))).alias("_p"))
    if objects_only:
        staged = staged.where(F.col("_p").isNotNull())
    reading = codec.lenient_reading(F.col("_p"), F.col("_text")).alias("r")
    return staged.select(*keep, reading, "broker_timestamp").select(*keep, *[F.col(f"r.{f}").alias(f) for f in READING_FIELDS], "broker_timestamp")


def with_event_time(readings: DataFrame, text_col: str = "timestamp", out: str = "event_time") -> DataFrame:
    """Add the UTC instant of the payload time text (null when unreadable)."""
    return readings.withColumn(out, codec.event_time(F.col(text_col)))


def series_readings(envelope: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Readings ready for window statistics, with their event time (null when unreadable).

    An empty sensor_type becomes null so that stored and newly computed
    partition keys agree.  Rows without a readable event time are kept here
    and dropped by the aggregations (``operators.stats``), after grouping: a
    filter before grouping would be pushed into the JSON decode and parse
    every payload twice.
    """
    readings = with_event_time(decode_readings(envelope, keep=keep))
    return readings.withColumn("sensor_type", F.nullif(F.col("sensor_type"), F.lit("")))


def strict_decode(envelope: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Strict decode of every message, with ``reject_reason`` null for accepted ones.

    Accepted readings keep their five strings as written and a double value (a
    quoted decimal converted, NaN kept).  ``payload`` keeps the raw text so
    rejects can be inspected later.
    """
    text = codec.utf8("value")
    # The single-element explode is an optimizer barrier: filters on the
    # verdict stay above it instead of being pushed into the parse, where the
    # (interpreted) VARIANT decoder would run once per reference.
    staged = envelope.select(*keep, text.alias("payload")).select(
        *keep, "payload", F.explode(F.array(codec.typed_payload(F.col("payload")))).alias("_p"))
    value, reason = codec.strict_check(F.col("_p"), F.col("payload"))
    return staged.select(
        *keep,
        *[codec.variant_text(F.col("_p").getField(f)).alias(f) for f in READING_STRING_FIELDS],
        value.alias("value"),
        reason.alias("reject_reason"),
        "payload",
    ).select(*keep, *READING_FIELDS, "reject_reason", "payload")


def accepted(strict: DataFrame) -> DataFrame:
    return strict.where(F.col("reject_reason").isNull()).drop("reject_reason", "payload")


def rejected(strict: DataFrame) -> DataFrame:
    return strict.where(F.col("reject_reason").isNotNull()).select(
        *[c for c in strict.columns if c not in READING_FIELDS]
    )


CLEAN_COLUMNS = ["sensor_id", "sensor_type", "location", "value", "unit", "event_time"]


def timed_verdict(envelope: DataFrame) -> DataFrame:
    """Strict decode that also asks for a readable event time; keeps the broker time as ``broker_timestamp``."""
    renamed = envelope.withColumnRenamed("timestamp", "broker_timestamp")
    strict = with_event_time(strict_decode(renamed, keep=("topic", "partition", "offset", "broker_timestamp")))
    untimed = F.when(F.col("event_time").isNull(), F.lit("timestamp is not an instant"))
    return strict.withColumn("reject_reason", F.coalesce("reject_reason", untimed))


def clean_readings(accepted_readings: DataFrame) -> DataFrame:
    """Each reading once, with tidy type and site names, when it was first received and in how many messages.

    Readings are the same if they agree in all columns but the last two; null
    equals null and NaN equals NaN.  Copies are counted before they move, so a
    reading that was sent very often costs no task more than others.
    """
    tidy = {c: F.lower(F.trim(F.col(c))) for c in ("sensor_type", "location")}
    named = accepted_readings.withColumns(tidy)
    named = named.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in ("sensor_id", "sensor_type", "location")})
    return named.groupBy(*CLEAN_COLUMNS).agg(F.min("broker_timestamp").alias("first_received"), F.count(F.lit(1)).alias("copies"))
