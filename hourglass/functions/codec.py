"""Decoding and encoding of reading payloads, all as JVM-side column expressions.

Two decoders exist because the two consuming jobs need different contracts:

* ``lenient_reading`` mirrors a Spark job reading with a declared schema: any
  unreadable part becomes null and nothing fails.  It uses a typed
  ``from_json`` (one parse per message), the cheapest path for the statistics
  jobs.
* ``typed_payload`` parses each field as a VARIANT, which keeps the JSON type of
  every field.  The strict decoder needs this to tell a quoted number from a
  number and a string from a number, and to tell broken JSON from a field of
  the wrong type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourglass.schemas import READING_FIELDS, READING_STRING_FIELDS

# ISO-8601 date-time with an optional 1-6 digit fraction and a Z or +HH:MM zone.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"
# A decimal number written as text, as accepted inside a quoted value.
DECIMAL_TEXT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_NUMERIC_VARIANT_PATTERN = r"^(DECIMAL|DOUBLE|FLOAT|BIGINT|INT|SMALLINT|TINYINT)"

_LENIENT_SCHEMA = (
    "sensor_id string, sensor_type string, location string, value double, unit string, timestamp string"
)
_VARIANT_SCHEMA = ", ".join(f"{f} variant" for f in READING_FIELDS)


def utf8(col: str | Column) -> Column:
    """Decode UTF-8 bytes to text (null stays null)."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def json_object(text: Column, schema: str) -> Column:
    """The one JSON object that ``text`` consists of, or null.

    Spark's parser stops behind the first value, so the text is read as the
    only element of a list: anything that follows the object then breaks it.
    """
    listed = F.from_json(F.when(text.rlike(r"\}\s*\z"), F.concat(F.lit("["), text, F.lit("]"))), f"array<struct<{schema}>>")
    # The list becomes a lambda's argument so that it is parsed once.
    return F.get(F.transform(F.array(listed), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0)))), F.lit(0))


def untyped_reading(text: Column) -> Column:
    """The payload's fields by declared type, before ``lenient_reading`` checks the value."""
    return json_object(text, _LENIENT_SCHEMA)


def lenient_reading(parsed: Column, text: Column) -> Column:
    """Struct of the six reading fields; anything unreadable becomes null.

    A JSON number or the bare token NaN gives a double, a quoted value gives
    null.  Spark's typed parser turns the quoted strings "NaN" and "Infinity"
    into doubles, so the rare non-finite result is re-checked against the
    field's JSON type; the second parse runs only for those rows.
    """
    raw_value = parsed.getField("value")
    non_finite = F.isnan(raw_value) | (F.abs(raw_value) == F.lit(float("inf")))
    as_variant = json_object(text, "value variant").getField("value")
    value = F.when(non_finite & variant_is_string(as_variant), F.lit(None).cast("double")).otherwise(raw_value)
    return F.struct(*[(value if f == "value" else parsed.getField(f)).alias(f) for f in READING_FIELDS])


def _variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def typed_payload(text: Column) -> Column:
    """Parse a payload keeping each field's JSON type (fields are VARIANT)."""
    return json_object(text, _VARIANT_SCHEMA)


def is_json_object(text: Column, typed: Column) -> Column:
    """True when the payload text is a readable JSON object."""
    return text.isNotNull() & typed.isNotNull()


def variant_text(v: Column) -> Column:
    """The text of a VARIANT scalar: a string as written, a number as its JSON text."""
    return F.try_variant_get(v, "$", "string")


def variant_is_string(v: Column) -> Column:
    return F.coalesce(_variant_type(v) == "STRING", F.lit(False))


def variant_is_number(v: Column) -> Column:
    return F.coalesce(_variant_type(v).rlike(_NUMERIC_VARIANT_PATTERN), F.lit(False))


def strict_check(typed: Column, text: Column) -> tuple[Column, Column]:
    """(value, reason) of the strict decoder; reason is null when the record is accepted.

    Accepted: a JSON object whose sensor_id, sensor_type, location, unit and
    timestamp are non-null strings, and whose value is a JSON number (NaN
    included) or a string holding a decimal number.
    """
    v = typed.getField("value")
    v_text = variant_text(v)
    quoted_ok = variant_is_string(v) & F.coalesce(v_text.rlike(DECIMAL_TEXT_PATTERN), F.lit(False))
    value = (
        F.when(variant_is_number(v), F.try_variant_get(v, "$", "double"))
        .when(quoted_ok, v_text.cast("double"))
    )
    reason = F.when(text.isNull() | (F.length(text) == 0), F.lit("payload is null or empty"))
    reason = reason.when(~is_json_object(text, typed), F.lit("payload is not a JSON object"))
    for f in READING_STRING_FIELDS:
        fv = typed.getField(f)
        reason = reason.when(fv.isNull() | (_variant_type(fv) == "VOID"), F.lit(f"{f} is missing or null"))
        reason = reason.when(~variant_is_string(fv), F.lit(f"{f} is not a string"))
    reason = reason.when(v.isNull() | (_variant_type(v) == "VOID"), F.lit("value is missing or null"))
    reason = reason.when(value.isNull(), F.lit("value is not numeric"))
    return value, reason


def event_time(text: Column) -> Column:
    """ISO-8601 text with a zone to a UTC instant; any other text gives null, never an error."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


_UNIT_MICROS = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
                "hour": 3_600_000_000, "day": 86_400_000_000, "week": 604_800_000_000}


def duration_micros(text: str) -> int:
    """A fixed duration such as ``"1 hour"`` or ``"15 minutes"`` in microseconds."""
    amount, unit = text.split()
    return int(amount) * _UNIT_MICROS[unit.lower().rstrip("s")]


def bucket_start(ts: Column, width_micros: int) -> Column:
    """Start of the epoch-aligned ``[start, start + width)`` bucket holding ``ts``.

    Exact integer arithmetic, independent of the session time zone; null for
    a null ``ts``.
    """
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(width_micros)))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return bucket_start(ts, _UNIT_MICROS["hour"])


def iso_text(ts: Column) -> Column:
    """A timestamp as ISO-8601 text with microseconds and a zone offset (UTC session)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def reading_json(sensor_id, sensor_type, location, value, unit, timestamp) -> Column:
    """JSON object text of a reading; null fields are written as JSON null.

    Non-finite values are written as the bare tokens NaN / Infinity, which the
    decoders read back as doubles (``to_json`` alone would quote them).
    """
    js = F.to_json(
        F.struct(
            sensor_id.alias("sensor_id"), sensor_type.alias("sensor_type"), location.alias("location"),
            value.alias("value"), unit.alias("unit"), timestamp.alias("timestamp"),
        ),
        {"ignoreNullFields": "false"},
    )
    return F.regexp_replace(js, r'"value":"(NaN|Infinity|-Infinity)"', '"value":$1')
