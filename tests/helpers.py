"""Builders of small hand-made inputs for the tests."""

from datetime import datetime, timezone

from hourglass.schemas import ENVELOPE


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)


def envelope(spark, payloads, start_offset=0, partition=0, broker_time="2025-03-03T12:00:00Z", topic="t"):
    """Envelope rows for raw payload texts (None stays a null value)."""
    rows = []
    for i, p in enumerate(payloads):
        if isinstance(p, tuple):
            p, bt = p
        else:
            bt = broker_time
        rows.append((topic, partition, start_offset + i, ts(bt), None if p is None else b"k",
                     None if p is None else p.encode("utf-8")))
    return spark.createDataFrame(rows, ENVELOPE)


def reading(sensor_id="TMP-1", sensor_type="temperature", location="hall-1", value="20.0", unit="celsius",
            timestamp="2025-03-03T10:00:00Z"):
    """Payload text; ``value`` is inserted as raw JSON text (so NaN or quoted values are possible)."""
    def s(x):
        return "null" if x is None else '"' + x + '"'
    return ('{"sensor_id": %s, "sensor_type": %s, "location": %s, "value": %s, "unit": %s, "timestamp": %s}'
            % (s(sensor_id), s(sensor_type), s(location), value, s(unit), s(timestamp)))
