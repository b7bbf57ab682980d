-- Readings appended in two loads; only the second (from 2025-03-17) carries the payload's integer seq.
SELECT sensor_id, sensor_type, location, value, unit, "timestamp",
       CASE WHEN broker_timestamp >= TIMESTAMPTZ '2025-03-17 00:00:00+00' THEN seq END AS seq
FROM ({readings})
