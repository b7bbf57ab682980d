-- Readings with a readable event time; empty sensor_type as null.
SELECT * FROM (
    SELECT "partition", "offset", broker_timestamp, sensor_id, nullif(sensor_type, '') AS sensor_type, location, value, unit,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast("timestamp" AS TIMESTAMPTZ) END AS event_time
    FROM ({readings})
) WHERE event_time IS NOT NULL
