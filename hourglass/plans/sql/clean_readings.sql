-- Accepted readings with a readable time, each once, with tidy type and site names.
SELECT sensor_id, sensor_type, location, value, unit, event_time, min(broker_timestamp) AS first_received, count(*) AS copies
FROM (
    SELECT nullif(sensor_id, '') AS sensor_id, nullif(lower(trim(sensor_type, ' ')), '') AS sensor_type,
           nullif(lower(trim(location, ' ')), '') AS location, value, unit, broker_timestamp,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                   THEN try_cast("timestamp" AS TIMESTAMPTZ) END AS event_time
    FROM ({strict}) WHERE accepted
)
WHERE event_time IS NOT NULL GROUP BY ALL
