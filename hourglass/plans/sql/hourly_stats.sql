-- Hourly statistics per sensor series over all readings (processed_at left out), in DuckDB SQL.
SELECT
    to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start,
    to_timestamp(floor(epoch(event_time) / 3600) * 3600 + 3600) AS window_end,
    sensor_id, sensor_type, location,
    avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value,
    stddev_samp(value) AS stddev_value, count(*) AS reading_count
FROM (
    SELECT sensor_id, nullif(sensor_type, '') AS sensor_type, location, value,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast("timestamp" AS TIMESTAMPTZ) END AS event_time
    FROM ({readings})
)
WHERE event_time IS NOT NULL
GROUP BY ALL
