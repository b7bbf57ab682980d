-- Hourly statistics per sensor type and location.
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(event_time) / 3600) * 3600 + 3600) AS window_end,
       sensor_type, location, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value,
       stddev_samp(value) AS stddev_value, count(*) AS reading_count
FROM ({series}) GROUP BY ALL
