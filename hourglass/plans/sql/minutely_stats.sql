-- Per-minute statistics by type and location, labelled yyyy-MM-dd HH:mm (UTC).
SELECT strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M') AS "minute", sensor_type, location,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value,
       stddev_samp(value) AS stddev_value, count(*) AS reading_count
FROM ({series}) GROUP BY ALL
