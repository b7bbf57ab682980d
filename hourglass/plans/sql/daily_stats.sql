-- Statistics per UTC day and sensor series.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS "day", sensor_id, sensor_type, location,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value,
       stddev_samp(value) AS stddev_value, count(*) AS reading_count
FROM ({series}) GROUP BY ALL
