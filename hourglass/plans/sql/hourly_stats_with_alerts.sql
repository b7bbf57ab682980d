-- Hourly series statistics with counts of readings below and above the type's band.
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(event_time) / 3600) * 3600 + 3600) AS window_end,
       r.sensor_id, r.sensor_type, r.location, avg(value) AS avg_value, min(value) AS min_value,
       max(value) AS max_value, stddev_samp(value) AS stddev_value, count(*) AS reading_count,
       count(*) FILTER (WHERE NOT isnan(value) AND value < b.normal_min) AS low_count,
       count(*) FILTER (WHERE NOT isnan(value) AND value > b.normal_max) AS high_count
FROM ({series}) r LEFT JOIN type_bands b ON r.sensor_type = b.sensor_type
GROUP BY 1, 2, 3, 4, 5
