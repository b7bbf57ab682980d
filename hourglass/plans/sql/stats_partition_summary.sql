-- Rows, readings and last load time per (UTC day, sensor type) storage partition.
SELECT CAST(timezone('UTC', window_start) AS DATE) AS window_date, sensor_type, count(*) AS row_count,
       sum(reading_count)::BIGINT AS reading_total, max(processed_at) AS last_processed_at
FROM hourly_stats_base GROUP BY ALL
