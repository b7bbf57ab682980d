-- Stored statistics of the temperature type, newest hour first.
SELECT window_start, sensor_type, location, avg_value, min_value, max_value, reading_count
FROM hourly_stats_base WHERE sensor_type = 'temperature' ORDER BY window_start DESC
