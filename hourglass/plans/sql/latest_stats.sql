-- The ten newest stored statistics rows.
SELECT * FROM hourly_stats_base
ORDER BY window_start DESC, sensor_id NULLS FIRST, sensor_type NULLS FIRST, location NULLS FIRST, processed_at DESC
LIMIT 10
