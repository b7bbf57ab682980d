-- The row of the latest load for each hour and series.
SELECT * EXCLUDE (place) FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start, sensor_id, sensor_type, location
                                 ORDER BY processed_at DESC, reading_count DESC, avg_value DESC NULLS LAST, min_value DESC NULLS LAST,
                                          max_value DESC NULLS LAST, stddev_value DESC NULLS LAST, window_end DESC) AS place
    FROM (SELECT * REPLACE (nullif(sensor_type, '') AS sensor_type) FROM hourly_stats_base)
)
WHERE place = 1
