-- The ten sensors with the most alerts, ties by id.
SELECT CAST(row_number() OVER (ORDER BY alert_count DESC, sensor_id) AS INTEGER) AS "rank", * FROM (
    SELECT sensor_id, count(*) AS alert_count, count(*) FILTER (WHERE value < normal_min) AS low_count,
           count(*) FILTER (WHERE value > normal_max) AS high_count
    FROM ({filter_anomalies}) GROUP BY sensor_id
) ORDER BY alert_count DESC, sensor_id LIMIT 10
