-- Stored rows and a load (messages before 2025-03-10) classified by the four merge keys.
WITH src AS (
    SELECT DISTINCT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start, sensor_id, sensor_type, location
    FROM ({series}) WHERE broker_timestamp < TIMESTAMPTZ '2025-03-10 00:00:00+00'
), tgt AS (SELECT window_start, sensor_id, sensor_type, location FROM hourly_stats_base)
SELECT t.window_start, t.sensor_id, t.sensor_type, t.location,
       CASE WHEN EXISTS (SELECT 1 FROM src s WHERE s.window_start = t.window_start AND s.sensor_id = t.sensor_id
                         AND s.sensor_type = t.sensor_type AND s.location = t.location)
            THEN 'updated' ELSE 'untouched' END AS action
FROM tgt t
UNION ALL
SELECT s.window_start, s.sensor_id, s.sensor_type, s.location, 'inserted' FROM src s
WHERE NOT EXISTS (SELECT 1 FROM tgt t WHERE s.window_start = t.window_start AND s.sensor_id = t.sensor_id
                  AND s.sensor_type = t.sensor_type AND s.location = t.location)
