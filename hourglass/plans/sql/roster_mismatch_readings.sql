-- Per registered sensor, readings whose type or location text differs from the roster's.
SELECT * FROM (
    SELECT r.sensor_id,
           count(*) FILTER (WHERE r.sensor_type IS NULL OR r.sensor_type <> s.sensor_type) AS type_mismatch_count,
           count(*) FILTER (WHERE r.location IS DISTINCT FROM s.location) AS location_mismatch_count
    FROM ({readings}) r JOIN sensor_roster s ON r.sensor_id = s.sensor_id
    GROUP BY r.sensor_id
) WHERE type_mismatch_count > 0 OR location_mismatch_count > 0
