-- Accepted readings whose type has no band, per type text.
SELECT sensor_type, count(*) AS reading_count, count(DISTINCT sensor_id) AS sensor_count
FROM ({strict}) r WHERE accepted AND NOT EXISTS (SELECT 1 FROM type_bands b WHERE b.sensor_type = r.sensor_type)
GROUP BY sensor_type
